"""Secrets in texts, found by one automaton for all rules.

Each rule is a sequence of byte classes.  Subset construction over the rules' positions
and merging of equivalent states give a single transition array, so a text is read once,
byte by byte, whatever the number of rules.  The automaton reports where a rule has
matched enough; only there is the exact span worked out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_pulse.llm.tables import read

ALNUM = "A-Za-z0-9"


@dataclass(frozen=True)
class Rule:
    """`starts` are the fixed beginnings; `parts` follow, each a byte class with *, ? or + or none.

    The last part is the secret itself, of `least` bytes or more.  A match takes all
    bytes that fit it, also when it turns out too short; matches don't overlap.
    """

    kind: str
    starts: tuple[str, ...]
    parts: tuple[str, ...]
    secret: str
    least: int
    any_case: bool = False

    @property
    def alert(self) -> int:
        """Bytes of the secret after which the automaton reports the rule; one is telling enough after a fixed start."""
        return 1 if all(self.starts) else self.least

    @cache
    def patterns(self) -> tuple[re.Pattern, re.Pattern]:
        """What leads up to the secret, written backwards, and the whole match."""
        either = lambda starts: f"(?{'i' if self.any_case else ''}:{'|'.join(map(re.escape, starts))})"
        back = "".join(self.parts[::-1]) + either(start[::-1] for start in self.starts)
        return re.compile(back.encode()), re.compile(f"{either(self.starts)}{''.join(self.parts)}({self.secret}+)".encode())


#: The first three are reported in counts of their own.
RULES = (
    Rule("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         ("[\"']?", "[ ]*", "[:=]", "[ ]*", "[\"']?"), f"[{ALNUM}+/_.=-]", 12, any_case=True),
    Rule("access", ("AKIA",), (), "[A-Z0-9]", 14),
    Rule("hex", ("",), (), "[0-9a-f]", 16),
    Rule("github", ("ghp_", "gho_", "ghs_", "ghu_", "ghr_"), (), f"[{ALNUM}]", 36),
    Rule("slack", ("xoxb-", "xoxp-", "xoxa-"), (), f"[{ALNUM}-]", 20),
    Rule("jwt", ("eyJ",), (f"[{ALNUM}_-]+", "[.]", "[e]", "[y]", "[J]"), f"[{ALNUM}_.-]", 20),
    Rule("private_key", ("-----BEGIN ",), ("[A-Z ]*",), "[-]", 5),
)


def _class(part: str) -> frozenset[int]:
    """The bytes of a class such as [a-z_]."""
    test = re.compile(part.rstrip("*?+").encode()) if part[-1] in "*?+" else re.compile(part.encode())
    return frozenset(b for b in range(256) if test.fullmatch(bytes([b])))


class _Positions:
    """A rule as positions: the bytes each accepts, and the positions that may follow it."""

    def __init__(self, rule: Rule):
        self.accepts: list[frozenset[int]] = []
        self.next: list[set[int]] = []
        ends = set()
        self.first: set[int] = set()
        for start in rule.starts:
            open_ends = None
            for letter in start:
                both = letter.lower() + letter.upper() if rule.any_case else letter
                open_ends = self._add(frozenset(both.encode()), open_ends)
            ends |= open_ends if open_ends is not None else {-1}
        for part in rule.parts:
            new = self._add(_class(part), ends, loop=part[-1] in "*+")
            ends = ends | new if part[-1] in "*?" else new
        self.secret = len(self.accepts)
        for k in range(rule.alert):
            ends = self._add(_class(rule.secret), ends, loop=k == rule.alert - 1)
        self.done = len(self.accepts) - 1

    def _add(self, accepts: frozenset[int], after: set[int] | None, loop: bool = False) -> set[int]:
        new = len(self.accepts)
        self.accepts.append(accepts)
        self.next.append({new} if loop else set())
        for k in (-1,) if after is None else after:
            (self.first if k < 0 else self.next[k]).add(new)
        return {new}

    def step(self, state: frozenset[int], byte: int) -> frozenset[int]:
        """All positions reachable by one byte.  A match that has reached its secret suppresses later starts."""
        follow = set().union(*(self.next[k] for k in state)) if state else set()
        inside = frozenset(k for k in follow if byte in self.accepts[k])
        secret = frozenset(k for k in inside if k >= self.secret)
        if secret:
            return frozenset({max(secret)})
        return inside | {k for k in self.first if byte in self.accepts[k]}


@dataclass(frozen=True)
class Scanner:
    """The automaton of some rules.

    `table[state + byte]` is the next state.  States are multiples of 256, the first is
    0, and from `alert` on they report the rules (as bits) in `reports`.
    """

    rules: tuple[Rule, ...]
    table: list[int]
    alert: int
    reports: dict[int, int]

    def find(self, data: bytes) -> list[tuple[int, int, int]]:
        """Start, end and rule number of all matches, in order."""
        table, alert, state = self.table, self.alert, 0
        ends, found = [0] * len(self.rules), []
        for at, byte in enumerate(data):
            state = table[state + byte]
            if state >= alert:
                for k, rule in enumerate(self.rules):
                    if self.reports[state] >> k & 1 and at >= ends[k]:
                        back, whole = rule.patterns()
                        secret = at + 1 - rule.alert
                        match = whole.match(data, secret - back.match(data[ends[k]:secret][::-1]).end())
                        ends[k] = match.end()
                        if match.end(1) - match.start(1) >= rule.least:
                            found.append((match.start(), match.end(), k))
        return sorted(found, key=lambda x: (x[0], x[2]))


def compile_rules(rules: tuple[Rule, ...]) -> Scanner:
    positions = [_Positions(rule) for rule in rules]
    alike: dict[tuple, list[int]] = defaultdict(list)  # bytes that no rule tells apart
    for byte in range(256):
        alike[tuple(byte in a for p in positions for a in p.accepts)].append(byte)
    groups = list(alike.values())
    states = {tuple(frozenset() for _ in rules): 0}
    moves: list[list[int]] = []
    for state in (queue := list(states)):
        moves.append([])
        for group in groups:
            after = tuple(p.step(s, group[0]) for p, s in zip(positions, state))
            if after not in states:
                states[after] = len(states)
                queue.append(after)
            moves[-1].append(states[after])
    reports = [sum(1 << k for k, p in enumerate(positions) if p.done in state[k]) for state in states]
    merged = _merge(moves, reports)
    bits = dict(zip(merged, reports))
    number = {old: 256 * new for new, old in enumerate(sorted(bits, key=lambda c: (bits[c] > 0, c)))}
    table = [0] * (256 * len(bits))
    for state, row in zip(merged, moves):
        for group, after in zip(groups, row):
            for byte in group:
                table[number[state] + byte] = number[merged[after]]
    return Scanner(rules, table, min(number[c] for c in bits if bits[c]), {number[c]: b for c, b in bits.items()})


def _merge(moves: list[list[int]], reports: list[int]) -> list[int]:
    """A class for each state: classes split until the states of each lead to the same classes.  The first state's is 0."""
    classes, count = reports, 0
    while True:
        names: dict[tuple, int] = {}
        classes = [names.setdefault((classes[k], *(classes[x] for x in row)), len(names)) for k, row in enumerate(moves)]
        if len(names) == count:
            return classes
        count = len(names)


def _characters(text: bytes, places: set[int]) -> dict[int, int]:
    """How many characters come before each of some places in UTF-8 text, counted in one pass."""
    counts, last, count = {}, 0, 0
    for place in sorted(places):
        count += len(text[last:place].decode())
        counts[place], last = count, place
    return counts


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`docs` as structs `doc` with `secrets`: kind, start and end (exclusive, in characters) of each match.

    Matches come in order of their start, then of their rule.  Matches of one rule
    don't overlap, those of different rules may.  A NULL text has none.
    """
    scanner = compile_rules(rules)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def search(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.cast(pa.binary()).to_pylist():
            found = scanner.find(text or b"")
            if found and not text.isascii():
                place = _characters(text, {at for start, end, _ in found for at in (start, end)})
                found = [(place[start], place[end], k) for start, end, k in found]
            out.append([{"kind": scanner.rules[k].kind, "start": start, "end": end} for start, end, k in found])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.select(F.struct("*").alias("doc"), search("text").alias("secrets"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds, a digest of their spans, and all spans."""
    found = find_secrets(read(spark, tables, "documents").select("doc_id", "text"))
    basic = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select("doc.doc_id", *[count(kind).alias(f"n_{kind}") for kind in basic],
                        F.sha2(joined(F.filter("secrets", lambda x: x["kind"].isin(*basic))), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))

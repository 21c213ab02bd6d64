"""Words that differ by one letter, and the common form that a rare spelling stands for.

Near words are found by composing finite-state machines: the smallest acceptor of the
vocabulary, a transducer that makes one edit, and the acceptor again.  A path through all
three spells two words that are one inserted, deleted or replaced letter apart.

The paths are shared out by the states they start from.  All words are cut in halves; two
near words agree in the half without the edit, so this half and the place of the other
name a start.  Starts with very many words are cut again, until the edit's place is known
to the letter, where few words can be left.  Each pair of words meets at one start only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_pulse.llm.tables import stored
from audience_pulse.llm.word_arrays import FOLD, mix

RUN = re.compile("[A-Za-zÀ-ÿ]+")

LEAST_CHARS = 6
LEAST_COUNT = 5

#: A form is at least this many times as common as the spelling it replaces.
RATIO = 5

#: Most words of one start; larger ones are cut again.
START_SIZE = 50_000

#: Letters of words that a task composes at a time, and pairs of states it holds as arrays.
LETTERS_AT_A_TIME = 1 << 21
CHUNK = 1 << 19

#: Characters of a text that are searched for words at a time.
PIECE = 1 << 20


def lower(text: str) -> str:
    """A-Z in lower case; all other characters stay."""
    return text.encode().translate(FOLD.tobytes()).decode()


def _pieces(text: str) -> Iterator[str]:
    """The text in stretches that don't cut words."""
    at = 0
    while at < len(text):
        end = at + PIECE
        while end < len(text) and RUN.match(text, end, end + 1):
            end += 1
        yield text[at:end]
        at = end


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each run of letters occurs in the texts of `docs`, A-Z lower-cased."""
    def count(batches):
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                for piece in _pieces(text.as_py() or ""):
                    counts.update(RUN.findall(lower(piece)))
                if len(counts) > 500_000:
                    yield pa.record_batch({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.record_batch({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})
    rows = docs.select("text").mapInArrow(count, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _cut(words: DataFrame) -> DataFrame:
    """Each row's range of places for the edit, `low` to `high`, as two rows with half of it each."""
    middle = F.floor((F.col("low") + F.col("high") + 1) / 2).cast("int")
    halves = F.array(F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high").alias("high")))
    cut = words.withColumn("half", F.explode(halves)).withColumns({"low": F.col("half.low"), "high": F.col("half.high")})
    after = F.col("short") - F.col("high")
    same = F.xxhash64("short", "low", "high", F.expr("left(word, low)"), F.expr("right(word, short - high)"))
    middle = F.substring("word", F.col("low") + 1, F.char_length("word") - F.col("low") - after)
    return cut.select("word", "n", "short", "low", "high", same.alias("start"), middle.alias("middle"))


def _starts(vocabulary: DataFrame, start_size: int) -> DataFrame:
    """Every word at each start where it can have a near word.

    `short` is the length of the shorter word of a pair, or of both.
    """
    both = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1))
    rows = vocabulary.select("word", "n", both.alias("short")).withColumns({"low": F.lit(0), "high": F.col("short")})
    rows = stored(_cut(rows), "word-starts")
    while True:
        large = rows.where("high - low > 1").groupBy("start").count().where(F.col("count") > start_size).select("start")
        large = stored(large, "large-starts")
        if large.isEmpty():
            return rows
        again = _cut(rows.join(large, "start").where("high - low > 1"))
        rows = stored(rows.join(large, "start", "left_anti").unionByName(again), "word-starts")


class Acceptor:
    """The smallest machine that accepts some words from each of several starts.

    `starts` and `words` are sorted together, without repeats.  States are told apart by a
    hash of all they accept.  `arcs` of one state are neighbours, sorted by letter.  The
    `offset` of an arc counts the words of its state that come before it, so that the sum
    along a path is the word's place in its start.
    """

    def __init__(self, starts: np.ndarray, words: list[str]):
        letters = np.array(words, "U").reshape(len(words), 1).view(np.uint32).reshape(len(words), -1)
        size, width = letters.shape
        same = np.logical_and.accumulate(letters[1:] == letters[:-1], axis=1)
        new_start = np.concatenate([[True], starts[1:] != starts[:-1]])
        # Words agree with the one before in `common` letters; a node begins where they don't.
        common = np.where(new_start, -1, np.concatenate([[0], same.sum(axis=1)]))
        lengths = np.count_nonzero(letters, axis=1)
        states, sizes, arcs = [], [], []
        below = below_first = None
        for depth in range(width, -1, -1):
            first = np.flatnonzero((common < depth) & (lengths >= depth))
            final = lengths[first] == depth
            hashes = final.astype(np.uint64)
            count = final.astype(np.int64)
            if below is not None and len(below):
                owner = np.searchsorted(first, below_first, side="right") - 1
                letter = letters[below_first, depth].astype(np.uint64)
                np.add.at(hashes, owner, mix(below * np.uint64(0x9E3779B97F4A7C15) + letter))
                before = np.cumsum(below_size) - below_size
                offset = before - before[np.searchsorted(owner, owner)] + final[owner]
                np.add.at(count, owner, below_size)
                arcs.append((owner, letter, below, offset))
            else:
                arcs.append(None)
            below, below_first, below_size = mix(hashes), first, count
            states.append(below)
            sizes.append((count, final))
        every = np.concatenate(states)
        names, example = np.unique(every, return_index=True)
        self.size = np.concatenate([c for c, _ in sizes])[example]
        self.final = np.concatenate([f for _, f in sizes])[example]
        level_start = np.cumsum([0] + [len(s) for s in states])
        found = []
        for k, arc in enumerate(arcs):
            if arc is not None:
                owner, letter, target, offset = arc
                state = np.searchsorted(names, states[k])[owner]
                kept = example[state] == level_start[k] + owner
                found.append(np.stack([state, letter.astype(np.int64), np.searchsorted(names, target), offset], 1)[kept])
        table = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
        table = table[np.lexsort((table[:, 1], table[:, 0]))]
        self.owner, self.letter, self.target, self.offset = table.T
        self.key = self.owner << 21 | self.letter
        self.first = np.searchsorted(self.owner, np.arange(len(names) + 1))
        self.roots = np.searchsorted(names, states[-1])
        self.root_rows = below_first

    def arcs(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which, arc): the arcs of each of the given states."""
        counts = self.first[state + 1] - self.first[state]
        which = np.repeat(np.arange(len(state)), counts)
        return which, np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + self.first[state][which]


def one_edit_apart(machine: Acceptor, at_end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of all words of one start that are one edit apart, each pair once.

    A letter is inserted at the first place where the words differ.  After the last letter
    it may be inserted only where `at_end` of the start's first row says so.
    """
    stack = [(True, np.stack([machine.roots, machine.root_rows], 1))]
    while stack:
        before_edit, paths = stack.pop()
        if len(paths) > CHUNK:
            stack += [(before_edit, paths[k:k + CHUNK]) for k in range(0, len(paths), CHUNK)]
            continue
        if before_edit:
            state, row = paths.T
            which, arc = machine.arcs(state)
            if not len(arc):
                continue
            to, there = machine.target[arc], row[which] + machine.offset[arc]
            stack.append((True, np.stack([to, there], 1)))
            inserted = np.stack([state[which], to, row[which], there, machine.letter[arc]], 1)
            # Each arc with all later ones of its state: one letter for another.
            later = machine.first[state + 1][which] - arc - 1
            left = np.repeat(np.arange(len(arc)), later)
            right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(later) - later, later)
            replaced = np.stack([to[left], to[right], there[left], there[right], np.zeros(len(left), np.int64)], 1)
            stack += [(False, inserted), (False, replaced)]
            continue
        a, b, row_a, row_b, barred = paths.T
        # Two states that accept the same go on in step; all their words are pairs.
        alike = (a == b) & (barred == 0)
        counts = machine.size[a[alike]]
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        yield np.repeat(row_a[alike], counts) + step, np.repeat(row_b[alike], counts) + step
        paths = paths[~alike]
        a, b, row_a, row_b, barred = paths.T
        done = machine.final[a] & machine.final[b] & ((barred == 0) | at_end[row_a])
        yield row_a[done], row_b[done]
        which, arc = machine.arcs(a)
        key = b[which] << 21 | machine.letter[arc]
        other = np.minimum(np.searchsorted(machine.key, key), len(machine.key) - 1)
        if len(arc):
            both = (machine.key[other] == key) & (machine.letter[arc] != barred[which])
            which, arc, other = which[both], arc[both], other[both]
        if len(arc):
            stack.append((False, np.stack([machine.target[arc], machine.target[other], row_a[which] + machine.offset[arc],
                                           row_b[which] + machine.offset[other], np.zeros(len(arc), np.int64)], 1)))


def _near_words(rows: pa.Table) -> pa.RecordBatch:
    """(word, n_near, form, form_n) for words with near ones at the starts of `rows`."""
    words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    machine = Acceptor(rows["start"].to_numpy(), rows["middle"].to_pylist())
    order = np.lexsort((np.argsort(np.argsort(words.astype("U"), kind="stable"), kind="stable"), -n))
    place = np.empty(len(n), np.int64)
    place[order] = np.arange(len(n))
    near, best = np.zeros(len(n), np.int64), np.full(len(n), len(n))
    short = rows["short"].to_numpy()
    longer = np.char.str_len(words.astype("U")) > short
    for a, b in one_edit_apart(machine, rows["high"].to_numpy() == short):
        met_here = ~(longer[a] & longer[b])  # Two longer words also meet where both are the shorter.
        for x, y in ((a[met_here], b[met_here]), (b[met_here], a[met_here])):
            near += np.bincount(x, minlength=len(n))
            np.minimum.at(best, x, place[y])
    found = np.flatnonzero(near)
    form = order[best[found]]
    return pa.record_batch({"word": pa.array(words[found], pa.string()), "n_near": near[found],
                            "form": pa.array(words[form], pa.string()), "form_n": n[form]})


def _by_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply `_near_words` to sorted rows, some whole starts at a time."""
    held, letters = [], 0
    for batch in batches:
        held.append(batch)
        letters += batch["middle"].nbytes
        if letters > LETTERS_AT_A_TIME:
            table = pa.Table.from_batches(held).combine_chunks()
            start = table["start"].to_numpy()
            cut = int(np.searchsorted(start, start[-1]))
            if cut:
                yield _near_words(table.slice(0, cut).combine_chunks())
                held = table.slice(cut).to_batches()
                letters = sum(b["middle"].nbytes for b in held)
    if sum(len(b) for b in held):
        yield _near_words(pa.Table.from_batches(held).combine_chunks())


def near_words(vocabulary: DataFrame, start_size: int = START_SIZE) -> DataFrame:
    """(word, n, n_near, form, form_n): near words of each word counted, and the most common of them.

    `vocabulary` (word, n) has distinct words of two letters or more.
    """
    rows = _starts(vocabulary, start_size).repartition("start").sortWithinPartitions("start", "middle")
    found = rows.mapInArrow(_by_start, "word string, n_near long, form string, form_n long")
    none = vocabulary.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("form"),
                             F.lit(None).cast("long").alias("form_n"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("k"), "form"))).alias("best")
    every = found.withColumn("n", F.lit(None).cast("long")).select(none.columns).union(none)
    return every.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best).select(
        "word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.k")).alias("form_n"))


def spelling_variants(docs: DataFrame, start_size: int = START_SIZE) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of `docs` (text) with enough letters and occurrences.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, A-Z lower-cased.  A word's
    form is the most common of its near words (the first in code-point order among equals),
    if it is common enough against the word.  `root` follows forms to the last one; it is the
    word itself without a form.  Texts that are NULL or empty have no words.
    """
    vocabulary = word_counts(docs).where((F.char_length("word") >= LEAST_CHARS) & (F.col("n") >= LEAST_COUNT))
    words = near_words(stored(vocabulary, "vocabulary"), start_size)
    common = F.col("form_n") >= RATIO * F.col("n")
    words = stored(words.withColumns({"form": F.when(common, F.col("form")), "form_n": F.when(common, F.col("form_n"))}), "near-words")
    # Each pass follows twice as many forms.  Counts grow with each form, so there are few and no circles.
    roots = stored(words.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "word-roots")
        roots = followed.drop("further")
        if followed.where("further is not null").isEmpty():
            break
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""A hidden Markov language model, trained over the cluster, that gives exact text likelihoods.

Each text is read once into numbers: the most frequent words, which every task can hold,
have a symbol each, and the rest, told apart by their hashes, share some symbols while the
states are found.  In a Baum-Welch step each task adds up expected counts under the current
model, a grouped sum joins them, and the sums are the next model.  A last step counts the
states of every rarer word by its hash, so all words of the corpus get emissions of their
own, in a table that grows with the vocabulary.  The likelihood of a text comes from the
scaled forward recursion over all of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from audience_pulse.llm.tables import held_out, read, stored
from audience_pulse.llm.word_arrays import NOT_BLANK, Block, blocks

#: Added to each word's count.
SMOOTHING = 0.1

#: How many occurrences the overall shares of the states weigh in the shares of one word.
STATE_PRIOR = 1.0

#: Training cuts each text into stretches of so many words, and works on so many stretches at once.
STRETCH, SIDE_BY_SIDE = 256, 1024

#: The states of a rarer word travel as one byte each, in one 64-bit number.
MOST_STATES = 8


@dataclass
class Words:
    """Word statistics that every task holds: the most frequent words, sorted by hash, and totals of all.

    The place of a word in `hashes` is its symbol.  `classes` symbols for all other words
    follow, then the end of a text.
    """

    hashes: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    texts: int
    classes: int

    @property
    def size(self) -> int:
        return len(self.hashes) + self.classes + 1

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol of each word, and whether it is its own."""
        others = len(self.hashes) + (hashes % np.uint64(self.classes)).astype(np.int64)
        if not len(self.hashes):
            return others, np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        here = self.hashes[at] == hashes
        return np.where(here, at, others), here


@dataclass
class Model:
    """Probabilities: first state, next state by state, and symbol by state (one row per symbol, the end last)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _words_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, rows = block.spans(NOT_BLANK)
    return block.hashes(starts, ends), np.searchsorted(rows, np.arange(block.rows + 1))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count): 64-bit hashes of all words of `docs` (text), A-Z lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                words, counts = np.unique(_words_of(block)[0], return_counts=True)
                yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))], ["word", "count"])
    return docs.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def gather_words(vocabulary: DataFrame, texts: int, known: int = 100_000, classes: int = 64) -> Words:
    """Totals of the vocabulary, and its `known` most frequent words, which bounds what tasks hold."""
    top = vocabulary.orderBy(F.desc("count"), "word").limit(known).toPandas()
    hashes, counts = top["word"].to_numpy(np.int64).view(np.uint64), top["count"].to_numpy(np.int64)
    order = np.argsort(hashes)
    total, distinct = vocabulary.agg(F.sum("count"), F.count("*")).first()
    return Words(hashes[order], counts[order], (total or 0) + texts, distinct + (texts > 0), texts, classes)


_READ = StructType([StructField("n_words", LongType()), StructField("n_known", LongType()), StructField("base", DoubleType()),
                    StructField("symbols", ArrayType(IntegerType())), StructField("rare", ArrayType(LongType()))])


def encode(docs: DataFrame, words: Words) -> DataFrame:
    """`docs` as structs `doc` (without `text`) with a number `row` and what `words` says about the text.

    The struct `s` has `symbols`, the hashes of the `rare` words among them, and of the
    others their number and log10 weight.  NULL is an empty text.
    """
    unseen = float(np.log10(SMOOTHING))

    @F.arrow_udf(_READ)
    def read_words(texts: pa.Array) -> pa.Array:
        out = []
        for block in blocks(texts):
            hashes, bounds = _words_of(block)
            symbols, here = words.find(hashes)
            weight = np.full(len(hashes), unseen)
            weight[here] = np.log10(words.counts[symbols[here]] + SMOOTHING)
            sums = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[bounds])
            rare_ends = np.concatenate(([0], np.cumsum(~here)))[bounds].astype(np.int32)
            out.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(bounds)), pa.array(sums(here)), pa.array(sums(weight)),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(symbols.astype(np.int32))),
                 pa.ListArray.from_arrays(pa.array(rare_ends), pa.array(hashes[~here].view(np.int64)))], _READ.names))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([]))

    return stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"), read_words("text").alias("s"))
                  .withColumn("doc", F.col("doc").dropFields("text")), "text-words")


def _bounds(lists: pa.Array) -> np.ndarray:
    """Where each list begins in the flattened values, and the last ends."""
    return np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))).astype(np.int64)


def _first_model(words: Words, states: int, seed: int) -> Model:
    random = np.random.default_rng(seed)
    others = words.total - words.texts - words.counts.sum()
    share = 1.0 + np.concatenate((words.counts, np.full(words.classes, others / words.classes), [words.texts]))
    emit = share[:, None] * np.exp(random.normal(size=(words.size, states)))
    move = np.full((states, states), 0.3 / states) + 0.7 * np.eye(states)
    return Model(np.full(states, 1 / states), move, emit / emit.sum(0))


@dataclass
class Expected:
    """What a model expects of some stretches: the chance of each state at `places`, first states and moves."""

    places: np.ndarray
    chances: np.ndarray
    starts: np.ndarray
    moves: np.ndarray


def _expect(symbols: np.ndarray, begins: np.ndarray, lengths: np.ndarray, first: np.ndarray, model: Model) -> Expected:
    """Forward and backward recursion over stretches side by side, longest first; `first` marks those that begin a text."""
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    cuts = np.concatenate(([0], np.cumsum(active)))
    steps = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
    places = np.concatenate([begins[:n] + t for t, n in enumerate(active)])
    emit = model.emit[symbols[places]]
    chances = np.empty_like(emit)
    now = np.broadcast_to(model.start, (len(begins), len(model.start)))
    for step, n in zip(steps, active):
        now = now[:n] * emit[step]
        scale = now.sum(1, keepdims=True)
        emit[step] /= scale
        chances[step] = now = now / scale
        now = now @ model.move
    moves = np.zeros_like(model.move)
    back = np.ones((active[-1], len(model.start)))
    for before, step in zip(steps[-2::-1], steps[:0:-1]):
        later = back * emit[step]
        moves += chances[before][:len(later)].T @ later
        back = np.ones_like(chances[before])
        back[:len(later)] = later @ model.move.T
        chances[before] *= back
    return Expected(places, chances, chances[steps[0]][first].sum(0), moves * model.move)


def expectations(symbols: np.ndarray, bounds: np.ndarray, model: Model) -> Iterator[Expected]:
    """What the model expects of texts, each cut into stretches from its own start, so results don't depend on its neighbours."""
    parts = -(-np.diff(bounds) // STRETCH)
    text = np.repeat(np.arange(len(parts)), parts)
    part = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    begins = bounds[text] + STRETCH * part
    lengths = np.minimum(bounds[text + 1] - begins, STRETCH)
    order = np.argsort(-lengths, kind="stable")
    for at in range(0, len(order), SIDE_BY_SIDE):
        some = order[at:at + SIDE_BY_SIDE]
        yield _expect(symbols, begins[some], lengths[some], part[some] == 0, model)


def _with_ends(lists: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of texts, each followed by `end`, and their bounds."""
    bounds = _bounds(lists)
    return np.insert(lists.flatten().to_numpy(), bounds[1:], end), bounds + np.arange(len(bounds))


def _improve(encoded: DataFrame, words: Words, model: Model) -> tuple[Model, np.ndarray]:
    """One Baum-Welch step over the whole corpus: the next model, and how often each state is expected to emit each symbol."""
    states, end = len(model.start), words.size - 1
    names = [f"s{k}" for k in range(states)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((words.size + 1 + states, states))
        for batch in batches:
            symbols, bounds = _with_ends(batch.column(0), end)
            for found in expectations(symbols, bounds, model):
                at = symbols[found.places]
                for k in range(states):
                    sums[:words.size, k] += np.bincount(at, found.chances[:, k], words.size)
                sums[words.size] += found.starts
                sums[words.size + 1:] += found.moves
        filled = np.flatnonzero(sums.any(1))
        yield pa.record_batch([pa.array(filled), *map(pa.array, sums[filled].T.copy())], ["symbol", *names])

    schema = ", ".join(["symbol long", *(f"{x} double" for x in names)])
    sums = encoded.select("s.symbols").mapInArrow(count, schema).groupBy("symbol").agg(*[F.sum(x).alias(x) for x in names]).toPandas()
    cells = np.zeros((words.size + 1 + states, states))
    cells[sums["symbol"]] = sums[names]
    emits, starts, moves = cells[:words.size], cells[words.size] + 1, cells[words.size + 1:] + 1
    return Model(starts / starts.sum(), moves / moves.sum(1, keepdims=True), (emits + 0.01) / (emits + 0.01).sum(0)), emits


def train(encoded: DataFrame, words: Words, states: int = MOST_STATES, passes: int = 5, seed: int = 1) -> tuple[Model, np.ndarray]:
    """Fit a model to all encoded texts by `passes` Baum-Welch steps; the second result is what the last step counted."""
    model = _first_model(words, states, seed)
    for _ in range(passes):
        model, emits = _improve(encoded, words, model)
    return model, emits


def log_likelihoods(symbols: np.ndarray, bounds: np.ndarray, model: Model) -> np.ndarray:
    """log10 probability of each text's symbols and its end, by the forward recursion over all texts at once."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    begin, total = bounds[:-1][order], np.zeros(len(lengths))
    now = np.broadcast_to(model.start, (len(lengths), len(model.start)))
    final = np.empty((len(lengths), len(model.start)))
    final[:] = now
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    for t, n in enumerate(active):
        now = now[:n] * model.emit[symbols[begin[:n] + t]]
        scale = now.sum(1, keepdims=True)
        total[:n] += np.log10(scale[:, 0])
        now = (now / scale) @ model.move
        final[:n] = now
    total += np.log10(final @ model.emit[-1])
    out = np.empty(len(lengths))
    out[order] = total
    return out


def _byte(packed: Column | str, k: int) -> Column:
    return F.shiftrightunsigned(packed, 8 * k).bitwiseAND(F.lit(255))


def _share(codes: Column | str, k: int) -> Column:
    """The share of a state that its byte stands for: 2 to the power of minus a sixteenth of it."""
    return F.pow(F.lit(2.0), _byte(codes, k) / -16)


def _bytes(packed: np.ndarray, states: int) -> np.ndarray:
    return np.ascontiguousarray(packed, "<i8").view(np.uint8).reshape(-1, MOST_STATES)[:, :states]


@dataclass
class Emissions:
    """How much likelier each state makes a word than its share of all words does.

    `frequent` has a row for each word that tasks hold; `unseen` is for new words and `end`
    for the end of a text.  `others` (word, count, codes) holds all other words, to be joined:
    their shares of the states, as `_share` reads them, times `scale` are such ratios.
    """

    frequent: np.ndarray
    unseen: np.ndarray
    end: np.ndarray
    scale: np.ndarray
    others: DataFrame


def _rare_states(encoded: DataFrame, words: Words, model: Model) -> DataFrame:
    """(word, chances): each occurrence of a rarer word, and the chance of each state there in 255ths."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, bounds = _with_ends(batch.column(0), words.size - 1)
            rare = (symbols >= len(words.hashes)) & (symbols < words.size - 1)
            number, hashes = np.cumsum(rare) - 1, batch.column(1).flatten().to_numpy()
            for found in expectations(symbols, bounds, model):
                some = rare[found.places]
                chances = np.zeros((some.sum(), MOST_STATES), np.uint8)
                chances[:, :len(model.start)] = np.rint(255 * found.chances[some])
                yield pa.record_batch([pa.array(hashes[number[found.places[some]]]), pa.array(chances.view("<i8")[:, 0])], ["word", "chances"])
    return encoded.select("s.symbols", "s.rare").mapInArrow(find, "word long, chances long")


def learn_emissions(encoded: DataFrame, words: Words, model: Model, emits: np.ndarray) -> Emissions:
    """Emissions of every word of the encoded texts.

    A word's shares of the states are smoothed towards those of all words.  They are
    scaled so that the probabilities of all words, an unseen one and the end sum to 1 in each state.
    """
    states = range(len(model.start))
    overall = (emits.sum(0) + 1) / (emits.sum(0) + 1).sum()
    shares = (emits + STATE_PRIOR * overall) / (emits.sum(1, keepdims=True) + STATE_PRIOR)
    # Rarer words are never hot, so each occurrence goes straight to its word's task, in 16 bytes.
    sums = _rare_states(encoded, words, model).repartition("word").groupBy("word").agg(
        F.count("*").alias("count"), *[F.sum(_byte("chances", k)).alias(f"s{k}") for k in states])
    every = reduce(Column.__add__, [F.col(f"s{k}") for k in states]) / 255 + STATE_PRIOR
    code = lambda k: F.least(F.lit(255), F.round(-16 * F.log2((F.col(f"s{k}") / 255 + STATE_PRIOR * float(overall[k])) / every))).cast("long")
    others = stored(sums.select("word", "count", reduce(Column.bitwiseOR, [F.shiftleft(code(k), 8 * k) for k in states]).alias("codes")),
                    "word-states")
    mass = others.agg(*[F.sum((F.col("count") + SMOOTHING) * _share("codes", k)) for k in states]).first()
    mass = np.array([x or 0.0 for x in mass]) + SMOOTHING * overall + (words.counts + SMOOTHING) @ shares[:len(words.hashes)]
    if words.texts:
        mass += (words.texts + SMOOTHING) * shares[-1]
    scale = (words.total + SMOOTHING * (words.distinct + 1)) / mass
    return Emissions(shares[:len(words.hashes)] * scale, overall * scale, (shares[-1] if words.texts else overall) * scale, scale, others)


def score(encoded: DataFrame, words: Words, model: Model, emissions: Emissions) -> DataFrame:
    """Encoded texts with `n_tokens`, `n_known`, `base_score` and `score`, log10 probabilities of whole texts.

    Tasks know the frequent words.  The others are looked up in `emissions` by a join.
    """
    unseen = float(np.log10(SMOOTHING))
    known, scale = len(words.hashes), emissions.scale
    fixed, end = np.concatenate((emissions.frequent, np.tile(emissions.unseen, (words.classes, 1)))), emissions.end[None]

    @F.arrow_udf(DoubleType())
    def gain(symbols: pa.Array, found: pa.Array) -> pa.Array:
        bounds, rows = _bounds(symbols), _bounds(found)
        symbols, found = symbols.flatten().to_numpy().copy(), found.flatten()
        rare = np.flatnonzero(symbols >= known)
        first = np.searchsorted(rare, bounds[:-1])
        symbols[rare[np.repeat(first, np.diff(rows)) + found.field("at").to_numpy()]] = len(fixed) + np.arange(len(found))
        ratios = 2.0 ** (_bytes(found.field("codes").to_numpy(), len(scale)) / -16) * scale
        return pa.array(log_likelihoods(symbols, bounds, Model(model.start, model.move, np.concatenate((fixed, ratios, end)))))

    # Without a partial aggregation first, which would find next to nothing to join and only swell the rows.
    rare = encoded.select("row", F.posexplode("s.rare").alias("at", "word")).join(emissions.others, "word").drop("word").repartition("row")
    rare = rare.groupBy("row").agg(F.count("*").alias("n"), F.sum(F.log10(F.col("count") + SMOOTHING) - unseen).alias("more"),
                                   F.collect_list(F.struct("at", "codes")).alias("found"))
    more, ended = F.coalesce("more", F.lit(0.0)), int(words.texts > 0)
    size = float(np.log10(words.total + SMOOTHING * (words.distinct + 1)))
    n_tokens = F.col("s.n_words") + 1
    scored = encoded.withColumn("s", F.col("s").dropFields("rare")).join(rare, "row", "left").select(
        "doc", n_tokens.alias("n_tokens"), (F.col("s.n_known") + F.coalesce("n", F.lit(0)) + ended).alias("n_known"),
        (F.col("s.base") + more + float(np.log10(words.texts + SMOOTHING)) - n_tokens * size).alias("base_score"),
        gain("s.symbols", "found").alias("gain"))
    return scored.select("doc", "n_tokens", "n_known", "base_score", (F.col("base_score") + F.col("gain")).alias("score"))


def likelihood_scores(spark: SparkSession, tables: str) -> DataFrame:
    """log10 probability of every document under the model and under plain word counts.

    Both learn from nine tenths of the documents; `held_out` marks the rest.  A NULL text
    is an empty one, and repeated rows count and are scored as often as they occur.
    """
    docs = read(spark, tables, "documents").select("doc_id", "text")
    training = docs.where(~held_out(F.col("doc_id"), 10))
    words = gather_words(stored(count_words(training), "vocabulary"), training.count())
    encoded = encode(docs, words)
    learnt = encoded.where(~held_out(F.col("doc.doc_id"), 10))
    model, emits = train(learnt, words)
    scored = score(encoded, words, model, learn_emissions(learnt, words, model, emits))
    return scored.select("doc.doc_id", held_out(F.col("doc.doc_id"), 10).alias("held_out"), "n_tokens", "n_known",
                         F.lit(words.total).cast("long").alias("train_tokens"), "base_score", "score")

"""Scoring text with a hashed maximum-entropy language model.

A word is predicted in two steps, first its class and then its slot inside the class, so a softmax
runs over 32 + 32 outcomes instead of the vocabulary. Both steps add up weight rows found by hashing
features of the words before: the last word, the last two together, and the second and third last
alone (skips). Every word counts as itself there, however rare. As outcomes, the most frequent words
have a slot of their own; the rest share slots by the hash of their ending, and inside a slot a word
has its smoothed share of the slot's count.

Training is one pass of distributed updates: every task runs mini-batch gradient steps over its
share of the text, and each weight row is averaged over the tasks that met it, weighted by how often
they did. The table of weight rows grows with the text, up to a fixed size. Exact word counts of the
training text come from a shuffle; the most frequent words are broadcast, up to a fixed number,
and the counts of all others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcast.llm.text import ended_words, map_slices, saved

CLASSES = SLOTS = 32
CELLS = CLASSES * SLOTS
# Cells shared by the words that have none of their own.
SHARED_CELLS = 128
# Weight rows: a power of two, about one for every so many tokens of training text, within these bounds.
TOKENS_PER_ROW = 100
LEAST_ROWS, MOST_ROWS = 1 << 13, 1 << 20
# Training tasks: at least so many, and more only with this many tokens in each for every weight row.
LEAST_TASKS, TOKENS_PER_SENT_ROW = 8, 16
# Learned weights are kept as 16-bit multiples of this.
UNIT = np.float32(1 / 1024)
# Words whose counts are broadcast to every task.
HEAD_WORDS = 1 << 17
SMOOTHING = 0.1
# Bytes of words that a task counts before it hands the counts on.
COUNTED_BYTES = 1 << 26
_PLACE_BITS = 12
BATCH_TOKENS = 1 << _PLACE_BITS
LEARNING_RATE = 0.15
# Stands for the places before a text.
START = -1
# Weight rows that are changed together.
_CACHED_ROWS = 512
# Weight rows that are sent together.
_BLOCK_ROWS = 512
_SENT_BLOCKS = 64
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class Vocabulary(dict):
    """Numbers of the most frequent words; any other word gets a number after them, by its hash and its ending."""

    def __init__(self, words: list[bytes], size: int):
        super().__init__((word, i) for i, word in enumerate(words))
        self.size = size

    def numbers(self, words: pa.Array) -> np.ndarray:
        """The number of each word; every distinct one is looked up once."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.get, distinct, repeat(-1)), np.int64, len(distinct))
        other = np.flatnonzero(numbers < 0)
        numbers[other] = [self.size + crc32(word) * SHARED_CELLS + crc32(word[-2:]) % SHARED_CELLS for word in distinct[other]]
        return numbers[encoded.indices.to_numpy()]

    def places(self, numbers: np.ndarray) -> np.ndarray:
        """Where each number stands in a table of the frequent words followed by the shared cells."""
        return np.where(numbers < self.size, numbers, self.size + (numbers - self.size) % SHARED_CELLS)


@dataclass
class Model:
    """Weights by hashed feature, in multiples of ``unit``, and the bias of each class and of each slot in it."""

    class_bias: np.ndarray
    slot_bias: np.ndarray
    class_rows: np.ndarray
    slot_rows: np.ndarray
    unit: np.float32 = np.float32(1)


def _features(numbers: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """64-bit hashes of the four features of every word: the last, second last and third last word, and the last two.

    ``numbers`` holds the words of the texts one after the other, ``begins`` where each text begins.
    """
    stream = np.insert(numbers, np.repeat(begins[:-1], 3), START)
    at = np.flatnonzero(stream != START)
    last, second, third = (stream[at - i].astype(np.uint64) + np.uint64(1) for i in (1, 2, 3))
    mixed = np.stack([last * _MIX[0], second * _MIX[1] + _MIX[4], third * _MIX[2] + _MIX[3], (last * _MIX[3] ^ (last >> np.uint64(7))) + second * _MIX[4]])
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX[1]
    return mixed ^ (mixed >> np.uint64(29))


def _rows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The weight rows of hashed features in a table of ``size`` rows, a power of two."""
    return (hashes * _MIX[0] >> np.uint64(65 - size.bit_length())).astype(np.int64)


def _class_step(model: Model, cells: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The odds of the classes and their sums, the true class, and the rows of the features in the class table."""
    rows = _rows(hashes, len(model.class_rows))
    return *_odds(model.class_rows, rows, model.unit, model.class_bias), cells // SLOTS, rows


def _slot_step(model: Model, cells: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The odds of the slots inside the true class and their sums, the true slot, and the rows of the features in the slot table."""
    classes = cells // SLOTS
    rows = _rows(hashes + (classes + 1).astype(np.uint64) * _MIX[2], len(model.slot_rows))
    return *_odds(model.slot_rows, rows, model.unit, model.slot_bias.take(classes, axis=0)), cells % SLOTS, rows


def _odds(weights: np.ndarray, rows: np.ndarray, unit: np.float32, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a softmax divides, and by what: scoring needs the quotient of the true outcome only."""
    logits = weights.take(rows[0], axis=0).astype(np.float32, copy=False)
    for own in rows[1:]:
        logits += weights.take(own, axis=0)
    logits *= unit
    logits += bias
    odds = np.exp(np.minimum(logits, 60, out=logits), out=logits)
    return odds, odds @ np.ones(SLOTS, np.float32)


def log_probabilities(model: Model, cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """log10 of the probability of every cell, given the hashed features of the words before it."""
    out = np.empty(len(cells))
    for i in range(0, len(cells), BATCH_TOKENS):
        c = cells[i : i + BATCH_TOKENS]
        at, chance = np.arange(len(c)), 1.0
        for step in (_class_step, _slot_step):
            odds, sums, true, _ = step(model, c, hashes[:, i : i + BATCH_TOKENS])
            chance = chance * (odds[at, true] / sums).astype(float)
        out[i : i + BATCH_TOKENS] = np.log10(chance + 1e-30)
    return out


def _step(weights: np.ndarray, squares: np.ndarray, met: np.ndarray, rows: np.ndarray, error: np.ndarray, norms: np.ndarray) -> None:
    """One adaptive gradient step on the rows of one feature that a batch touched; ``norms`` are those of the errors."""
    # Row and place in one number: sorting it is faster than sorting places by row.
    ordered = np.sort(rows.astype(np.uint32) << _PLACE_BITS | np.arange(len(rows), dtype=np.uint32))
    sorted_rows, places = ordered >> _PLACE_BITS, (ordered & (BATCH_TOKENS - 1)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], sorted_rows[1:] != sorted_rows[:-1]]))
    times = np.diff(starts, append=len(rows))
    touched, first = sorted_rows[starts].astype(np.int64), places[starts]
    met[touched] += times.astype(np.float32)
    # Most rows are met once in a batch: their error needs no sum.
    change, square = error.take(first, axis=0), norms.take(first)
    often = np.flatnonzero(times > 1)
    if len(often):
        n = times[often]
        sums = np.add.reduceat(error.take(places[np.repeat(times > 1, times)], axis=0), np.cumsum(n) - n, axis=0)
        change[often], square[often] = sums, _norms(sums)
    square += squares.take(touched)
    squares[touched] = square
    change *= (LEARNING_RATE / np.sqrt(square + 0.1))[:, None]
    whole, changed = _whole_rows(weights), _whole_rows(change)
    # Few rows at a time, so that they are still in the processor's cache when they are written.
    for i in range(0, len(touched), _CACHED_ROWS):
        some = touched[i : i + _CACHED_ROWS]
        change[i : i + _CACHED_ROWS] += weights.take(some, axis=0)
        whole[some] = changed[i : i + _CACHED_ROWS]


def _norms(errors: np.ndarray) -> np.ndarray:
    """The mean square of each row."""
    return np.einsum("ij,ij->i", errors, errors) / errors.shape[1]


def _whole_rows(table: np.ndarray) -> np.ndarray:
    """The rows of a table as single elements, which numpy writes faster to given places than rows of numbers."""
    return table.view(f"V{table.strides[0]}").ravel()


def _trainer(start: Model, head, size: int, slots: bool):
    """Trains one of the two tables, classes or slots: neither is used in the other's steps, so no task holds both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, cell_of, _ = head.value
        table, none = np.zeros((size, SLOTS), np.float32), np.zeros((0, SLOTS), np.float32)
        model = Model(start.class_bias, start.slot_bias, none if slots else table, table if slots else none)
        squares, met = np.zeros((2, size), np.float32)
        step = _slot_step if slots else _class_step
        for batch in batches:
            tokens, begins = ended_words(batch.column("text"))
            numbers = vocabulary.numbers(tokens)
            every, hashes = cell_of[vocabulary.places(numbers)], _features(numbers, begins)
            for i in range(0, len(every), BATCH_TOKENS):
                error, sums, true, rows = step(model, every[i : i + BATCH_TOKENS], hashes[:, i : i + BATCH_TOKENS])
                error /= -sums[:, None]
                error[np.arange(len(true)), true] += 1
                norms = _norms(error)
                for own in rows:
                    _step(table, squares, met, own, error, norms)
        flat, times = table.reshape(-1, _BLOCK_ROWS, SLOTS), met.reshape(-1, _BLOCK_ROWS)
        parts, first = np.flatnonzero(times.any(axis=1)), len(flat) if slots else 0
        for i in range(0, len(parts), _SENT_BLOCKS):
            some = parts[i : i + _SENT_BLOCKS]
            yield _blocks(some + first, times[some], flat[some])

    return run


def _blocks(parts: np.ndarray, times: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    """One row for each block of weight rows: its number, how often each of its rows was met, and the weights."""
    whole = np.clip(np.rint(weights / UNIT), -32767, 32767).astype(np.int16)
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), _binary(times.astype(np.float32)), _binary(whole)], ["part", "times", "weights"])


def _binary(values: np.ndarray) -> pa.Array:
    """The bytes of each element of the first axis, without copying them."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * (values.nbytes // len(values))
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of every weight row over the tasks that met it, weighted by how often they did."""
    totals: dict[int, np.ndarray] = {}
    met: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, times, weights in zip(*(column.to_pylist() for column in batch.columns)):
            n = np.frombuffer(times, np.float32)
            totals[part] = totals.get(part, 0) + (n * UNIT)[:, None] * np.frombuffer(weights, np.int16).reshape(_BLOCK_ROWS, SLOTS)
            met[part] = met.get(part, 0) + n
    for part, total in totals.items():
        yield _blocks(np.array([part]), met[part][None], (total / np.maximum(met[part], 1)[:, None])[None])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Array] = []
    size = 0

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(pa.chunked_array(held).value_counts().flatten(), ["word", "n"])

    for batch in batches:
        held.append(ended_words(batch.column("text"))[0])
        size += held[-1].nbytes
        if size > COUNTED_BYTES:
            yield out()
            held, size = [], 0
    if held:
        yield out()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (binary) and its count ``n`` over all texts; the end of each text counts as the empty word."""
    return map_slices(docs.select("text"), _count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """At most ``most`` of the most frequent words with their counts, in falling order.

    Counts are put into eight classes for each doubling, and as many classes are taken as fit: the
    driver gets one row per class and the words chosen, whatever the size of the vocabulary.
    """
    level = F.floor(F.log2("n") * 8)
    held, least = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), key=lambda r: -r.level):
        held += row["count"]
        if held > most:
            break
        least = row.level
    if least is None:
        return []
    found = counts.where(level >= least).select("word", "n").toArrow()
    return sorted(zip(found.column("word").to_pylist(), found.column("n").to_pylist()), key=lambda x: (-x[1], x[0]))


def _scorer(learned, head, mass: np.ndarray):
    """Scores texts as far as broadcast counts reach, and lists the words whose counts are to be joined."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, (vocabulary, cell_of, log_of) = learned.value, head.value
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens, begins = ended_words(batch.column("text"))
            numbers = vocabulary.numbers(tokens)
            places, known = vocabulary.places(numbers), numbers < vocabulary.size
            cells, logs = cell_of[places], log_of[places]
            shared = cells >= CELLS - SHARED_CELLS
            chances = log_probabilities(model, cells, _features(numbers, begins))
            chances[shared] += logs[shared] - mass[cells[shared] - (CELLS - SHARED_CELLS)]
            # Text and word in one number: each pair is listed once, in order of text.
            rare, owners = tokens.filter(pa.array(~known)).dictionary_encode(), np.repeat(np.arange(batch.num_rows), np.diff(begins))[~known]
            distinct = max(1, len(rare.dictionary))
            pairs, times = np.unique(owners * distinct + rare.indices.to_numpy(), return_counts=True)
            ends = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * distinct), pa.int32())
            columns = np.diff(begins), *(np.add.reduceat(c, begins[:-1]) for c in (known.astype(np.int64), logs, chances))
            lists = (pa.ListArray.from_arrays(ends, values) for values in (rare.dictionary.take(pa.array(pairs % distinct)), pa.array(times)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), *map(pa.array, columns), *lists],
                ["id", "held_out", "n_tokens", "n_head", "head_base", "head_score", "rare", "times"],
            )

    return run


def language_model_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                          head_words: int = HEAD_WORDS) -> DataFrame:
    """log10 probability of every text under a model learned from the rows that are not ``held_out``.

    Returns one row per input row: the id, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (a smoothed word-count model) and
    ``score`` (the maximum-entropy model).

    A null, empty or blank text is the end token alone. Without any training text every word is
    unknown and the model is uniform. Repeated rows are scored and counted as often as they occur,
    and ids may be null or repeated. Other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    train = source.where("NOT held_out")
    counts = saved(word_counts(train), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    head = _most_frequent(counts, head_words)
    alone = CELLS - SHARED_CELLS
    vocabulary = Vocabulary([word for word, _ in head], head_words)
    # The logarithms of counts that are joined later are 0 here.
    log_of = np.zeros(head_words + SHARED_CELLS)
    log_of[: len(head)] = np.log10(np.array([n for _, n in head]) + SMOOTHING)
    cell_of = np.zeros(head_words + SHARED_CELLS, np.int64)
    cell_of[:alone] = np.arange(alone)
    cell_of[alone : len(head)] = [alone + crc32(word[-2:]) % SHARED_CELLS for word, _ in head[alone:]]
    cell_of[head_words:] = np.arange(alone, CELLS)
    own = spark.createDataFrame([(word,) for word, _ in head[:alone]], "word binary")
    ending = (F.crc32(F.expr("substring(word, -2, 2)")) % SHARED_CELLS).cast("int")
    rest = counts.join(F.broadcast(own), "word", "left_anti").groupBy(ending.alias("cell")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    size, spread = np.full(CELLS, SMOOTHING), np.full(SHARED_CELLS, SMOOTHING)
    for r in rest:
        spread[r.cell] += r.n + SMOOTHING * r.words
        size[alone + r.cell] += r.n
    size[: len(head[:alone])] += [n for _, n in head[:alone]]
    by_class = size.reshape(CLASSES, SLOTS)
    rows = min(MOST_ROWS, max(LEAST_ROWS, 1 << (total // TOKENS_PER_ROW).bit_length()))
    tables = np.zeros((2, rows, SLOTS), np.int16)
    model = Model(
        np.log(by_class.sum(axis=1) / size.sum()).astype(np.float32)[None, :],
        np.log(by_class / by_class.sum(axis=1, keepdims=True)).astype(np.float32),
        *tables,
        UNIT,
    )
    shared = spark.sparkContext.broadcast((vocabulary, cell_of, log_of))
    bias = Model(model.class_bias, model.slot_bias, tables[0, :0], tables[1, :0])
    # Every task sends its own table, so small partitions are trained on together.
    tasks = max(LEAST_TASKS, total // (TOKENS_PER_SENT_ROW * rows))
    texts, kind = train.select("text").coalesce(tasks), "part int, times binary, weights binary"
    weights = map_slices(texts, _trainer(bias, shared, rows, False), kind).union(map_slices(texts, _trainer(bias, shared, rows, True), kind))
    # Twice, so that no task reads the weights of all training tasks, but of about sixteen.
    some = weights.repartition(F.col("part"), F.pmod(F.xxhash64("weights"), F.lit(-(-tasks // 16)))).mapInArrow(_average, weights.schema)
    blocks = tables.reshape(-1, _BLOCK_ROWS, SLOTS)
    for r in some.repartition("part").mapInArrow(_average, weights.schema).select("part", "weights").toLocalIterator():
        blocks[r.part] = np.frombuffer(r.weights, np.int16).reshape(_BLOCK_ROWS, SLOTS)
    learned = spark.sparkContext.broadcast(model)

    scored = map_slices(
        source.withColumn("row", F.monotonically_increasing_id()).select(F.struct("id", "row").alias("id"), "held_out", "text"),
        _scorer(learned, shared, np.log10(spread)),
        f"id struct<id: {source.schema['id'].dataType.simpleString()}, row: long>, held_out boolean, n_tokens long, n_head long, "
        "head_base double, head_score double, rare array<binary>, times array<long>",
    )
    scored = saved(scored, "head-scores")
    rare = scored.select("id.row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
    joined = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("log"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("found"),
    )
    log = F.coalesce("log", F.lit(0.0))
    return scored.select("id.id", "id.row", "held_out", "n_tokens", "n_head", "head_base", "head_score").join(joined, "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("n_head") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("head_base") + log - F.col("n_tokens") * math.log10(total + SMOOTHING * (distinct + 1))).alias("base_score"),
        (F.col("head_score") + log).alias("score"),
    )

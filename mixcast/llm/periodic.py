"""Periodic runs of words, found by block convolution.

A run is a stretch in which words a fixed period apart are equal, at least four periods long and as long
as it can be. Such a run holds, at one of the dyadic scales, a whole block that occurs again one period
later. So at every scale the text is cut into blocks, and each is compared with the window behind it at
all distances at once: the sum of squared differences between the word numbers comes from a convolution
by a number-theoretic transform, in whole numbers and without rounding. Where it is zero the block
occurs again, and the distance is the seed of a run, which is then extended word by word.

Blocks with a word that does not occur again within the window cannot repeat and are left out. Texts are
handled many at a time, one after the other, with a word of its own between two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mixcast.llm.text import map_slices, texts_of

LEAST_WORDS, LEAST_PERIODS = 6, 4
# A prime that leaves 1 when divided by 2^27, and a number whose powers are all others: transforms of up to 2^27 numbers.
PRIME, ROOT = 2013265921, 31
# Numbers that are transformed together.
TRANSFORM_NUMBERS = 1 << 19
# Words that are compared together when a run is extended.
STEP_WORDS = 4096


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` (a power of two) powers of ``base`` modulo the prime."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), PRIME)) % PRIME])
    return out


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of every row, whose length is a power of two."""
    count, n = rows.shape
    root = pow(ROOT, (PRIME - 1) // n, PRIME)
    twiddle = _powers(pow(root, PRIME - 2, PRIME) if inverse else root, max(1, n // 2))
    # Each step halves the length of the transforms left, and doubles their number; the order stays natural.
    x, half, stride = rows.reshape(count, n, 1), n // 2, 1
    while half:
        a, b = x[:, :half], x[:, half:]
        both = np.empty((count, half, 2, stride), np.uint64)
        np.remainder(a + b, PRIME, out=both[:, :, 0])
        np.remainder((a + (PRIME - b)) * twiddle[::stride][None, :half, None], PRIME, out=both[:, :, 1])
        half, stride = half // 2, stride * 2
        x = both.reshape(count, half * 2 or 1, stride)
    out = x.reshape(count, n)
    return out * np.uint64(pow(n, PRIME - 2, PRIME)) % PRIME if inverse else out


def block_occurrences(numbers: np.ndarray, starts: np.ndarray, size: int, most: int) -> np.ndarray:
    """Whether the block of ``size`` words at each start occurs again at each distance up to ``most``.

    Equality modulo the prime: no occurrence is missed, and a false one is as likely as one in two billion.
    """
    n = 1 << (size + most - 1).bit_length()
    windows = numbers[starts[:, None] + np.arange(size + most)].astype(np.uint64)
    text = np.zeros((len(starts), n), np.uint64)
    text[:, : size + most] = windows
    block = np.zeros((len(starts), n), np.uint64)
    # Turned around, so that the convolution's sums run along the block.
    block[:, 0], block[:, n - size + 1 :] = windows[:, 0], windows[:, size - 1 : 0 : -1]
    products = transform(transform(block) * transform(text) % PRIME, inverse=True)[:, : most + 1]
    squares = np.zeros((len(starts), size + most + 1), np.uint64)
    np.cumsum(windows * windows % PRIME, axis=1, out=squares[:, 1:])
    own, other = squares[:, size : size + 1], squares[:, size : size + most + 1] - squares[:, : most + 1]
    return (own + other + 2 * (PRIME - products)) % PRIME == 0


def _extended(numbers: np.ndarray, start: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``start`` in which words ``period`` apart are equal: begin and end."""
    low = start
    while True:
        first = max(0, low - STEP_WORDS)
        other = np.flatnonzero(numbers[first:low] != numbers[first + period : low + period])
        if len(other):
            low = first + int(other[-1]) + 1
            break
        low = first
        if not low:
            break
    high, last = start, len(numbers) - period
    while high < last:
        end = min(last, high + STEP_WORDS)
        other = np.flatnonzero(numbers[high:end] != numbers[high + period : end + period])
        if len(other):
            high += int(other[0])
            break
        high = end
    return low, high + period


def _next_places(numbers: np.ndarray) -> np.ndarray:
    """How far ahead every word occurs again; the length of the text if it does not."""
    order = np.argsort(numbers, kind="stable")
    ahead = np.full(len(numbers), len(numbers), np.int64)
    same = numbers[order[1:]] == numbers[order[:-1]]
    ahead[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return ahead


def periodic_runs(numbers: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """Begin, end and smallest period of every run in a text of word numbers.

    ``longest`` is the length of its longest part without a word that occurs once only.
    """
    runs: list[tuple[int, int, int]] = []
    ahead, size = _next_places(numbers), 2
    # Behind the text stands a word that occurs nowhere else.
    padded = np.concatenate([numbers, np.full(4 * longest + 8, numbers.max(initial=0) + 1, numbers.dtype)])
    while LEAST_PERIODS * ((2 * size + 1) // 3) <= longest:
        # A run of period p holds a whole block that occurs again p words later if 2 * size - 1 <= 3 * p.
        least, most = (2 * size + 1) // 3, (4 * size + 1) // 3 - 1
        whole = len(numbers) // size
        starts = np.flatnonzero(ahead[: whole * size].reshape(whole, size).max(axis=1, initial=0) <= most) * size
        seeds = []
        at_once = max(1, TRANSFORM_NUMBERS // (4 * size))
        for i in range(0, len(starts), at_once):
            some = starts[i : i + at_once]
            found = block_occurrences(padded, some, size, most)
            found[:, :least] = False
            for begin, end, period in (r for r in runs if r[1] - r[0] >= size + least):
                _forget(found, some, size, begin, end, period)
            rows, distances = np.nonzero(found)
            seeds.append(np.stack([distances, some[rows]]))
        if seeds:
            runs += _runs_of(numbers, size, *np.concatenate(seeds, axis=1))
        size *= 2
    return sorted(runs)


def _runs_of(numbers: np.ndarray, size: int, distances: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The runs that grow from seeds: blocks of one scale, each with a distance at which it occurs again."""
    order, now, end = np.lexsort((starts, distances)), 0, 0
    for period, start in zip(distances[order].tolist(), starts[order].tolist()):
        if period == now and start + size + period <= end:
            continue
        begin, end = _extended(numbers, start, period)
        now = period
        if end - begin >= max(LEAST_WORDS, LEAST_PERIODS * period) and not _has_smaller(numbers[begin:end], period):
            yield begin, end, period


def _has_smaller(run: np.ndarray, period: int) -> bool:
    """Whether a stretch of several periods also has a smaller one, which then divides the period."""
    left, factor = period, 2
    while left > 1:
        if factor * factor > left:
            factor = left
        if left % factor:
            factor += 1
            continue
        part = period // factor
        if (run[:period] == run[part : part + period]).all():
            return True
        while left % factor == 0:
            left //= factor
    return False


def _forget(found: np.ndarray, starts: np.ndarray, size: int, begin: int, end: int, period: int) -> None:
    """Clears occurrences that lie with their block in a known run, a multiple of its period apart."""
    first, last = np.searchsorted(starts, [begin, end - size])
    rows = starts[first:last]
    if not len(rows):
        return
    steps = np.arange(0, found.shape[1], period)
    part = found[first:last, ::period]
    part &= rows[:, None] + steps + size > end


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.split() for text in texts_of(batch.column("text"))]
        known: dict[bytes, int] = {}
        parts, begins, at = [], [], 0
        for i, words in enumerate(texts):
            begins.append(at)
            parts.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
            at += len(words) + 1
        # The word between two texts occurs once.
        ends = [np.array([len(known) + i], np.int64) for i in range(len(texts))]
        stream = np.concatenate([x for pair in zip(parts, ends) for x in pair]) if texts else np.empty(0, np.int64)
        found: list[list[dict]] = [[] for _ in texts]
        for begin, end, period in periodic_runs(stream, max(map(len, texts), default=0)):
            i = int(np.searchsorted(begins, begin, side="right")) - 1
            found[i].append({"start": begin - begins[i], "length": end - begin, "period": period})
        collapsed = []
        for words, runs in zip(texts, found):
            kept = np.ones(len(words), bool)
            for run in runs:
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            collapsed.append(b" ".join(words if not runs else [words[i] for i in np.flatnonzero(kept)]))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(found, kind), pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"]
        )


def collapsed_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to its first period.

    Returns one row per input row: the id, ``runs`` (``start`` in words from 0, ``length`` and smallest
    ``period``, by start and period) and ``collapsed`` (the words left, joined by one space). A run is at
    least 6 words and four periods long.

    Null, empty and blank texts have no runs and an empty ``collapsed``. Runs may overlap; a word goes if
    any run repeats it. Ids may be null or repeated. Other columns are ignored.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    found = map_slices(source, _described, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)

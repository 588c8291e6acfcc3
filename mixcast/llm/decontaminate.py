"""Finding benchmark passages in documents, also where words were changed.

A random walk over the words of a passage (it repeats or advances by a coin that depends on the word
and the step) turns edit distance into Hamming distance: two similar passages soon walk in step
again. Sampled places of the walk are hashed, many times over, and a document window that shares a
hash with a passage of its size is compared with it by exact edit distance.

A window begins where a run of words stands at the same place of a passage. Up to ``edits`` changed
words leave one of ``edits`` + 1 separate runs whole, so every passage within the limit has its window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.llm.text import map_slices, texts_of, word_hashes

# Share of a passage's words that may be changed, left out or added.
EDIT_PERCENT = 20
# At the most edits allowed, these find at least 98 of 100 passages; with fewer edits, nearly all.
WALKS, SAMPLES, PLACES = 10, 20, 3
# Benchmark passages that are held by the tasks at a time.
BLOCK_ITEMS = 20_000
_PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def plain_words(text: bytes) -> list[bytes]:
    """Words in lower case, without ASCII punctuation."""
    return text.decode().lower().encode().translate(_PUNCTUATION).split()


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total += words[i : i + n] * _ODD[i]
    return total ^ (total >> np.uint64(31))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _ODD[1]
    return x ^ (x >> np.uint64(29))


def walk_hashes(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For every window, the hashes of the sampled places of its random walks.

    ``windows`` holds a row of word hashes for each, filled up with zeros behind its length. Windows
    of one length take the same walks and are sampled at the same places.
    """
    count, width = windows.shape
    padded = np.column_stack([windows, np.zeros((count, 1), np.uint64)])
    rows, found = np.arange(count), []
    places = np.random.default_rng(11).random((WALKS, SAMPLES, PLACES))
    for walk in range(WALKS):
        at, seen = np.zeros(count, np.int64), np.empty((count, 2 * width), np.uint64)
        for step, coin in enumerate(_mixed(np.arange(1, 2 * width + 1, dtype=np.uint64) * _ODD[0] + np.uint64(walk))):
            word = padded[rows, at]
            seen[:, step] = word
            at = np.minimum(at + (((word ^ coin) * _ODD[0]) >> np.uint64(63)).astype(np.int64), lengths)
        for sample in places[walk]:
            key = lengths.astype(np.uint64) * np.uint64(4096) + np.uint64(len(found))
            for place in sample:
                key = _mixed(key ^ seen[rows, (place * 2 * lengths).astype(np.int64)])
            found.append(key)
    return np.column_stack(found)


def _bitmap(keys: np.ndarray) -> np.ndarray:
    found = np.zeros(1 << 22, bool)
    found[keys & np.uint64(len(found) - 1)] = True
    return found


class Passages:
    """A block of benchmark passages: their words, their runs and the hashes of their walks."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = [(i, w) for i, text in items if (w := plain_words(text))]
        self.edits = [len(w) * EDIT_PERCENT // 100 for _, w in self.items]
        runs: dict[int, dict[int, set[tuple[int, int]]]] = defaultdict(lambda: defaultdict(set))
        buckets: dict[int, set[int]] = defaultdict(set)
        every = [word_hashes(words) for _, words in self.items]
        for n, hashes in enumerate(every):
            words = self.items[n][1]
            size = min(3, len(words) // (self.edits[n] + 1))
            for at, run in enumerate(_runs(hashes, size).tolist()):
                runs[size][run].add((len(words), at))
        order = sorted(range(len(every)), key=lambda n: len(every[n]))
        for i in range(0, len(order), 1024):
            part = order[i : i + 1024]
            lengths = np.array([len(every[n]) for n in part])
            table = np.zeros((len(part), lengths.max()), np.uint64)
            for row, n in zip(table, part):
                row[: len(every[n])] = every[n]
            for n, keys in zip(part, walk_hashes(table, lengths).tolist()):
                for key in keys:
                    buckets[key].add(n)
        self.runs, self.buckets = {size: dict(r) for size, r in runs.items()}, dict(buckets)
        self.run_maps = {size: _bitmap(np.array(list(r), np.uint64)) for size, r in runs.items()}
        self.bucket_map = _bitmap(np.array(list(buckets), np.uint64))

    def found_in(self, texts: list[bytes]) -> list[tuple[int, int, int, int]]:
        """Number of the text, item, edits and item words of every passage found, each with its fewest edits."""
        # Windows by size class, so that a long passage does not widen the table of the short ones.
        windows: dict[int, list[tuple[int, int, int, np.ndarray]]] = defaultdict(list)
        held: dict[int, list[bytes]] = {}
        for i, text in enumerate(texts):
            words = plain_words(text)
            hashes, starts = word_hashes(words), set()
            for size, runs in self.runs.items():
                own = _runs(hashes, size)
                for at in np.flatnonzero(self.run_maps[size][own & np.uint64((1 << 22) - 1)]).tolist():
                    starts.update((length, at - offset) for length, offset in runs.get(int(own[at]), ()))
            if starts:
                held[i] = words
                for length, start in starts:
                    windows[length.bit_length()].append((i, start, length, hashes[max(0, start) : start + length]))
        best: dict[tuple[int, int], int] = {}
        for members in windows.values():
            for begin in range(0, len(members), 4096):
                part = members[begin : begin + 4096]
                lengths = np.array([length for _, _, length, _ in part])
                table = np.zeros((len(part), lengths.max()), np.uint64)
                for row, (_, start, _, hashes) in zip(table, part):
                    row[max(0, -start) : max(0, -start) + len(hashes)] = hashes
                keys = walk_hashes(table, lengths)
                candidates = defaultdict(set)
                for row, column in zip(*np.nonzero(self.bucket_map[keys & np.uint64((1 << 22) - 1)])):
                    candidates[row].update(self.buckets.get(int(keys[row, column]), ()))
                for row, found in candidates.items():
                    i, start, length, _ = part[row]
                    for n in found:
                        most = self.edits[n]
                        edits = edits_inside(self.items[n][1], held[i][max(0, start - most) : start + length + most])
                        if edits <= most:
                            best[i, n] = min(edits, best.get((i, n), edits))
        return [(i, self.items[n][0], edits, len(self.items[n][1])) for (i, n), edits in sorted(best.items())]


def edits_inside(passage: list[bytes], window: list[bytes]) -> int:
    """The fewest word edits that turn a passage into some stretch of the window (bit-parallel)."""
    size = len(passage)
    places: dict[bytes, int] = {}
    for i, word in enumerate(passage):
        places[word] = places.get(word, 0) | 1 << i
    whole, top = (1 << size) - 1, 1 << (size - 1)
    up, down, now = whole, 0, size
    best = now
    for word in window:
        same = places.get(word, 0)
        rows = same | down
        across = (((same & up) + up) ^ up) | same
        more, less = down | ~(across | up) & whole, up & across
        now += bool(more & top) - bool(less & top)
        best = min(best, now)
        more, less = more << 1 & whole, less << 1 & whole
        up, down = less | ~(rows | more) & whole, more & rows
    return best


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The benchmark passages that occur in documents with at most a fifth of their words edited.

    Returns one row per document and item: both ids, ``edits`` (words changed, left out or added),
    ``item_words`` and ``similarity`` (1 - edits / item_words). Case and punctuation do not count.

    Null and empty texts match nothing. An item of fewer than five words has no fifth to spare and matches
    only as it stands. Repeated documents and
    items are reported once for each id. The benchmark is read in blocks of a fixed number of items,
    each compared with all documents. Other columns are ignored.
    """
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).distinct()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    result = None
    for block in range(blocks):
        members = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        passages = docs.sparkSession.sparkContext.broadcast(Passages([(r.item, r.text.encode()) for r in members]))

        def run(batches: Iterator[pa.RecordBatch], passages=passages) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = passages.value.found_in(texts_of(batch.column("text")))
                at, *columns = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(at, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)], ["id", "item", "edits", "item_words"]
                )

        found = map_slices(source, run, f"id {source.schema['id'].dataType.simpleString()}, item long, edits long, item_words long")
        result = found if result is None else result.union(found)
    best = result.groupBy("id", "item").agg(F.min_by(F.struct("edits", "item_words"), F.col("edits") / F.col("item_words")).alias("x"))
    return best.select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "x.edits", "x.item_words", (1 - F.col("x.edits") / F.col("x.item_words")).alias("similarity")
    )

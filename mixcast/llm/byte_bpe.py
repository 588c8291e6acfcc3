"""Byte-level byte-pair encoding and decoding with a two-tier lookup.

A piece of text that is itself in the vocabulary is found in one step, in a minimal perfect hash
table: as many slots as tokens, and a stored displacement that keeps any two tokens apart. Any other
piece is merged from its bytes: they form a linked list, and a heap yields the lowest-ranked pair.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from mixcast.llm.text import map_slices, texts_of

# How texts are split into pieces before encoding: the pattern published with the vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces whose ids a Python worker remembers between batches.
REMEMBERED_PIECES = 1_000_000
_SPREAD = 0x9E3779B97F4A7C15
_64 = (1 << 64) - 1


class PerfectHash:
    """Finds the rank of a token in a table without empty slots."""

    def __init__(self, ranks: dict[bytes, int]):
        self.slots = len(ranks)
        self.groups = max(1, self.slots // 2)
        members: list[list[tuple[int, bytes]]] = [[] for _ in range(self.groups)]
        for token in ranks:
            h = xxh3_64_intdigest(token)
            members[h % self.groups].append((h, token))
        self.moves = [0] * self.groups
        self.tokens: list[bytes | None] = [None] * self.slots
        # Large groups first, while there is room; a group of one takes any slot left.
        order = sorted(range(self.groups), key=lambda g: -len(members[g]))
        for g in order:
            if len(members[g]) < 2:
                break
            move = 0
            while True:
                places = {self._place(h, move) for h, _ in members[g]}
                if len(places) == len(members[g]) and all(self.tokens[p] is None for p in places):
                    break
                move += 1
            self.moves[g] = move
            for h, token in members[g]:
                self.tokens[self._place(h, move)] = token
        free = (i for i, t in enumerate(self.tokens) if t is None)
        for g in order:
            if len(members[g]) == 1:
                slot = next(free)
                self.moves[g] = -1 - slot
                self.tokens[slot] = members[g][0][1]
        self.ranks = [ranks[t] for t in self.tokens]

    def _place(self, h: int, move: int) -> int:
        x = (h ^ move * _SPREAD) & _64
        x = (x ^ (x >> 32)) * 0xBF58476D1CE4E5B9 & _64
        return (x ^ (x >> 29)) % self.slots

    def get(self, token: bytes) -> int | None:
        h = xxh3_64_intdigest(token)
        move = self.moves[h % self.groups]
        slot = -1 - move if move < 0 else self._place(h, move)
        return self.ranks[slot] if self.tokens[slot] == token else None


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, one base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


class ByteEncoding:
    """Encodes texts by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.whole = PerfectHash(ranks)
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        # Every way to put a token together from two others.
        self.pairs = {
            (left, right): rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None
        }
        self.known: dict[str, bytes] = {}

    def merged(self, piece: bytes) -> list[int]:
        """The ids of a piece that is not a token: merges its lowest-ranked pair, leftmost first, until none is left."""
        n, pairs = len(piece), self.pairs
        ids = [self.bytes[b] for b in piece]
        # Part i is followed by part after[i]; a part that was merged into the one before it has id -1.
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, ids[i], ids[i + 1]) for i in range(n - 1) if (rank := pairs.get((ids[i], ids[i + 1]))) is not None]
        heapify(heap)
        while heap:
            rank, i, left, right = heappop(heap)
            other = after[i]
            if ids[i] != left or other >= n or ids[other] != right:
                continue
            ids[i], ids[other] = rank, -1
            end = after[i] = after[other]
            if end < n:
                before[end] = i
                if (r := pairs.get((rank, ids[end]))) is not None:
                    heappush(heap, (r, i, rank, ids[end]))
            if i and (r := pairs.get((ids[before[i]], rank))) is not None:
                heappush(heap, (r, before[i], ids[before[i]], rank))
        return [x for x in ids if x >= 0]

    def encode(self, text: str, pattern) -> bytes:
        """The ids of a text as 32-bit numbers."""
        known = self.known
        pieces = pattern.findall(text)
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            if len(known) > REMEMBERED_PIECES:
                known.clear()
            for piece in set(pieces).difference(known):
                data = piece.encode()
                rank = self.whole.get(data)
                known[piece] = np.array(self.merged(data) if rank is None else [rank], np.int32).tobytes()
            return b"".join(map(known.__getitem__, pieces))


def encoded(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every text by the rank file at the path ``ranks``, without special tokens.

    The file is read on the driver only, and its tables, whose size the vocabulary fixes, are
    broadcast. Returns one row per input row: the id and ``ids``, empty for a null or empty text.
    Ids of rows may be null or repeated, other columns are ignored.
    """
    encoding = docs.sparkSession.sparkContext.broadcast(ByteEncoding(read_ranks(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(SPLIT)
        for batch in batches:
            found = [encoding.value.encode(t.decode(), pattern) for t in texts_of(batch.column("text"))]
            offsets = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(id_col), ids], [id_col, "ids"])

    source = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_slices(source, run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, ids array<int>")


def decoded(rows: DataFrame, ranks: str, ids_col: str = "ids") -> DataFrame:
    """``rows`` with ``decoded``, the bytes that the token ids of each row stand for.

    Null ids give null, no ids give no bytes. An id outside the vocabulary is an error. A column
    ``decoded`` that is there already is replaced.
    """
    tokens = rows.sparkSession.sparkContext.broadcast({rank: token for token, rank in read_ranks(ranks).items()})
    rows = rows.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens.value.__getitem__
        for batch in batches:
            texts = [None if ids is None else b"".join(map(token, ids)) for ids in map(_listed, batch.column(ids_col))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return map_slices(rows, run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", decoded binary")


def _listed(value: pa.ListScalar) -> list[int] | None:
    return value.values.to_numpy(zero_copy_only=False).tolist() if value.is_valid else None

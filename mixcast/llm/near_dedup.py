"""Near-duplicate documents by circulant MinHash with exact confirmation.

Two fixed permutations of the 32-bit numbers make a whole signature: the first spreads the shingle
hashes, the second is applied once for every coordinate, each time shifted by one more place. Bands
of the signature put similar documents into the same bucket, buckets that share documents form a
family, and inside a family the links are confirmed on the full shingle sets.

Equal shingle sets are one node from the start, so thousands of copies cost one comparison. A large
family is cut into blocks that are compared pair by pair of blocks, each in its own task; a task
returns only a spanning forest of the links it confirmed, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from mixcast.llm.graph import connected_components
from mixcast.llm.text import checkpointed, map_slices, saved, texts_of, word_hashes, words

SHINGLE_WORDS = 5
# 18 bands of 5 coordinates: two sets of similarity 0.85 miss every bucket with probability 3e-5.
BANDS, BAND_ROWS = 18, 5
COORDINATES = BANDS * BAND_ROWS
# Size of one block of a family: its shingles, and 100 more for every document.
BLOCK_SIZE = 300_000
# Rows up to which the table of family members is broadcast (16 bytes each); beyond it is shuffled.
BROADCAST_ROWS = 2_000_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _permuted(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit numbers: odd multiplications and shifts can be undone."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(first)
    x ^= x >> np.uint32(13)
    x *= np.uint32(second)
    x ^= x >> np.uint32(16)
    return x


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the 5-word shingles; fewer words are one shingle, none is an empty set."""
    tokens = words(text)
    if not tokens:
        return np.empty(0, np.uint64)
    if len(tokens) < SHINGLE_WORDS:
        return np.array([xxh3_64_intdigest(b" ".join(tokens))], np.uint64)
    h = word_hashes(tokens)
    n = len(h) - SHINGLE_WORDS + 1
    total = h[:n] * _ODD[0]
    for i in range(1, SHINGLE_WORDS):
        total += h[i : n + i] * _ODD[i]
    return np.unique(total)


def signature(members: np.ndarray) -> np.ndarray:
    """The MinHash coordinates of a non-empty shingle set."""
    spread = _permuted((members >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    shifts = np.arange(COORDINATES, dtype=np.uint32)[:, None]
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(spread), 2048):
        np.minimum(least, _permuted(spread[None, i : i + 2048] + shifts, 0x85EBCA6B, 0xC2B2AE35).min(axis=1), out=least)
    return least


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        for text in texts_of(batch.column("text")):
            members = shingles(text)
            sizes.append(len(members))
            digests.append(xxh3_128_digest(members.tobytes()) if len(members) else None)
            rows = signature(members).reshape(BANDS, BAND_ROWS) if len(members) else []
            bands.append([xxh3_64_intdigest(r.tobytes(), seed=i) - (1 << 63) for i, r in enumerate(rows)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["id", "n_shingles", "digest", "bands"],
        )


def _rare_first(own: list[np.ndarray], values: int) -> list[np.ndarray]:
    """The numbers of each document's shingles, the rarest in the block first."""
    rank = np.empty(values, np.int64)
    rank[np.argsort(np.bincount(np.concatenate(own), minlength=values), kind="stable")] = np.arange(values)
    return [np.sort(rank[places]) for places in own]


def _confirmer(percent: int):
    """Confirms the links inside one block, or between two blocks, and returns a spanning forest of them.

    Two sets that are similar enough share one of their rarest shingles: each has too few others for the
    overlap they need. Only documents that do are compared, on their full sets, so no link is lost and a
    text that many documents have in common brings no comparisons.
    """

    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        ids, side = group["id"].to_numpy(), (group["block"] == group["low"]).to_numpy()
        within = bool((group["low"] == group["high"]).iloc[0])
        sets = [shingles(t.encode() if t else b"") for t in group["text"]]
        sizes = np.array([len(s) for s in sets])
        values, places = np.unique(np.concatenate(sets), return_inverse=True)
        own = _rare_first(np.split(places, np.cumsum(sizes)[:-1]), len(values))
        rare = [o[: n - -(-percent * n // 100) + 1] for o, n in zip(own, sizes.tolist())]
        # The documents that hold each rare shingle, in order.
        held, holders = np.concatenate(rare), np.repeat(np.arange(len(ids)), [len(r) for r in rare])
        order = np.argsort(held, kind="stable")
        holders, begins = holders[order], np.searchsorted(held[order], np.arange(len(values) + 1))
        component, present, links = np.arange(len(ids)), np.zeros(len(values), np.int64), []
        for x in range(1, len(ids)):
            could = (component[:x] != component[x]) & (100 * np.minimum(sizes[:x], sizes[x]) >= percent * np.maximum(sizes[:x], sizes[x]))
            if not within:
                could &= side[:x] != side[x]
            if not could.any():
                continue
            shares = np.zeros(len(ids), bool)
            for value in rare[x].tolist():
                shares[holders[begins[value] : begins[value + 1]]] = True
            near = np.flatnonzero(could & shares[:x])
            if not len(near):
                continue
            present[own[x]] = 1
            for y in near:
                if component[y] != component[x]:
                    common = int(present[own[y]].sum())
                    if 100 * common >= percent * (sizes[x] + sizes[y] - common):
                        links.append((ids[x], ids[y]))
                        component[component == component[y]] = component[x]
            present[own[x]] = 0
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return confirm


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """The group of near-duplicates that every document belongs to.

    Two documents are linked when the Jaccard similarity of their 5-word shingle sets is at least
    ``percent`` hundredths. Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, its own included) and ``kept`` (the id is that smallest).

    Null, empty and blank texts have no shingles and are linked with nothing. A text of fewer than
    five words is linked with its copies only. A row without an id takes the component of its copies,
    or null. Rows that repeat an id are each returned, with the component of their own text. Other
    columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = saved(map_slices(source, _described, "id long, n_shingles long, digest binary, bands array<long>"), "near-signatures")
    sets = rows.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("node"), F.any_value("bands").alias("bands"), F.any_value("n_shingles").alias("n_shingles")
    )
    nodes = checkpointed(sets.where("node IS NOT NULL"))
    places = nodes.select("node", F.explode("bands").alias("bucket"))
    firsts = places.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = places.join(firsts, "bucket").where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    families = connected_components(shared)

    members = families.join(nodes.select("node", "n_shingles"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum(F.col("n_shingles") + 100) / BLOCK_SIZE).cast("int").alias("blocks"))
    members = checkpointed(
        members.join(blocks, "component").select(
            F.col("node").alias("id"), "component", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")
        )
    )
    chosen = F.broadcast(members) if members.count() <= BROADCAST_ROWS else members
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = (
        source.join(chosen, "id")
        .select("id", "text", "component", "block", other)
        .select("id", "text", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    links = pairs.groupBy("component", "low", "high").applyInPandas(_confirmer(percent), "a long, b long")
    linked = connected_components(links)

    found = nodes.select("digest", "node").join(linked, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    result = rows.select("id", "n_shingles", "digest").join(found, "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component"))
    return result.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )

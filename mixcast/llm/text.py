"""Words, word hashes and batches of text shared by the operators of this package."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from mixcast.session import run_dir, shared_dir

# Rows of one Arrow batch that are held as Python objects at a time.
SLICE_ROWS = 512
# Bytes of such rows; a longer text is held alone.
SLICE_BYTES = 1 << 24
# Words as Spark's regular expressions find them: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: A-Z lower-cased, split at ASCII white space (0x20, 0x09-0x0D)."""
    return text.lower().split()


def ended_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The ``words`` of all texts of a string column, each text followed by the empty word, and where each text begins among them.

    The places end with the number of words. Null is the empty text.
    """
    texts = pc.ascii_lower(column.cast(pa.binary()).view(pa.string()).fill_null(""))
    # The space added to each text leaves an empty part behind it, as other white space does before the first word.
    parts = pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, "", " "))
    found, ends = parts.flatten().view(pa.binary()), parts.offsets.to_numpy()
    kept = pc.binary_length(found).to_numpy() > 0
    kept[ends[1:] - 1] = True
    return found.filter(pa.array(kept)), np.insert(np.cumsum(kept), 0, 0)[ends]


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def texts_of(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; null is the empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def map_slices(df: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` over slices of at most ``SLICE_ROWS`` rows and ``SLICE_BYTES`` bytes, which bounds a task's memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows(s for b in batches for i in range(0, b.num_rows, SLICE_ROWS) for s in small_slices(b.slice(i, SLICE_ROWS)))

    return df.mapInArrow(run, schema)


def small_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ``SLICE_BYTES`` bytes, or of one row."""
    if batch.num_rows < 2 or batch.nbytes <= SLICE_BYTES:
        yield batch
        return
    half = batch.num_rows // 2
    yield from small_slices(batch.slice(0, half))
    yield from small_slices(batch.slice(half))


def in_sample(share: float, *keys: str) -> Column:
    """Whether a row is in a sample of about this share, picked by a hash of its keys: no sorting, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) < int(min(1.0, share) * (1 << 53))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back: cuts the lineage."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A small intermediate table, checkpointed in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def remainder(column: str, divisor: int):
    """crc32 of a column's text, modulo ``divisor``: a split that never changes. Null counts as empty."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def list_digests(lists: DataFrame, keys: list[str], numbers: str) -> DataFrame:
    """``keys`` and ``sha256``: the lowercase digest of all numbers of a key, in decimal, joined by commas.

    Each row holds some of a key's numbers in rising order, and all of them lie before or after those of
    the key's other rows. The rows are read as a stream, so a key may have any number of them.
    """
    text = F.array_join(F.col(numbers).cast("array<string>"), ",").alias("_text")
    dealt = lists.where(F.size(numbers) > 0).select(*keys, F.element_at(numbers, 1).alias("_first"), text)
    dealt = dealt.repartition(*keys).sortWithinPartitions(*keys, "_first").drop("_first")
    schema = dealt.select(*keys).schema.add("sha256", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for *key, part in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is not None and key == now:
                    digest.update(b",")
                else:
                    if digest is not None:
                        done.append((*now, digest.hexdigest()))
                    now, digest = key, hashlib.sha256()
                digest.update(part.encode())
            yield _table(done, batch, keys)
        if digest is not None:
            yield _table([(*now, digest.hexdigest())], batch, keys)

    return dealt.mapInArrow(run, schema)


def _table(rows: list[tuple], like: pa.RecordBatch, keys: list[str]) -> pa.RecordBatch:
    kinds = [like.schema.field(k).type for k in keys] + [pa.string()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*keys, "sha256"])

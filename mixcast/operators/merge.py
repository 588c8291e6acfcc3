"""Latest-delivery merge of the pitch feed: one row per pitch key.

The feed re-delivers pitches with a later ``loaded_at`` (sometimes with a
reclassified code) and repeats rows exactly. Merging keeps, per key, the row
with the greatest ``loaded_at``; rows tied on it are ordered by their other
columns so the choice is deterministic and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from mixcast.operators.quality import PITCH_KEY

# Repeated keys are marked by one of 2^28 bits, 32 MB in all, however many there are.
MARK_BITS = 28


def newest_first(version: Column, dtype: DataType) -> Column:
    """A value that is smallest for the latest ``version``."""
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return -F.unix_micros(version.cast("timestamp"))
    if isinstance(dtype, DateType):
        return -F.unix_date(version)
    return -version


def latest_delivery(rows: DataFrame, key: tuple[str, ...] = PITCH_KEY, version: str = "loaded_at") -> DataFrame:
    """One row per key: the latest delivery. Exact repeats collapse.

    Expressed as ``min`` over one struct per row, grouped by the key. The
    struct orders rows newest first (a missing version last), then by the
    other columns ascending with nulls first, which is how Spark orders
    structs, so the chosen row is deterministic and a replayed batch changes
    nothing. Being an aggregate, it is combined inside each scan task before
    the single shuffle by key: copies and re-deliveries of one pitch shrink to
    one row per task, so a key whose copies hold a large part of the feed
    does not land whole in one reducer.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    others = [c for c in rows.columns if c not in key and c != version]
    pick = F.struct(
        F.col(version).isNull().alias("_no_version"),
        newest_first(F.col(version), types[version]).alias("_newest"),
        *[F.col(c) for c in others],
        F.col(version),
    )
    latest = rows.groupBy(*key).agg(F.min(pick).alias("_row"))
    return latest.select(*[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in rows.columns])


def latest_whole_rows(rows: DataFrame, key: tuple[str, ...] = PITCH_KEY, version: str = "loaded_at") -> DataFrame:
    """``latest_delivery`` for wide rows, most of which were delivered once.

    A first pass shuffles nothing but a hash of each key and marks the hashes
    that several rows share in a bitmap of bounded size, which every task gets.
    Rows without a mark are the only ones of their key and stay where they are;
    only the others go through the merge. Where two keys share a bit, a row is
    merged that need not be, which changes nothing.
    """
    mark = F.shiftrightunsigned(F.xxhash64(*key), 64 - MARK_BITS)
    repeated = rows.select(F.xxhash64(*key).alias("_hash")).groupBy("_hash").count().where("count > 1")
    slot = F.shiftrightunsigned("_hash", 64 - MARK_BITS)
    marks = repeated.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_marks")
    )
    place = F.bitmap_bit_position(mark).cast("int")
    byte = F.conv(F.hex(F.substring("_marks", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, place.bitwiseAND(7)) == 1, F.lit(False))
    found = rows.join(F.broadcast(marks), F.bitmap_bucket_number(mark) == F.col("_bucket"), "left")
    once, several = (found.where(which).select(*rows.columns) for which in (~marked, marked))
    return once.union(latest_delivery(several, key, version))


def merge_rows(target: DataFrame, batch: DataFrame, key: tuple[str, ...] = PITCH_KEY) -> DataFrame:
    """Upsert ``batch`` into ``target`` by key; the latest delivery wins on either side."""
    return latest_delivery(target.unionByName(batch), key)

"""CSV readers and writers for the files the report tools exchange."""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def clean_names(names: list[str]) -> list[str]:
    """Header names as unique snake_case: 'Game Year' -> 'game_year'; a repeat gets '_2', '_3'."""
    out: list[str] = []
    seen: dict[str, int] = {}
    for name in names:
        snake = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
        snake = re.sub(r"[^0-9a-zA-Z]+", "_", snake).strip("_").lower() or "x"
        if snake in seen:
            seen[snake] += 1
            snake = f"{snake}_{seen[snake]}"
        else:
            seen[snake] = 1
        out.append(snake)
    return out


def csv_scan(
    spark: SparkSession, path: str, schema: T.StructType | None = None, clean: bool = True, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header row each; empty fields and ``NA`` are missing.

    ``multi_line`` parses quoted fields that hold line breaks; it reads each
    file in one task, so leave it off for large feeds without such fields.

    Columns bind by header name, not position: files with the same header are
    read together, and the results are united by name. Every column is read as
    text, optionally renamed by ``clean_names``, then cast to the type ``schema``
    gives it, and only those columns are returned. A value that does not fit its
    type fails the query, as does a file that lacks a column.
    """
    whole = None
    for files in _files_by_header(spark, path):
        part = _scan_alike(spark, files, schema, clean, multi_line)
        whole = part if whole is None else whole.unionByName(part)
    return whole


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files at ``path``, grouped by their header row; only the first record of each is read."""
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    groups = defaultdict(list)
    with ThreadPoolExecutor(16) as pool:
        for file, header in zip(files, pool.map(lambda f: tuple(spark.read.csv(f, header=True, escape='"').columns), files)):
            # An empty file has no header and no rows.
            if header or len(files) == 1:
                groups[header].append(file)
    return list(groups.values())


def _scan_alike(spark: SparkSession, files: list[str], schema: T.StructType | None, clean: bool, multi_line: bool) -> DataFrame:
    raw = spark.read.csv(
        files, header=True, nullValue="NA", escape='"', inferSchema=False, enforceSchema=False, multiLine=multi_line, lineSep="\n"
    )
    if clean:
        raw = raw.toDF(*clean_names(raw.columns))
    raw = raw.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns])
    if schema is None:
        return raw
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV lacks columns {missing}")
    return raw.select(*[_typed(f).alias(f.name) for f in schema.fields])


def _typed(field: T.StructField) -> Column:
    """A text column in its declared type, whatever the session's setting for failed casts."""
    text = F.col(field.name)
    value = text.try_cast(field.dataType)
    problem = F.concat(F.lit(f"{field.name} is not of type {field.dataType.simpleString()}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(problem).cast(field.dataType)).otherwise(value)


def write_summary_csv(df: DataFrame, path: str) -> None:
    """One CSV file with a header; missing values as NA, quotes doubled inside quoted fields.

    The frame is one row per entity and period, so the single writing task
    handles a bounded table. ``repartition(1)`` (not ``coalesce``) keeps the
    stages that compute the frame parallel; only the finished rows meet in
    the writing task.
    """
    (
        df.repartition(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "NA")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_summary_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a file written by ``write_summary_csv`` back with the given types.

    Quoted fields may hold line breaks, so records are parsed across lines;
    the exchanged files hold one row per entity and period.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("nullValue", "NA")
        .option("quote", '"')
        .option("escape", '"')
        .schema(schema)
        .csv(path)
    )


def _csv_field(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        text = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("NA"))


def write_sorted_csv(df: DataFrame, path: str, sort_by: str) -> None:
    """One CSV file sorted by ``sort_by``: quoted header and strings, bare numbers, NA for missing.

    The sort happens inside the single writing task; use it for tables with one
    row per entity, such as a forecast.
    """
    spark = df.sparkSession
    header = ",".join('"' + f.name.replace('"', '""') + '"' for f in df.schema.fields)
    lines = df.select(
        F.lit(1).alias("_part"), F.col(sort_by).alias("_key"),
        F.concat_ws(",", *[_csv_field(f) for f in df.schema.fields]).alias("value"),
    )
    head_schema = T.StructType(
        [
            T.StructField("_part", T.IntegerType()),
            T.StructField("_key", df.schema[sort_by].dataType, True),
            T.StructField("value", T.StringType()),
        ]
    )
    head = spark.createDataFrame([(0, None, header)], head_schema)
    (
        head.unionByName(lines)
        .repartition(1)
        .sortWithinPartitions("_part", "_key")
        .select("value")
        .write.mode("overwrite")
        .text(path)
    )

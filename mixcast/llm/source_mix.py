"""Mixing sources to target weights: how often each document is taken.

Every source gets a target number of words. Divided by the source's size, it is the number of copies
that each of its documents should get on average, and usually a fraction. Pivotal rounding turns the
fractions into whole copies: a document is paired with the smaller ones of its group, and words move
at random from one side to the other until one of the two has only whole copies. Words that one side
loses the other gains, so the group as a whole keeps its number of words, and one small document at
most stays fractional. These leftovers are dealt into groups again, level by level, until each source
has one group. Chances are such that every document keeps its average. The exception is a document too
large for the others to make up for one of the two outcomes: it gets the other one, so that the source
still meets its target.

Groups hold a bounded number of documents, however large the source. All steps are DataFrame
functions, and draws are hashes of the document's id, so a second run takes the same documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.llm.text import WORD, saved

# Documents that are rounded together.
GROUP_DOCUMENTS = 400
# A fraction this close to a whole number counts as one: sums of fractions are not exact.
ALMOST = 1e-9


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2) -> DataFrame:
    """The words to take from each source: ``source``, ``target``.

    ``sizes`` has ``source`` and ``source_size``, ``weights`` has ``source`` and ``weight``. Together the
    sources give ``share`` times their size, by weight. None gives more than ``most`` times its own size;
    what exceeds that is shared among the others by weight. A source without a positive weight gives
    nothing.

    Sorted by cap per weight, the capped sources come first, so running sums find them in one pass. The
    window runs over one row per source.
    """
    weighed = sizes.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    rows = weighed.select("source", weight.alias("weight"), (most * F.col("source_size")).cast("double").alias("cap"))
    everything = Window.partitionBy()
    level = F.try_divide("cap", "weight")
    up_to = Window.partitionBy().orderBy(level.asc_nulls_last()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("cap").over(everything) * (share / most)
    free = F.sum("weight").over(everything) - F.sum("weight").over(up_to)
    summed = rows.select("*", level.alias("level"), total.alias("total"), free.alias("free"), F.sum("cap").over(up_to).alias("filled"))
    capped = summed.withColumn("capped", F.coalesce(F.col("filled") + F.col("level") * F.col("free") <= F.col("total"), F.lit(False)))
    spare = F.col("total") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0.0))
    per_weight = F.try_divide(spare, F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything))
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least("cap", F.col("weight") * F.coalesce(per_weight, F.lit(0.0))))
    return capped.select("source", target.alias("target"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, inside an expression over array elements."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _round_one(state: Column, doc: Column) -> Column:
    """Pairs a document with the pool of those after it, and moves words until one side is whole.

    The pool's fractions all change alike, so the state holds one factor and one addend for them.
    """
    size = doc["size"]

    def pair(p: Column) -> Column:
        pool = F.struct(
            p.alias("p"), (state["words"] - size).alias("words"), F.greatest(state["taken"] - size * p, F.lit(0.0)).alias("taken")
        )
        return _with(pool, lambda pool: _with(limits(pool), lambda most: _with(move(pool, most), lambda moved: after(pool, moved))))

    def limits(pool: Column) -> Column:
        up, down, room = size * (1 - pool["p"]), size * pool["p"], F.greatest(pool["words"] - pool["taken"], F.lit(0.0))
        return F.struct(
            F.least(up, pool["taken"]).alias("up"), F.least(down, room).alias("down"),
            (up <= pool["taken"]).alias("can_rise"), (down <= room).alias("can_fall"),
        )

    def move(pool: Column, most: Column) -> Column:
        rises = F.when(most["can_rise"] != most["can_fall"], most["can_rise"]).otherwise(
            doc["draw"] * (most["up"] + most["down"]) < most["down"]
        )
        part = F.when(rises, F.try_divide(most["up"], pool["taken"])).otherwise(F.try_divide(most["down"], pool["words"] - pool["taken"]))
        return F.struct(
            F.when(rises, most["up"]).otherwise(-most["down"]).alias("gain"),
            (1 - F.coalesce(part, F.lit(0.0))).alias("factor"),
            F.when(rises, 0.0).otherwise(F.coalesce(part, F.lit(0.0))).alias("addend"),
        )

    def after(pool: Column, moved: Column) -> Column:
        p = pool["p"] + moved["gain"] / size
        whole = F.when(p < ALMOST, 0.0).when(p > 1 - ALMOST, 1.0).otherwise(p)
        return F.struct(
            pool["words"].alias("words"),
            (pool["taken"] - moved["gain"]).alias("taken"),
            (state["factor"] * moved["factor"]).alias("factor"),
            (state["addend"] * moved["factor"] + moved["addend"]).alias("addend"),
            F.array_append(state["done"], F.struct(doc["id"].alias("id"), doc["copy"].alias("copy"), size.alias("size"), whole.alias("p"))).alias("done"),
        )

    return _with(F.greatest(F.least(state["factor"] * doc["p"] + state["addend"], F.lit(1.0)), F.lit(0.0)), pair)


def _rounded(docs: Column, id_type: str) -> Column:
    """The documents of one group, largest first, with all fractions rounded but one at most."""
    start = F.struct(
        F.aggregate(docs, F.lit(0.0), lambda sum_, d: sum_ + d["size"]).alias("words"),
        F.aggregate(docs, F.lit(0.0), lambda sum_, d: sum_ + d["size"] * d["p"]).alias("taken"),
        F.lit(1.0).alias("factor"),
        F.lit(0.0).alias("addend"),
        F.array().cast(f"array<struct<id: {id_type}, copy: bigint, size: double, p: double>>").alias("done"),
    )
    return F.aggregate(docs, start, _round_one, lambda state: state["done"])


def mixed_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2, id_col: str = "doc_id",
                  source_col: str = "source", text_col: str = "text", group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """How many words of every document a mixture takes.

    Returns one row per input row: the id, ``source``, ``size`` (its words), ``source_size``, ``target``
    (see ``source_targets``), ``copies`` (how often the document is taken) and ``taken`` (words, repeats
    counted). A source's taken words differ from its target by less than the size of one of its
    documents, usually of its smallest ones.

    A null, empty or blank text has size 0 and no copies. Rows without a source are a source of their
    own. Rows that repeat an id are rounded one by one; they get the same result in any order. An empty
    table gives an empty result. Other columns are ignored.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size")), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n"))
    known = F.col("source").eqNullSafe(F.col("_source"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "_source")
    # Written, so that Spark knows its size when it chooses how to join it: one row per source.
    sources = saved(sizes.join(targets, known).drop("_source"), "mix-targets").withColumnRenamed("source", "_source")
    average = F.try_divide("target", F.col("source_size").cast("double"))

    # Equal rows are counted and then numbered, so that no two have the same draw.
    each = F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("copy")
    left = sized.where("size > 0").groupBy("source", "id", "size").count().select("source", "id", F.col("size").cast("double").alias("size"), each)
    left = left.join(sources, known).select("source", "n", "id", "copy", "size", (average - F.floor(average)).alias("p"))
    largest = sizes.agg(F.max("n")).first()[0] or 0
    rounded, groups, level = [], largest, 0
    while groups > 1 or not rounded:
        groups, level = -(-groups // group_documents), level + 1
        number = F.ceil(F.col("n") / group_documents**level)
        draw = (F.pmod(F.xxhash64("id", "copy", F.lit(level)), F.lit(1 << 53)) / (1 << 53)).alias("draw")
        group = F.pmod(F.xxhash64(F.lit(level), "copy", "id"), number).alias("group")
        docs_of = F.sort_array(F.collect_list(F.struct("size", "id", "copy", "p", draw)), asc=False)
        dealt = left.groupBy("source", "n", group).agg(docs_of.alias("docs"))
        id_type = sized.schema["id"].dataType.simpleString()
        done = saved(dealt.select("source", "n", F.inline(_rounded(F.col("docs"), id_type))), "mix-rounded")
        whole = F.col("p").isin(0.0, 1.0)
        rounded.append(done.where(whole))
        left = done.where(~whole)
    # One document of a source at most is left; a last draw decides.
    last = (F.pmod(F.xxhash64("id", "copy", F.lit(0)), F.lit(1 << 53)) / (1 << 53) < F.col("p")).cast("double")
    rounded.append(left.withColumn("p", last))

    chosen = rounded[0]
    for more in rounded[1:]:
        chosen = chosen.union(more)
    chosen = chosen.select("source", "id", F.col("size").cast("long").alias("size"), "p")
    empty = sized.where("size = 0").select("source", "id", "size", F.lit(0.0).alias("p"))
    copies = F.when(F.col("size") > 0, F.floor(average) + F.col("p")).otherwise(0).cast("long")
    return (
        chosen.union(empty).join(sources, known)
        .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", copies.alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )

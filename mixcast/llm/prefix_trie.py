"""The prefix trie of conversations, with totals of every subtree.

Conversations that begin with the same turns share a path from the root. Each turn gets a hash of its
place, role and text, and the exclusive or of the hashes so far names the prefix: it can be computed in
blocks, so a conversation of any length is spread over many tasks. A node is known by its smallest
conversation and its depth.

Subtree totals come from parallel tree contraction. Rounds alternate: a rake takes all leaves off and
adds their totals to their parents; a compress takes nodes with a single child out of their chain and
leaves their weight on the link below. Each compress halves the chains, so long conversations need few
rounds. The nodes taken out are then put back in reverse order, each with the total of the child it had.
Every round is one aggregate of messages to nodes and one join by node, so a node with very many
children never meets them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.llm.text import WORD, saved

# Turns of a conversation that are put in order together.
BLOCK_TURNS = 1000
# Range of conversation ids that are listed together.
BLOCK_CONVERSATIONS = 4096


def _running(rows: DataFrame, block: Column, order: list, amount: Column, combine, name: str) -> DataFrame:
    """``combine`` of ``amount`` over a conversation's rows up to each row, computed block by block."""
    marked = rows.withColumn("_block", block)
    inside = Window.partitionBy("conv_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("conv_id").orderBy(F.col("_block").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = marked.groupBy("conv_id", "_block").agg(combine(amount).alias("_all")).select("conv_id", "_block", combine("_all").over(before).alias("_before"))
    # Only conversations of several blocks have something before a block.
    later = blocks.where("_before IS NOT NULL").select(F.col("conv_id").alias("_conv"), F.col("_block").alias("_of"), "_before")
    joined = marked.withColumn(name, combine(amount).over(inside)).join(
        later, (F.col("conv_id") == F.col("_conv")) & F.col("_block").eqNullSafe(F.col("_of")), "left"
    )
    return joined.drop("_block", "_conv", "_of")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role`` and ``text`` of every turn.

    Turns are put in order of ``turn``, a missing one first, and those of the same number by role and
    text. A missing role or text is empty. Rows without a ``conv_id`` belong to no conversation and go.
    """
    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *filled)
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    placed = _running(rows, F.floor(F.col("turn") / BLOCK_TURNS), order, F.lit(1).cast("long"), F.sum, "place")
    return placed.select("conv_id", (F.col("place") + F.coalesce("_before", F.lit(0))).alias("place"), "role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, the 128-bit name of each prefix and of the one before, and the last turn's words."""
    placed = ordered_turns(turns).select(
        "conv_id",
        F.col("place").alias("depth"),
        F.xxhash64("place", "role", "text").alias("a"),
        F.xxhash64(F.lit("b"), "text", "place", "role").alias("b"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )
    named = placed
    for part in ("a", "b"):
        named = _running(named, F.floor(F.col("depth") / BLOCK_TURNS), ["depth"], F.col(part), F.bit_xor, f"{part}_name")
        named = named.withColumn(f"{part}_name", F.col(f"{part}_name").bitwiseXOR(F.coalesce("_before", F.lit(0)))).drop("_before")
    return named.select(
        "conv_id", "depth", "words",
        F.struct(F.col("a_name").alias("a"), F.col("b_name").alias("b")).alias("name"),
        F.struct(F.col("a_name").bitwiseXOR(F.col("a")).alias("a"), F.col("b_name").bitwiseXOR(F.col("b")).alias("b")).alias("before"),
    )


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree, by rake and compress.

    ``nodes`` has ``node`` and ``parent`` (structs of two numbers, ``conv_id`` and ``depth``), the parent
    null for roots, and the values. A node's depth is greater than its parent's.
    """
    names = [f"{v}_total" for v in values]
    zero = F.lit(0).cast("long")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.bit_xor("node.conv_id").alias("child_conv"), F.bit_xor("node.depth").alias("child_depth")
    )
    # child_conv and child_depth: the exclusive or over all children, which names the child if there is one.
    alive = nodes.select("node", "parent", *[F.col(v).cast("long").alias(n) for v, n in zip(values, names)], *[zero.alias(f"{n}_link") for n in names])
    alive = alive.join(children, "node", "left").fillna(0, ["children", "child_conv", "child_depth"])
    alive = saved(alive, "trie-round")
    deepest = nodes.agg(F.max("node.depth")).first()[0] or 0
    # Of two neighbours in a chain at most one can have a given bit in its depth and not in its parent's.
    chained = (F.col("children") == 1) & F.col("parent").isNotNull()
    chosen = [
        chained & (F.col("node.depth").bitwiseAND(F.lit(1 << i)) != 0) & (F.col("parent.depth").bitwiseAND(F.lit(1 << i)) == 0)
        for i in range(int(deepest).bit_length())
    ]
    known, taken_out, before = [], [], None
    while True:
        leaf = F.col("children") == 0
        known.append(alive.where(leaf).select("node", *names))
        raked = alive.where(leaf & F.col("parent").isNotNull()).select(
            F.col("parent").alias("node"), F.lit(-1).cast("long").alias("fewer"),
            F.col("node.conv_id").alias("conv"), F.col("node.depth").alias("depth"),
            *[(F.col(n) + F.col(f"{n}_link")).alias(n) for n in names], *[zero.alias(f"{n}_link") for n in names],
            F.lit(None).cast(nodes.schema["node"].dataType).alias("above"),
        )
        alive = saved(_told(alive.where(~leaf), raked, names), "trie-round")
        count, *by_bit = alive.agg(F.count("*"), *[F.count_if(c) for c in chosen]).first()
        if not count:
            break
        if count == before:
            raise ValueError("a node's parent is missing or below it")
        before = count
        if not any(by_bit):
            continue
        # The bit by which most nodes can go.
        middle = chosen[by_bit.index(max(by_bit))]
        child = F.struct(F.col("child_conv").alias("conv_id"), F.col("child_depth").alias("depth"))
        out = alive.where(middle).withColumn("child", child)
        to_child = out.select(
            F.col("child").alias("node"), zero.alias("fewer"), zero.alias("conv"), zero.alias("depth"), *[zero.alias(n) for n in names],
            *[(F.col(n) + F.col(f"{n}_link")).alias(f"{n}_link") for n in names], F.col("parent").alias("above"),
        )
        to_parent = out.select(
            F.col("parent").alias("node"), zero.alias("fewer"),
            F.col("node.conv_id").bitwiseXOR(F.col("child_conv")).alias("conv"), F.col("node.depth").bitwiseXOR(F.col("child_depth")).alias("depth"),
            *[zero.alias(n) for n in names], *[zero.alias(f"{n}_link") for n in names],
            F.lit(None).cast(nodes.schema["node"].dataType).alias("above"),
        )
        below = [F.col(f"{n}_link").alias(f"{n}_child_link") for n in names]
        held = out.select("node", "child", *names)
        links = alive.select(F.col("node").alias("child"), *below)
        taken_out.append(held.join(links, "child").select("node", "child", *[(F.col(n) + F.col(f"{n}_child_link")).alias(n) for n in names]))
        alive = saved(_told(alive.where(~middle), to_child.union(to_parent), names), "trie-round")

    totals = saved(_all(known), "trie-totals")
    # A node's child went in a later round, or was a leaf, so its total is known by now.
    for held in reversed(taken_out):
        back = held.join(totals.select(F.col("node").alias("child"), *[F.col(n).alias(f"{n}_below") for n in names]), "child")
        back = saved(back.select("node", *[(F.col(n) + F.col(f"{n}_below")).alias(n) for n in names]), "trie-totals")
        totals = totals.union(back)
    return totals


def _all(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.union(frame)
    return whole


def _told(alive: DataFrame, messages: DataFrame, names: list[str]) -> DataFrame:
    """The nodes after their messages: changes to children and sums, and the new parent where one was taken out."""
    sums = [*names, *[f"{n}_link" for n in names]]
    summed = messages.groupBy("node").agg(
        F.sum("fewer").alias("fewer"), F.bit_xor("conv").alias("conv"), F.bit_xor("depth").alias("depth"),
        *[F.sum(n).alias(f"{n}_more") for n in sums], F.max("above").alias("above"),
    )
    joined = alive.join(summed, "node", "left").fillna(0, ["fewer", "conv", "depth", *[f"{n}_more" for n in sums]])
    return joined.select(
        "node", F.coalesce("above", "parent").alias("parent"), *[(F.col(n) + F.col(f"{n}_more")).alias(n) for n in sums],
        (F.col("children") + F.col("fewer")).alias("children"),
        F.col("child_conv").bitwiseXOR(F.col("conv")).alias("child_conv"), F.col("child_depth").bitwiseXOR(F.col("depth")).alias("child_depth"),
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and where conversations end.

    Nodes: ``conv_id`` (the smallest conversation that begins so), ``depth`` (turns so far; 0 is the root),
    ``parent_conv_id`` (null for the root), ``n_convs`` (conversations that begin so), ``n_children``,
    ``n_leaves`` (nodes without children in the subtree) and ``saved_tokens`` (words that need not be
    processed again if every prefix is processed once: in the whole subtree, the words of each node's last
    turn times its conversations but one).

    Ends: ``conv_id`` and ``depth`` of the node, and ``members``, the conversations that end there in rising
    order. A node with many of them has several rows, each for one range of ids.

    For the order of turns and for missing values see ``ordered_turns``. ``conversations`` (``conv_id``)
    adds conversations without any turn, which end at the root. Repeated rows are turns of their own. An
    empty table has no nodes. Other columns are ignored.
    """
    prefixes = saved(_prefixes(turns), "trie-prefixes")
    lengths = prefixes.groupBy("conv_id").agg(F.max_by("name", "depth").alias("name"), F.max("depth").alias("depth"))
    if conversations is not None:
        others = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
        lengths = others.join(lengths, "conv_id", "full")
    nothing = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    lengths = saved(lengths.select("conv_id", F.coalesce("name", nothing).alias("name"), F.coalesce("depth", F.lit(0)).cast("long").alias("depth")), "trie-ends")

    found = prefixes.groupBy("depth", "name").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value("before").alias("before"), F.any_value("words").alias("words")
    )
    root = lengths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), nothing.alias("name"), "conv_id", "n_convs", F.lit(None).cast(prefixes.schema["before"].dataType).alias("before"),
        F.lit(0).cast("long").alias("words"),
    )
    named = saved(found.select(*root.columns).union(root), "trie-nodes")
    above = named.select((F.col("depth") + 1).alias("depth"), F.col("name").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    linked = named.join(above, ["depth", "before"], "left")
    node = F.struct("conv_id", "depth")
    parent = F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    nodes = saved(linked.select(node.alias("node"), parent.alias("parent"), "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved")), "trie-links")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = saved(
        nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumn("leaves", (F.col("n_children") == 0).cast("long")), "trie-counted"
    )
    totals = subtree_totals(counted, ["leaves", "saved"])
    table = counted.select("node", "parent", "n_convs", "n_children").join(totals, "node").select(
        "node.conv_id", "node.depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves_total").alias("n_leaves"), F.col("saved_total").alias("saved_tokens"),
    )
    # Listed before the join, so that a conversation with many copies is few rows there.
    listed = lengths.groupBy("depth", "name", F.floor(F.col("conv_id") / BLOCK_CONVERSATIONS)).agg(F.array_sort(F.collect_list("conv_id")).alias("members"))
    ends = listed.join(named.select("depth", "name", "conv_id"), ["depth", "name"])
    return table, ends.select("conv_id", "depth", "members")

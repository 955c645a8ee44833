"""The tree of everything that conversations have in common at their start.

Each node is a distinct sequence of first turns. The turns of a conversation are laid out in
``WIDTH`` columns, and one ROLLUP over them aggregates the prefixes of every length together. A
longer conversation goes on in further rows of ``WIDTH`` columns, keyed by the node that the
row before led to. Turns and nodes are named by 128-bit hashes, so texts are read once.

Sums over whole subtrees need no walk up the tree. Every node belongs to its smallest member,
and a conversation owns all nodes from some depth on. What a conversation owns is
therefore a constant of the conversation, which a second ROLLUP adds up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.text import ordered_digests, stored

#: Turns laid out in one row.
WIDTH = 8
_TURNS = [f"t{k}" for k in range(WIDTH)]
#: Stands for a null conversation id, so that it is the largest.
_NO_ID = (1 << 63) - 1


def _laid_out(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for every WIDTH turns of a conversation.

    Each has the hashes and length of its turns, the node before them (h, g) with the characters up to there
    (before), and the conversation's number of turns (depth) and characters (total).
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    rows = rows.withColumn("conv_id", F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.withColumn("at", F.count("text").over(order.rowsBetween(Window.unboundedPreceding, 0)) - 1)
    there = F.col("text").isNotNull()  # not so for a conversation that was only listed
    named = placed.select(
        "conv_id",
        F.greatest("at", F.lit(0)).alias("at"),
        F.when(there, F.xxhash64("at", "role", "text")).alias("h"),
        F.when(there, F.xxhash64("text", "role", "at")).alias("g"),
        F.length("text").cast("long").alias("chars"),
    )
    turn = F.when(F.col("h").isNotNull(), F.struct("h", "g", "chars"))
    laid = named.groupBy("conv_id", F.floor(F.col("at") / WIDTH).alias("block")).agg(
        *(F.max(F.when(F.col("at") % WIDTH == k, turn)).alias(t) for k, t in enumerate(_TURNS)),
        *(F.coalesce(F.bit_xor(c), F.lit(0)).alias(c) for c in ("h", "g")),
        F.coalesce(F.sum("chars"), F.lit(0)).alias("chars"),
        F.count("h").alias("n"),
    )
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return laid.select(
        "conv_id",
        "block",
        *_TURNS,
        *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in ("h", "g")),
        F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("before"),
        F.sum("n").over(whole).alias("depth"),
        F.sum("chars").over(whole).alias("total"),
    )


def _xor(name: str, upto: int = WIDTH) -> Column:
    """The name of the node that the first ``upto`` turns of a row lead to."""
    return reduce(Column.bitwiseXOR, [F.coalesce(F.col(t)[name], F.lit(0)) for t in _TURNS[:upto]], F.col(name))


def _rolled_up(laid: DataFrame, sums: dict[str, str]) -> DataFrame:
    """One row for each node, with ``sums`` (SQL by column name) over the conversations that start with it."""
    columns = ", ".join(f"{sql} AS {name}" for name, sql in sums.items())
    every = laid.sparkSession.sql(
        f"SELECT block, h, g, before, {', '.join(_TURNS)}, grouping_id() AS rolled, {columns} "
        f"FROM {{laid}} GROUP BY block, h, g, before, ROLLUP({', '.join(_TURNS)})",
        laid=laid,
    )
    kept = F.lit(WIDTH) - F.bit_count("rolled")
    last = F.get(F.array(*_TURNS), kept - 1)
    found = every.where(F.when(kept == 0, F.col("block") == 0).otherwise(last.isNotNull()))
    own = F.when(kept > 0, last)
    upto = reduce(lambda a, t: a + F.coalesce(F.col(t)["chars"], F.lit(0)), _TURNS, F.col("before"))
    chars = F.coalesce(own["chars"], F.lit(0))
    return found.select(
        *(_xor(c).alias(c) for c in ("h", "g")),
        *(F.when(kept > 0, _xor(c).bitwiseXOR(own[c])).alias(f"parent_{c}") for c in ("h", "g")),
        (F.col("block") * WIDTH + kept).alias("depth"),
        chars.alias("chars"),
        (upto - chars).alias("before"),
        *sums,
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree over columns conv_id, turn, role and text, the root without turns included.

    conv_id is the smallest conversation that starts with the node's turns (a member), depth the
    number of those turns, parent_conv_id the parent's conv_id, and n_convs the number of
    members. n_children counts child nodes and n_leaves childless nodes in the subtree, the node included.
    saved_tokens is what storing each common turn once saves: over the subtree, the characters of a
    node's last turn times its members but one. ends_sha256 is the digest of the ids of members that end
    here, ascending and joined by commas.

    ``conversations`` may list ids (conv_id) of which some have no turns; those end at the root.
    Turns are ordered by number, nulls first, and equal numbers by role and text. Null roles and texts are
    read as empty, repeated rows are turns of their own, and null ids form one conversation, with
    the largest possible id. Without any conversation there is no node. Further columns are not read.
    """
    laid = stored(_laid_out(turns, conversations))
    nodes = stored(_rolled_up(laid, {"n_convs": "count(*)", "conv_id": "min(conv_id)", "deepest": "max(depth)"}))
    leaf = F.col("deepest") == F.col("depth")
    owned = nodes.groupBy("conv_id").agg(F.sum("chars").alias("owned"), F.count_if(leaf).alias("leaves"))
    totals = _rolled_up(
        laid.join(owned, "conv_id", "left").na.fill(0, ["owned", "leaves"]),
        {
            "n_leaves": "sum(leaves)",
            "all_chars": "sum(total)",
            "all_owned": "sum(owned)",
            "first": "min(struct(conv_id, owned, total))",
        },
    )
    # Its smallest member owns the node, and so everything that it has from here on; others own what they own deeper.
    from_here = F.col("all_chars") - F.col("n_convs") * F.col("before")
    once = F.col("all_owned") - F.col("first.owned") + F.col("first.total") - F.col("before")
    name = ["h", "g"]
    parent = [f"parent_{c}" for c in name]
    children = nodes.where("depth > 0").groupBy(*parent).agg(F.count("*").alias("n_children")).withColumnsRenamed(dict(zip(parent, name)))
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), *(F.col(c).alias(p) for c, p in zip(name, parent)))
    last = laid.where(F.col("depth") <= (F.col("block") + 1) * WIDTH).select(*(_xor(c).alias(c) for c in name), "conv_id")
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = ordered_digests(last.repartition(parts, *name).sortWithinPartitions(*name, "conv_id"), name, ",")
    known = (
        totals.drop("chars", *parent)
        .join(nodes.select(*name, *parent, "n_convs", "conv_id"), name)
        .join(children, name, "left")
        .join(ends, name, "left")
        .join(parents, parent, "left")
    )
    return known.select(
        F.nullif("conv_id", F.lit(_NO_ID)).alias("conv_id"),
        "depth",
        F.nullif("parent_conv_id", F.lit(_NO_ID)).alias("parent_conv_id"),
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        (from_here - once).alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

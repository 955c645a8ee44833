"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.workspace import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Columns node and root: the smallest node that each linked node can reach.

    ``links`` has two columns of one ordered type. Roots themselves, and nodes linked to
    nothing but themselves, have no row. Each round ties the larger neighbours of every
    node, and then its smaller ones, to the smallest neighbour. This keeps all links
    between components and ends with one star for each, after about log(n) rounds.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b))
    stars = pairs.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint()
    seen = None
    while seen != (seen := _digest(stars)):
        both = stars.union(stars.select("root", "node"))
        lowest = both.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("low"))
        stars = stars.join(lowest, "root").select("node", F.least("root", "low").alias("root")).distinct()
        lowest = stars.groupBy("node").agg(F.min("root").alias("low"))
        across = stars.join(lowest, "node").where("root != low").select("root", "low")
        stars = across.union(lowest).toDF("node", "root").distinct().checkpoint()
    return stars


def _digest(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())

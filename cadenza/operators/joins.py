"""Joining a large table to a keyed lookup when some keys are very frequent."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.workspace import ensure_checkpoint_dir

# Lookups up to this many bytes are broadcast (measured first).
BROADCAST_BYTES = 64 << 20
# A key with more rows than this share of an average task is split into pieces of that size.
PIECES_PER_TASK = 8
# Most keys that the sketch of frequent keys can track.
MAX_TRACKED = 1_000_000


def _bytes(df: DataFrame) -> int:
    """About the size of a table's values."""
    sizes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in df.columns]
    return df.agg(F.sum(sum(sizes[1:], sizes[0]))).first()[0] or 0


def lookup_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "left",
                broadcast_bytes: int = BROADCAST_BYTES, salt_by: list[str] | None = None) -> DataFrame:
    """``big.join(lookup, key, how)`` for a lookup with at most one row per key.

    The lookup is stored first, so it is computed once. Up to ``broadcast_bytes`` it is broadcast, and the big side is
    never shuffled. A larger lookup is shuffled on the key. One pass over the big side then sketches its frequent keys.
    Each of them is split into as many pieces as its share of the rows asks for, by a hash of
    ``salt_by`` (deterministic, so a retried task sends rows to the same place), and its lookup row is copied to every
    piece. Rows without a key, which match nothing, are spread in the same way. At most PIECES_PER_TASK keys for each task
    can be that frequent, which bounds the list that reaches the driver.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports left and inner joins")
    ensure_checkpoint_dir(big.sparkSession)
    lookup = lookup.checkpoint()
    if _bytes(lookup) <= broadcast_bytes:
        return big.join(F.broadcast(lookup), key, how)

    spark = big.sparkSession
    pieces = PIECES_PER_TASK * max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tracked = min(MAX_TRACKED, 10 * pieces)
    sketch = F.expr(f"approx_top_k(`{key}`, {min(pieces, tracked)}, {tracked})")
    total, frequent = big.agg(F.count("*"), sketch).first()
    splits = {item: math.ceil(n * pieces / total) for item, n in frequent or () if n * pieces > total}
    empty = splits.pop(None, 1)
    schema = T.StructType([T.StructField(key, big.schema[key].dataType), T.StructField("__pieces", T.IntegerType())])
    hot = F.broadcast(spark.createDataFrame(list(splits.items()), schema))

    own = F.when(F.col(key).isNull(), empty).otherwise(F.coalesce("__pieces", F.lit(1)))
    salt = F.pmod(F.xxhash64(*(salt_by or big.columns)), own).cast("int")
    salted = big.join(hot, key, "left").withColumn("__salt", salt).drop("__pieces")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("__pieces", F.lit(1)) - 1))
    copied = lookup.join(hot, key, "left").withColumn("__salt", copies).drop("__pieces")
    return salted.join(copied, [key, "__salt"], how).drop("__salt")

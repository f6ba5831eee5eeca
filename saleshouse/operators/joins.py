"""Joining a large fact to a dimension without letting one hot key stall a task.

A few customers can own a large share of all sales (one account may hold a tenth of them or more). In a
shuffled join every row of a key meets in one task, so such a key turns one task into the whole job.
:func:`join_dimension` therefore:

1. broadcasts the dimension when its estimated size is under a limit (the size is checked, not assumed);
2. otherwise finds the hot keys, those holding at least ``hot_share`` of the fact's rows, or more rows
   than one task should get (``HOT_ROWS``). They are few, at most one for so many rows of the fact, so
   that list is safe to broadcast. Fact rows of hot keys get a salt
   (a hash of the row, modulo ``salts``), the dimension rows of hot keys are copied once per salt, and
   the join runs on (key, salt). A hot key is spread over ``salts`` tasks; other keys keep salt 0.

Null keys never match; their fact rows are salted too, so they do not gather in one partition either.
Reports that aggregate after the join should pre-aggregate the fact by the key first instead: that
collapses every hot key to one row before any shuffle on the key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

# Dimensions estimated under this size are broadcast.
BROADCAST_BYTES = 64 * 1024 * 1024
# A key is hot when it holds at least this share of the fact's rows.
HOT_SHARE = 0.001
# ... or so many rows, however large the fact is.
HOT_ROWS = 20_000_000
# Number of tasks a hot key is spread over.
SALTS = 64


def _width(kind: T.DataType) -> int:
    """Bytes a value of ``kind`` takes in a broadcast hash relation, roughly; strings without their text."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return 16
    if isinstance(kind, T.DecimalType):
        return 16
    if isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
        return 64
    return 8


def estimated_bytes(df: DataFrame) -> int:
    """Row count times the width of a row's fixed parts, plus the measured length of all text and arrays: one job."""
    width = sum(_width(f.dataType) for f in df.schema.fields) + 16
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields
             if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    texts += [F.coalesce(F.size(f.name), F.lit(0)) * _width(f.dataType.elementType) for f in df.schema.fields
              if isinstance(f.dataType, T.ArrayType)]
    rows, text = df.agg(F.count(F.lit(1)), F.sum(sum(texts, F.lit(0)).cast("bigint"))).first()
    return rows * width + (text or 0)


def hot_keys(fact: DataFrame, key: str, hot_share: float = HOT_SHARE) -> DataFrame:
    """Keys holding at least ``hot_share`` of the fact's rows, or ``HOT_ROWS`` of them."""
    total = fact.count()
    threshold = max(1, min(math.ceil(total * hot_share), HOT_ROWS))
    return (fact.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") >= threshold).select(key))


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner", *,
                   broadcast_bytes: int = BROADCAST_BYTES, hot_share: float = HOT_SHARE,
                   salts: int = SALTS, counted: DataFrame | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` for a dimension with at most one row per non-null key.

    ``how`` is 'inner' or 'left' (the fact is the outer side). Hot keys are sought in ``counted``, by default the fact:
    where that is itself a join, the table it was built from has the same keys and is cheaper to read.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if estimated_bytes(dim) <= broadcast_bytes:
        return fact.join(F.broadcast(dim), key, how)
    hot = F.broadcast(hot_keys(fact if counted is None else counted, key, hot_share).withColumn("_hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    spread = F.coalesce(F.col("_hot"), F.col(key).isNull())
    salted_fact = (fact.join(hot, key, "left")
                   .withColumn("_salt", F.when(spread, F.pmod(row_hash, F.lit(salts)))
                               .otherwise(F.lit(0).cast("bigint")))
                   .drop("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint")))
    salted_dim = (dim.where(F.col(key).isNotNull()).join(hot, key, "left")
                  .withColumn("_salt", F.explode(F.coalesce(copies, F.array(F.lit(0).cast("bigint")))))
                  .drop("_hot"))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")

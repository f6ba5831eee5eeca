"""Incremental loading: high-water marks, newest row per key, and newer-wins upserts.

A silver table holds the current row of every business key. A load takes the bronze rows ingested after
the table's high-water mark, keeps the newest of them per key, and merges them so that a stored row is
replaced only by a strictly newer one. Rows whose key is null never match anything: they are inserted as
they come and never replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from saleshouse.functions.columns import ntz_literal


def high_water_mark(df: DataFrame | None, column: str):
    """The greatest value of ``column``, or None for a missing or empty table (one scalar to the driver)."""
    if df is None:
        return None
    return df.agg(F.max(column).alias("mark")).first()["mark"]


def newer_than(source: DataFrame, mark, version: str = "processed_at") -> DataFrame:
    """Rows of ``source`` whose ``version`` is strictly greater than ``mark``; all rows when mark is None.

    The mark is a literal, so the comparison reaches the Parquet scan as a pushed filter and skips row
    groups that hold only older rows.
    """
    if mark is None:
        return source
    return source.where(F.col(version) > ntz_literal(mark))


def valid_sales(sales: DataFrame) -> DataFrame:
    """Sales with a positive quantity and a positive amount; a null in either rejects the row."""
    return sales.where((F.col("quantity") > 0) & (F.col("amount") > 0))


def sale_rejection_reason() -> Column:
    """Why a sale is invalid: 'quantity' when it is null or not positive, otherwise 'amount'."""
    quantity_ok = F.coalesce(F.col("quantity") > 0, F.lit(False))
    amount_ok = F.coalesce(F.col("amount") > 0, F.lit(False))
    return F.when(~quantity_ok, F.lit("quantity")).when(~amount_ok, F.lit("amount"))


def newest_first(version: str, tie_columns: Sequence[str]) -> list[Column]:
    """Greatest version first; ties go to the other columns in order, each descending, nulls last."""
    return [F.col(version).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_columns]


def _null_key_spread(key: str, spread: int | None = None) -> Column:
    """0 for rows with a key; for null-key rows a value that spreads them over many partitions.

    Null keys never match, so each null-key row may go anywhere. Without this they all hash to the one
    partition that null lands in. With ``spread`` the value is a row id modulo ``spread``; without it the
    row id itself, which makes every null-key row a group of its own.
    """
    row_id = F.monotonically_increasing_id()
    value = row_id if spread is None else F.pmod(row_id, F.lit(spread))
    return F.when(F.col(key).isNull(), value).otherwise(F.lit(0).cast("bigint"))


def _first_rows(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of every group: the one without a row before it.

    A filter on ``row_number`` would say the same, but makes Spark sort the rows before the shuffle too.
    """
    before = F.lag(F.lit(True)).over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("_before", before).where(F.col("_before").isNull()).drop("_before")


def latest_per_key(df: DataFrame, key: str, version: str, tie_columns: Sequence[str],
                   null_keys: str = "keep", together: Sequence[str] = ()) -> DataFrame:
    """One row per non-null ``key``: the newest by ``version`` (see :func:`newest_first`).

    ``null_keys='keep'`` passes every null-key row through (they never match, so none replaces another);
    ``null_keys='group'`` treats null as one more key value.

    The plan is one scan and one hash shuffle on the key. Rows are sorted after the shuffle only: most keys have one
    or two rows, so sorting whole input splits to drop the older ones early would save little and spill a lot. Kept
    null-key rows each form a group of their own, so they spread over all partitions instead of meeting in one.
    ``together`` names columns that follow from the key and by which ``df`` is partitioned already: no shuffle then.
    """
    order = newest_first(version, [c for c in tie_columns if c not in (key, version)])
    if null_keys == "keep":
        spread = df.withColumn("_null_group", _null_key_spread(key))
        return _first_rows(spread, [*together, key, "_null_group"], order).drop("_null_group")
    if null_keys != "group":
        raise ValueError("null_keys must be 'keep' or 'group'")
    newest = _first_rows(df.where(F.col(key).isNotNull()), [*together, key], order)
    # All null-key rows form one group. Its newest row is a top-1 (TakeOrderedAndProject): every task
    # keeps its own best row and only those meet, so no task receives every null-key row.
    nulls = df.where(F.col(key).isNull()).orderBy(*order).limit(1)
    return newest.unionByName(nulls)


# Partitions the null-key rows of an upsert are spread over.
NULL_KEY_SPREAD = 1024


def _merged_columns(columns: Sequence[str], key: str, version: str, updates: Sequence[str],
                    in_t: Column, in_s: Column) -> list[Column]:
    newer = F.coalesce(F.col(f"s_{version}") > F.col(f"t_{version}"), F.lit(False))
    take_source = in_s & (~in_t | newer)
    out = []
    for c in columns:
        if c == key:
            out.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
        elif c in updates:
            out.append(F.when(take_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
    return out


def upsert(target: DataFrame | None, source: DataFrame, key: str, version: str,
           update_columns: Sequence[str] | None = None,
           broadcast_bytes: int | None = None) -> DataFrame:
    """Merge ``source`` (at most one row per non-null key) into ``target`` by ``key``, newer wins.

    For a key on both sides the listed ``update_columns`` (default: every non-key column) take the
    source's values only when the source's ``version`` is strictly greater; an equal or null version
    never updates. Unmatched rows of both sides are kept and nothing is deleted. Null keys never match.

    Two plans, chosen by the source's checked size:

    - a batch estimated under ``broadcast_bytes`` is broadcast: every target row streams past it
      (no shuffle of the target), and the batch rows to insert are those whose key a key-only semi-join
      of the target did not find;
    - a larger batch meets the target in one full outer join on (key, spread) with a presence flag per
      side, ``spread`` being 0 for keyed rows and scattering null-key rows (which match nothing anyway)
      over many partitions.

    ``broadcast_bytes=None`` uses the shuffled plan without measuring the source.
    """
    if target is None:
        return source
    columns = target.columns
    missing = [c for c in columns if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks columns {missing}")
    updates = [c for c in (update_columns or columns) if c != key]
    source = source.select(*columns)
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in columns], F.lit(True).alias("_s"))
    if broadcast_bytes is not None:
        from saleshouse.operators.joins import estimated_bytes
        if estimated_bytes(source) <= broadcast_bytes:
            t = target.select(*[F.col(c).alias(f"t_{c}") for c in columns])
            kept = t.join(F.broadcast(s), F.col(f"t_{key}") == F.col(f"s_{key}"), "left")
            merged = kept.select(*_merged_columns(columns, key, version, updates, F.lit(True),
                                                  F.coalesce(F.col("_s"), F.lit(False))))
            found = (target.select(key).where(F.col(key).isNotNull())
                     .join(F.broadcast(source.select(key).where(F.col(key).isNotNull())), key, "left_semi"))
            inserts = source.join(F.broadcast(found), key, "left_anti")
            return merged.unionByName(inserts)
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in columns], F.lit(True).alias("_t"),
                      _null_key_spread(key, NULL_KEY_SPREAD).alias("_t_spread"))
    s = s.withColumn("_s_spread", _null_key_spread(f"s_{key}", NULL_KEY_SPREAD))
    on = (F.col(f"t_{key}") == F.col(f"s_{key}")) & (F.col("_t_spread") == F.col("_s_spread"))
    joined = t.join(s, on, "full_outer")
    return joined.select(*_merged_columns(columns, key, version, updates,
                                          F.coalesce(F.col("_t"), F.lit(False)),
                                          F.coalesce(F.col("_s"), F.lit(False))))


def upsert_actions(target: DataFrame | None, source: DataFrame, key: str, version: str) -> DataFrame:
    """For each non-null key of ``source``: 'insert', 'update' (strictly newer) or 'keep'."""
    s = source.where(F.col(key).isNotNull()).select(key, F.col(version).alias("_sv"))
    if target is None:
        return s.select(key, F.lit("insert").alias("action"))
    t = target.where(F.col(key).isNotNull()).select(key, F.col(version).alias("_tv"),
                                                    F.lit(True).alias("_t"))
    j = s.join(t, key, "left")
    action = (F.when(F.col("_t").isNull(), F.lit("insert"))
              .when(F.coalesce(F.col("_sv") > F.col("_tv"), F.lit(False)), F.lit("update"))
              .otherwise(F.lit("keep")))
    return j.select(key, action.alias("action"))

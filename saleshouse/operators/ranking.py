"""Ordering operators: top-k, completing a fixed calendar domain, and gap-free key numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from saleshouse.functions.columns import col


def top_k(df: DataFrame, measure: str | Column, tie_break: Sequence[str | Column], k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (nulls last), ties by ascending ``tie_break`` (nulls first).

    Planned as TakeOrderedAndProject: each task keeps its own best ``k`` rows and only those are merged.
    """
    order = [col(measure).desc_nulls_last()] + [col(c).asc_nulls_first() for c in tie_break]
    return df.orderBy(*order).limit(k)


def complete_domain(spark: SparkSession, aggregate: DataFrame, position: str, labels: Sequence[str],
                    label_column: str) -> DataFrame:
    """One row per label of a fixed domain, numbered from 1, with the aggregate's columns or nulls.

    ``aggregate`` has at most one row per ``position``; positions without a row get null measures (not
    zero). The result is ordered by position. The labels are a literal array, and the aggregate, with
    at most ``len(labels)`` rows, is the broadcast side.
    """
    names = F.array(*[F.lit(label) for label in labels])
    domain = spark.range(1, len(labels) + 1).select(
        F.col("id").cast("int").alias(position), F.element_at(names, F.col("id").cast("int")).alias(label_column))
    measures = [c for c in aggregate.columns if c != position]
    return (domain.join(F.broadcast(aggregate), position, "left")
            .select(position, label_column, *measures).orderBy(position))


def continue_keys(new: DataFrame, start_after: Column | int, buckets: Sequence[str],
                  order_within: Sequence[str], key: str) -> DataFrame:
    """Number the rows of ``new`` as start_after + 1, start_after + 2, ... without gaps or repeats.

    Rows are numbered in the order (``buckets``, ``order_within``). A single global ``row_number`` would
    run in one task; instead only the per-bucket row counts go through a global window (one row per
    bucket), giving each bucket its offset, and rows are numbered inside their bucket. Buckets should
    be bounded units such as delivery files, or chunks of them; null is a bucket like any other.
    """
    counts = new.groupBy(*buckets).agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy(*[F.col(b).asc_nulls_first() for b in buckets]).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(b).alias(f"_{b}") for b in buckets], F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*buckets).orderBy(*[F.col(c).asc_nulls_first() for c in order_within])
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    same = [F.col(b).eqNullSafe(F.col(f"_{b}")) for b in buckets]
    return (new.join(offsets, same, "inner")
            .withColumn(key, (start + F.col("_offset") + F.row_number().over(inside)).cast("bigint"))
            .drop("_offset", *[f"_{b}" for b in buckets]))

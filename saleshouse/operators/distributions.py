"""Distribution summaries computed on the executors: quantiles, box plots, histograms and densities.

Exact quantiles of a large group cannot use Spark's ``percentile`` aggregate, which keeps every value of
a group in one task's memory (and a group here can be "all sales of men"). Instead:

1. The values are reduced to a multiset: (group, value, count) rows, aggregated map-side.
2. Each distinct value gets an order-preserving bucket: 256 buckets per power of two of its magnitude,
   a log-scale histogram that needs no first pass over the data.
3. Bucket counts (one row per occupied bucket of a group: a small table) give each bucket its starting
   rank through a running sum.
4. Only the buckets holding a wanted rank are opened; inside one bucket, a window ordered by value finds
   the value at that rank. Every shuffle is keyed by (group, bucket), so a hot group is spread over its
   buckets and no task sees a whole group.

Quantiles interpolate linearly between the order statistics at 0-based position p·(n−1), like Spark's
``percentile`` and DuckDB's ``quantile_cont``. Box-plot fences lie 1.5 IQR beyond the quartiles;
whiskers are the most extreme values inside the fences but never inside the box.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from saleshouse.operators.joins import join_dimension
from saleshouse.sources.tables import shared_folder

VALUE = "value"
COUNT = "cnt"
BUCKET = "bucket"
# Buckets per power of two of a value's magnitude.
BUCKETS_PER_OCTAVE = 256


def value_bucket(value: str | Column) -> Column:
    """An order-preserving bucket number for a double: negative values below 0, 0 for zero, then positive.

    Finite magnitudes map to at most ±(1,000,000 + 1024 × 256); infinities get the two end buckets.
    """
    v = F.col(value) if isinstance(value, str) else value
    magnitude = F.floor(F.log2(F.abs(v)) * BUCKETS_PER_OCTAVE)
    infinity = F.lit(float("inf"))
    return (F.when(v == infinity, F.lit(2_000_000).cast("bigint"))
            .when(v == -infinity, F.lit(-2_000_000).cast("bigint"))
            .when(v > 0, F.lit(1_000_000) + magnitude)
            .when(v < 0, F.lit(-1_000_000) - magnitude)
            .otherwise(F.lit(0).cast("bigint")))


def value_counts(df: DataFrame, group: str, value: str | Column) -> DataFrame:
    """The multiset of non-null, non-NaN values per non-null group: (group, value, cnt, bucket)."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    rows = df.select(F.col(group), v.alias(VALUE))
    rows = rows.where(F.col(group).isNotNull() & F.col(VALUE).isNotNull() & ~F.isnan(VALUE))
    return (rows.groupBy(group, VALUE).agg(F.count("*").alias(COUNT))
            .withColumn(BUCKET, value_bucket(VALUE)))


def _bucket_table(counts: DataFrame, group: str) -> DataFrame:
    """Per (group, bucket): rows in it, smallest and largest value, rank of its first row, group size."""
    running = Window.partitionBy(group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return (counts.groupBy(group, BUCKET)
            .agg(F.sum(COUNT).alias("bcnt"), F.min(VALUE).alias("bmin"), F.max(VALUE).alias("bmax"))
            .withColumn("bstart", F.coalesce(F.sum("bcnt").over(running), F.lit(0)))
            .withColumn("n", F.sum("bcnt").over(Window.partitionBy(group))))


def quantiles_from_counts(counts: DataFrame, group: str, probs: Sequence[float],
                          names: Sequence[str]) -> DataFrame:
    """Exact quantiles per group: (group, n, <names>...) from :func:`value_counts` output."""
    buckets = _bucket_table(counts, group)
    ranks = []
    for p in probs:
        pos = F.lit(float(p)) * (F.col("n") - 1).cast("double")
        ranks.append((pos, F.floor(pos), F.ceil(pos)))
    holds_rank = None
    for _, lo, hi in ranks:
        for k in (lo, hi):
            c = (F.col("bstart") <= k) & (k < F.col("bstart") + F.col("bcnt"))
            holds_rank = c if holds_rank is None else holds_rank | c
    targets = buckets.where(holds_rank).select(group, BUCKET, "bstart", "n")
    inside = Window.partitionBy(group, BUCKET).orderBy(VALUE).rowsBetween(Window.unboundedPreceding, -1)
    located = (counts.join(targets, [group, BUCKET])
               .withColumn("first_rank", F.col("bstart") + F.coalesce(F.sum(COUNT).over(inside), F.lit(0))))

    def at(k: Column) -> Column:
        return F.max(F.when((F.col("first_rank") <= k) & (k < F.col("first_rank") + F.col(COUNT)),
                            F.col(VALUE)))

    aggs = [F.first("n").alias("n")]
    for i, (_, lo, hi) in enumerate(ranks):
        aggs += [at(lo).alias(f"_lo{i}"), at(hi).alias(f"_hi{i}")]
    picked = located.groupBy(group).agg(*aggs)
    out = [F.col(group), F.col("n").cast("bigint").alias("n")]
    for i, ((pos, lo, _), name) in enumerate(zip(ranks, names)):
        low, high = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append((low + (pos - lo) * (high - low)).alias(name))
    return picked.select(*out)


def _fences(counts: DataFrame, group: str) -> DataFrame:
    """Size, quartiles and fences per group, written once: a small table that several steps use."""
    q = quantiles_from_counts(counts, group, (0.25, 0.5, 0.75), ("q1", "median", "q3"))
    iqr = F.col("q3") - F.col("q1")
    return _materialized(q.withColumn("low_fence", F.col("q1") - F.lit(1.5) * iqr)
                         .withColumn("high_fence", F.col("q3") + F.lit(1.5) * iqr))


def _materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back: later steps that use it
    several times do not recompute it, and a lost executor does not lose it."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def box_summary(df: DataFrame, group: str, value: str | Column) -> DataFrame:
    """Box-plot summary per non-null group of ``value``.

    Columns: group, n, q1, median, q3, whisker_low, whisker_high, outliers. The value multiset is
    materialized once (it is read by the quantile search and the whiskers).
    """
    counts = _materialized(value_counts(df, group, value))
    fences = _fences(counts, group)
    v = F.col(VALUE)
    inside_low = F.min(F.when(v >= F.col("low_fence"), v))
    inside_high = F.max(F.when(v <= F.col("high_fence"), v))
    outside = F.sum(F.when((v < F.col("low_fence")) | (v > F.col("high_fence")), F.col(COUNT))
                    .otherwise(F.lit(0)))
    edges = (join_dimension(counts, fences.select(group, "low_fence", "high_fence"), group)
             .groupBy(group).agg(inside_low.alias("_wl"), inside_high.alias("_wh"),
                                 outside.alias("outliers")))
    return (fences.join(edges, group)
            .select(group, "n", "q1", "median", "q3",
                    F.least(F.col("_wl"), F.col("q1")).alias("whisker_low"),
                    F.greatest(F.col("_wh"), F.col("q3")).alias("whisker_high"),
                    F.col("outliers").cast("bigint").alias("outliers")))


def box_outliers(df: DataFrame, group: str, value: str, keep: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``value`` lies outside its group's box-plot fences: group, keep..., value.

    Values inside the narrowest fences of all groups are left out first. That filter names only ``value``, so it
    reaches the scan, and the joins see little more than the outliers.
    """
    fences = _fences(value_counts(df, group, value), group).select(group, "low_fence", "high_fence")
    low, high = fences.agg(F.max("low_fence"), F.min("high_fence")).first()
    if low is None:
        return df.select(group, *keep, value).limit(0)
    v = F.col(value)
    rows = df.where(((v < low) | (v > high)) & ~F.isnan(value)).where(F.col(group).isNotNull()).select(group, *keep, value)
    return (join_dimension(rows, fences, group)
            .where((v < F.col("low_fence")) | (v > F.col("high_fence")))
            .select(group, *keep, value))


def approx_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per non-null group with mergeable sketches; ``n`` is exact.

    ``percentile_approx`` keeps a bounded sketch per group and task and merges sketches, so memory does
    not grow with the group. Its rank error is at most n / accuracy.
    """
    rows = df.where(F.col(group).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value))
    agg = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy).alias("_q"))
    return agg.select(group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def _numeric_counts(df: DataFrame, value: str) -> tuple[DataFrame, dict]:
    """How often each value occurs (v, c), written once, and n, lo, hi, s (sample standard deviation) over all rows."""
    counts = _materialized(df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
                           .groupBy("v").agg(F.count("*").alias("c")))
    stats = counts.agg(F.sum("c").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
                       F.try_divide(F.sum(F.col("v") * F.col("c")), F.sum("c")).alias("mean")).first().asDict()
    squares = None
    if stats["n"] is not None and stats["n"] > 1:
        squares = counts.agg(F.sum(F.col("c") * F.pow(F.col("v") - F.lit(stats["mean"]), 2))).first()[0]
    stats["s"] = None if squares is None else math.sqrt(squares / (stats["n"] - 1))
    return counts, stats


def histogram(spark: SparkSession, df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the non-null values of ``value``: (bin, lower, upper, n), ``bins`` rows.

    Bins span [min, max], numbered from 1; the maximum falls in the last bin; empty bins have n = 0.
    A constant column uses the range [v − 0.5, v + 0.5]. Only min and max reach the driver.
    """
    values, stats = _numeric_counts(df, value)
    lo, hi = stats["lo"], stats["hi"]
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("n"))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    slot = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = values.groupBy(slot.alias("bin")).agg(F.sum("c").alias("n"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
            .orderBy("bin"))


DENSITY_SCHEMA = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("density", T.DoubleType()),
                               T.StructField("scaled", T.DoubleType())])


def density(spark: SparkSession, df: DataFrame, value: str, points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density of ``value`` at ``points`` evenly spaced x from min to max.

    Bandwidth h = s · n^(−1/5) (Scott's rule, s the sample standard deviation). ``scaled`` is
    density × n × (max − min) / bins, the curve drawn over a histogram of ``bins`` bins. No rows when
    n < 2 or s = 0. Each distinct value contributes to all points through one array per value, and the
    contributions are summed per point with a map-side aggregate.
    """
    counts, stats = _numeric_counts(df, value)
    n, s, lo, hi = stats["n"], stats["s"], stats["lo"], stats["hi"]
    if n is None or n < 2 or s is None or s == 0 or math.isnan(s):
        return spark.createDataFrame([], DENSITY_SCHEMA)
    h = s * n ** (-1.0 / 5.0)
    step = (hi - lo) / (points - 1)
    kernel = F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda i: F.col("c") * F.exp(F.lit(-0.5) * F.pow((F.lit(lo) + i * F.lit(step) - F.col("v")) / F.lit(h), 2)))
    sums = (counts.select(F.posexplode(kernel).alias("i", "k"))
            .groupBy("i").agg(F.sum("k").alias("k")))
    norm = n * h * math.sqrt(2.0 * math.pi)
    dens = F.col("k") / F.lit(norm)
    return (sums.select((F.lit(lo) + F.col("i") * F.lit(step)).alias("x"), dens.alias("density"),
                        (dens * F.lit(n * (hi - lo) / bins)).alias("scaled"))
            .orderBy("x"))

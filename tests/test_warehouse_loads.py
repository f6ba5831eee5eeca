"""The stored warehouse across several loads: silver partitions by key range, only touched ranges are
rewritten, the committed mark drives the next load, and the result equals one load of everything."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from saleshouse.functions.columns import ntz_literal
from saleshouse.jobs import warehouse as jobs
from saleshouse.plans.warehouse import Warehouse
from saleshouse.sources.feeds import CUSTOMERS, SALES, read_bronze
from tests.compare import assert_same
from tests.conftest import duck

CUTS = ("2025-06-30 00:00:00", "2025-11-30 00:00:00")


def _grow(spark, source, folder, feed, upto=None, after=None):
    """Append the bronze rows ingested in (after, upto] to a bronze folder of our own."""
    rows = read_bronze(spark, source, feed)
    if after is not None:
        rows = rows.where(F.col("processed_at") > ntz_literal(after))
    if upto is not None:
        rows = rows.where(F.col("processed_at") <= ntz_literal(upto))
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/{feed.bronze_table}.parquet")


def _data_files(wh, feed):
    table = wh.silver_table(feed)
    return {f: os.path.getmtime(f) for f in glob.glob(f"{table.data}/*/*/*.parquet")}


@pytest.mark.parametrize("feed", [SALES, CUSTOMERS], ids=lambda f: f.name)
def test_loads_in_batches_equal_one_load(spark, data_root, tmp_path, feed):
    source = f"{data_root}/odd"
    bronze = str(tmp_path / "bronze")
    wh = Warehouse(spark, str(tmp_path / "wh"), bronze, database="loads_test", key_range_width=1000)
    bounds = [None, *CUTS, None]
    before = {}
    for after, upto in zip(bounds, bounds[1:]):
        _grow(spark, source, bronze, feed, upto=upto, after=after)
        before = _data_files(wh, feed) if before == {} and after is not None else before
        wh.load_silver(feed)
    sql = jobs.SILVER_SALES_SQL if feed is SALES else jobs.SILVER_CUSTOMERS_SQL
    assert_same(wh.load_silver(feed), duck(source).execute(sql).fetchall())
    assert len(wh.silver_table(feed)._commit_names()) == 3


def test_untouched_ranges_are_not_rewritten(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.01"
    bronze = str(tmp_path / "bronze")
    wh = Warehouse(spark, str(tmp_path / "wh"), bronze, database="ranges_test", key_range_width=1000)
    _grow(spark, source, bronze, SALES, upto="2025-12-20 00:00:00")
    wh.load_silver(SALES)
    first = _data_files(wh, SALES)
    _grow(spark, source, bronze, SALES, after="2025-12-20 00:00:00")
    wh.load_silver(SALES)
    second = _data_files(wh, SALES)
    kept = [f for f in first if f in second and second[f] == first[f]]
    assert kept, "every partition was rewritten"
    assert len(kept) < len(first)
    assert_same(wh.load_silver(SALES), duck(source).execute(jobs.SILVER_SALES_SQL).fetchall())


def test_interrupted_load_is_redone(spark, data_root, tmp_path):
    """A load that stopped before its commit is taken again from the committed mark, with no change
    to rows it had already replaced."""
    source = f"{data_root}/sf0.01"
    bronze = str(tmp_path / "bronze")
    wh = Warehouse(spark, str(tmp_path / "wh"), bronze, database="redo_test", key_range_width=1000)
    _grow(spark, source, bronze, SALES, upto=CUTS[0])
    wh.load_silver(SALES)
    _grow(spark, source, bronze, SALES, after=CUTS[0])
    wh.load_silver(SALES)
    table = wh.silver_table(SALES)
    newest = sorted(glob.glob(f"{table.commits}/c*"))[-1]
    os.remove(newest)  # the test removes the marker its own load wrote, as if the load had stopped
    wh.load_silver(SALES)
    assert_same(wh.load_silver(SALES), duck(source).execute(jobs.SILVER_SALES_SQL).fetchall())


# The sales below are made up.
def _sales(spark, folder, rows, mode="append"):
    """Bronze sales from (order_id, amount, processed_at)."""
    table = spark.createDataFrame(rows, "order_id long, amount double, at string").select(
        "order_id", F.lit(1).cast("long").alias("customer_id"), F.lit(1).cast("long").alias("product_id"), F.lit(1).alias("quantity"),
        F.col("amount").alias("unit_price"), "amount", F.lit("2025-01-01").cast("timestamp_ntz").alias("sold_at"),
        F.col("at").cast("timestamp_ntz").alias("processed_at"), F.lit("f").alias("source_file"))
    table.coalesce(1).write.mode(mode).parquet(f"{folder}/sale_feed.parquet")


def _amounts(wh):
    return sorted(((r.order_id, r.amount) for r in wh.load_silver(SALES).collect()), key=str)


def test_negative_and_missing_keys_over_two_loads(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), str(tmp_path), database="negative_test", key_range_width=1)
    _sales(spark, tmp_path, [(-1, 1.0, "2025-01-01"), (None, 2.0, "2025-01-01"), (-2, 3.0, "2025-01-01")])
    wh.load_silver(SALES)
    _sales(spark, tmp_path, [(-2, 4.0, "2025-01-02"), (None, 5.0, "2025-01-02")])
    assert _amounts(wh) == [(-1, 1.0), (-2, 4.0), (None, 2.0), (None, 5.0)]
    assert spark.table("negative_test.tb_sv_sales").count() == 4


def test_changed_or_late_bronze_rebuilds_silver(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), str(tmp_path), database="changed_test")
    _sales(spark, tmp_path, [(1, 1.0, "2025-01-01"), (2, 2.0, "2025-01-05")])
    wh.load_silver(SALES)
    _sales(spark, tmp_path, [(3, 3.0, "2025-01-03")])
    assert _amounts(wh) == [(1, 1.0), (2, 2.0), (3, 3.0)]
    _sales(spark, tmp_path, [(1, 10.0, "2025-01-01")], mode="overwrite")
    assert _amounts(wh) == [(1, 10.0)]


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_rebuilt_silver_keeps_no_old_partition(spark, tmp_path, mode):
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, mode)
    try:
        wh = Warehouse(spark, str(tmp_path / "wh"), str(tmp_path), database=f"rebuilt_{mode}_test", key_range_width=1)
        _sales(spark, tmp_path, [(1, 1.0, "2025-01-01"), (2, 2.0, "2025-01-05"), (None, 3.0, "2025-01-05")])
        assert len(_amounts(wh)) == 3
        _sales(spark, tmp_path, [(2, 2.0, "2025-01-05")], mode="overwrite")
        assert _amounts(wh) == [(2, 2.0)]
    finally:
        spark.conf.set(setting, before)


def test_spread_out_keys_make_few_partitions(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), str(tmp_path), database="spread_test")
    _sales(spark, tmp_path, [(i * 1_000_003, 1.0, "2025-01-01") for i in range(20_000)] + [(10 ** 15, 1.0, "2025-01-01")])
    assert wh.load_silver(SALES).count() == 20_001
    files = _data_files(wh, SALES)
    assert len({os.path.dirname(f) for f in files}) <= 4 and len(files) <= 32


def test_requested_build_becomes_current(spark, sf01):
    wh = jobs.warehouse(spark, sf01)
    counts = [wh.fact_sales("2026-01-01 00:00:00", day).count() for day in ("2025-12-15", "2025-06-15", "2025-12-15")]
    assert counts[0] == counts[2] < counts[1]
    assert spark.table(wh.catalog_name("fact_sales")).count() == wh.table("fact_sales").read().count() == counts[0]

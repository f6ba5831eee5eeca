"""Totals kept by streams against batch loads of the same rows; the small sales are made up here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from saleshouse.jobs import ingestion
from saleshouse.plans.warehouse import load_silver
from saleshouse.sources.feeds import SALES
from tests.compare import assert_same

DAY = dt.datetime(2025, 3, 1)


def arrive(spark, folder, rows):
    """Append one file of (order, quantity, amount, hours of sold_at, hours of processed_at after DAY)."""
    time = lambda hours: None if hours is None else DAY + dt.timedelta(hours=hours)
    full = [(o, 1, 2, q, 1.0, a, time(sold), time(at), "sales.csv") for o, q, a, sold, at in rows]
    spark.createDataFrame(full, SALES.bronze_schema()).coalesce(1).write.mode("append").parquet(folder)


ARRIVALS = [
    [(1, 2, 10.1, 1, 5), (2, 1, 5.0, 2, 5), (None, 1, 1.0, 3, 5), (None, 1, 1.0, 3, 5), (3, 1, 7.0, None, 5)],
    [(1, 0, 0.0, 1, 30), (2, 3, 15.0, 26, 30), (2, 3, 14.0, 26, 30), (4, 1, 2.5, 29, 30)],
    [(4, 1, -2.5, 29, 31), (None, None, 1.0, 1, 31)],
    [(1, 1, 9.99, 50, 90), (5, 1, 3.0, 2, 90), (6, 1, 4.0, 95, 90), (2, 4, 16.0, 26, 75)],
]


def test_daily_totals_follow_silver_after_every_batch(spark, tmp_path):
    bronze, target = str(tmp_path / "bronze"), str(tmp_path / "daily")
    for rows in ARRIVALS:
        arrive(spark, bronze, rows)
        totals = ingestion.stream_daily_sales(spark, bronze, target)
        silver = load_silver(SALES, spark.read.schema(SALES.bronze_schema()).parquet(bronze))
        days = silver.groupBy(F.to_date("sold_at")).agg(F.count("*"), F.sum("quantity"), F.sum(F.col("amount").cast("decimal(18,2)")).cast("double"))
        assert_same(totals, days.collect())
    assert_same(ingestion.stream_daily_sales(spark, bronze, target), days.collect())


def test_hours_are_published_once_and_late_sales_apart(spark, tmp_path):
    bronze, target = str(tmp_path / "bronze"), str(tmp_path / "hourly")
    hour = lambda h: DAY + dt.timedelta(hours=h)
    for rows in ARRIVALS[:3]:
        arrive(spark, bronze, rows)
        assert ingestion.stream_hourly_revenue(spark, bronze, target, ended=False).count() == 0
    arrive(spark, bronze, ARRIVALS[3])
    early = ingestion.stream_hourly_revenue(spark, bronze, target, ended=False).collect()
    # Order 2 counts in both hours it was sold at; the correction at 75 reaches hour 26, which closes at 75.
    closed = [(hour(1), 1, 2, 10.1), (hour(2), 1, 1, 5.0), (hour(3), 2, 2, 2.0), (hour(26), 1, 4, 16.0), (hour(29), 1, 1, 2.5)]
    assert sorted(map(tuple, early)) == closed
    both = [ingestion.stream_hourly_revenue(spark, bronze, target).collect() for _ in range(2)]
    assert sorted(map(tuple, both[0])) == sorted(map(tuple, both[1])) == closed + [(hour(50), 1, 1, 9.99)]
    late = spark.read.schema(SALES.bronze_schema()).parquet(f"{target}/late")
    assert sorted(r.order_id for r in late.collect()) == [3, 5, 6]


def test_daily_totals_store_only_what_a_batch_changes(spark, tmp_path):
    bronze, target = str(tmp_path / "bronze"), str(tmp_path / "daily")
    for rows in ARRIVALS:
        arrive(spark, bronze, rows)
        ingestion.stream_daily_sales(spark, bronze, target)
    stored = [sorted(r.order_id for r in spark.read.parquet(f"{target}/orders/ingest_batch={n}").collect()) for n in range(4)]
    assert stored == [[1, 2, 3], [2, 4], [], [1, 2, 5, 6]]

"""Laws the jobs must keep: batch-wise loads, reruns, sums, approximation bounds, models, round trips."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleshouse.jobs import analysis, ingestion, reports, warehouse as jobs
from saleshouse.operators.joins import join_dimension
from saleshouse.plans import warehouse
from saleshouse.sources.feeds import CUSTOMERS, PRODUCTS, SALES, read_bronze
from saleshouse.sources.tables import StoredTable
from tests.compare import assert_same, rows_of
from tests.conftest import duck


@pytest.mark.parametrize("broadcast_bytes", [None, 1 << 30], ids=["shuffled", "broadcast"])
@pytest.mark.parametrize("feed", [SALES, CUSTOMERS, PRODUCTS], ids=lambda f: f.name)
def test_batchwise_loads_equal_one_load(spark, data_root, tmp_path, feed, broadcast_bytes):
    bronze = read_bronze(spark, f"{data_root}/odd", feed)
    table = StoredTable(spark, str(tmp_path / feed.name))
    for cutoff in ("2024-06-30", "2024-12-31", "2025-06-30", "2099-01-01"):
        upto = bronze.where(F.col("processed_at") < F.lit(cutoff).cast("timestamp_ntz"))
        table.write(warehouse.load_silver(feed, upto, table.read(), broadcast_bytes=broadcast_bytes))
    whole = warehouse.load_silver(feed, bronze)
    assert rows_of(table.read()) == rows_of(whole)


def test_rerun_with_nothing_newer_changes_nothing(spark, sf01):
    wh = jobs.warehouse(spark, sf01)
    wh.load_silver(SALES)
    before = wh.silver_table(SALES).last_commit()
    wh.load_silver(SALES)
    assert before is not None and wh.silver_table(SALES).last_commit() == before


def test_refresh_counts_match_queries(spark, sf01):
    counts = {r.table_name: r.rows for r in jobs.refresh_warehouse(spark, sf01).collect()}
    assert counts["silver_sales"] == jobs.load_silver_sales(spark, sf01).count()
    assert counts["fact_sales"] == jobs.build_fact_sales(spark, sf01).count()
    named = {r.table_name: r.rows for r in jobs.register_warehouse_tables(spark, sf01).collect()}
    assert named["tb_sv_sales"] == counts["silver_sales"] and named["tb_gd_dim_time"] == counts["dim_time"]


def test_histogram_counts_add_up(spark, sf01):
    rows = analysis.recency_histogram(spark, sf01).collect()
    values = reports.customer_recency(spark, sf01).where("recency_days IS NOT NULL").count()
    assert len(rows) == 20 and sum(r.n for r in rows) == values


def test_approx_quartiles_within_rank_error(spark, sf01):
    exact = duck(sf01).execute(analysis.AMOUNT_BOX_BY_GENDER_SQL.split("SELECT f.g AS gender")[0]
                               + "SELECT g, list(v ORDER BY v) FROM vals GROUP BY g").fetchall()
    approx = {r.gender: r for r in analysis.amount_quartiles_approx(spark, sf01).collect()}
    for group, values in exact:
        n = len(values)
        row = approx[group]
        assert row.n == n
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_daily_buyers_within_error(spark, sf01):
    exact = dict(duck(sf01).execute(
        f"SELECT sale_date, count(DISTINCT customer_id) FROM ({jobs.FACT_SALES_HISTORY_SQL}) GROUP BY 1").fetchall())
    approx = reports.daily_buyers_approx(spark, sf01).collect()
    assert len(approx) == len(exact)
    inside = sum(1 for r in approx if abs(r.buyers - exact[r.sale_date]) <= 0.06 * max(exact[r.sale_date], 1))
    assert inside >= 0.99 * len(approx)


def test_export_round_trip(spark, sf01):
    exported = ingestion.export_sale_deliveries(spark, sf01)
    bronze = read_bronze(spark, sf01, SALES).select(*SALES.bronze_columns, "source_file")
    assert rows_of(exported.select(*bronze.columns)) == rows_of(bronze)


def test_salted_join_equals_plain_join(spark, sf01):
    fact = read_bronze(spark, sf01, SALES).select("order_id", "customer_id", "amount")
    dim = jobs.build_dim_customer(spark, sf01).select("customer_id", "state")
    salted = join_dimension(fact, dim, "customer_id", "left", broadcast_bytes=0, hot_share=0.01, salts=8)
    plain = fact.join(dim.where("customer_id IS NOT NULL"), "customer_id", "left")
    assert rows_of(salted.select(*plain.columns)) == rows_of(plain)
    assert "_salt" in salted._jdf.queryExecution().analyzed().toString()


def test_silver_stream_over_many_batches(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.01"
    bronze = read_bronze(spark, source, SALES)
    folder = str(tmp_path / "bronze")
    bounds = ["2024-01-01", "2024-07-01", "2025-01-01", "2025-07-01", "2099-01-01"]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = bronze.where((F.col("processed_at") >= F.lit(lo).cast("timestamp_ntz"))
                            & (F.col("processed_at") < F.lit(hi).cast("timestamp_ntz")))
        part.coalesce(1).write.parquet(f"{folder}/batch{i}")
    got = ingestion.stream_silver_sales_upsert(spark, source, max_files_per_trigger=1,
                                               bronze_path=f"{folder}/*/*.parquet", key_range_width=1000)
    assert_same(got, duck(source).execute(jobs.SILVER_SALES_SQL).fetchall())

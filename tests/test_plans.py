"""The physical plans the jobs must keep: pushed filters, pruned columns, no Python in the hot path,
partial aggregation, and no single-task window over sales rows."""

from __future__ import annotations

import re

from saleshouse.jobs import analysis, reports, warehouse as jobs
from saleshouse.plans import warehouse
from saleshouse.sources.feeds import SALES, read_bronze


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_bound_reaches_the_scan(spark, sf01):
    silver = jobs.load_silver_sales(spark, sf01)
    plan = plan_of(warehouse.fact_sales(silver, at="2026-01-01 00:00:00", as_of="2025-12-15"))
    assert "PushedFilters: [IsNotNull(sold_at), GreaterThanOrEqual(sold_at,2025-12-01T00:00)" in plan


def test_incremental_mark_reaches_the_scan(spark, sf01):
    plan = plan_of(jobs.incremental_sales_batch(spark, sf01))
    assert "GreaterThan(processed_at,2025-06-30T00:00)" in plan


def test_dedup_limits_rows_before_the_shuffle(spark, sf01):
    """Invalid rows are dropped before the shuffle; nothing is sorted there, since whole input splits would spill."""
    plan = plan_of(warehouse.silver_batch(SALES, read_bronze(spark, sf01, SALES)))
    after, before = plan.split("Exchange hashpartitioning")
    assert "Sort" in after and "Sort" not in before and "WindowGroupLimit" not in plan
    assert "GreaterThan(quantity,0)" in before
    assert plan.count("FileScan parquet") == 1


def test_reports_read_only_the_columns_they_need(spark, sf01):
    plan = plan_of(reports.revenue_by_age_band(spark, sf01))
    assert "ReadSchema: struct<customer_id:bigint,amount:double>" in plan
    assert "partial_sum" in plan
    # Keyed and keyless sales come from their own partitions of silver, not from scans of all of it.
    assert re.search(r"PartitionFilters: \[isnotnull\(keyless_load#\d+L?\), \(keyless_load#\d+L? = 0\)\]", plan)
    assert re.search(r"PartitionFilters: \[isnotnull\(keyless_load#\d+L?\), \(keyless_load#\d+L? > 0\)\]", plan)


def test_no_python_evaluation_in_report_plans(spark, sf01):
    for job in (reports.monthly_revenue, reports.star_sales_view, reports.price_orders, reports.customer_rfm,
                analysis.amount_box_by_gender, analysis.customer_features):
        plan = plan_of(job(spark, sf01))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_no_single_partition_window_over_sales(spark, sf01):
    for job in (jobs.load_silver_sales, jobs.build_fact_sales_history, analysis.amount_box_by_gender,
                analysis.box_outliers):
        plan = plan_of(job(spark, sf01))
        assert "SinglePartition" not in plan, job.__name__


def test_small_batch_merge_does_not_shuffle_the_target(spark, sf01):
    from saleshouse.functions.columns import ntz_literal
    from saleshouse.operators.incremental import upsert
    from pyspark.sql import functions as F
    bronze = read_bronze(spark, sf01, SALES)
    target = warehouse.silver_batch(SALES, bronze.where(F.col("processed_at") <= ntz_literal("2025-12-01 00:00:00")))
    batch = warehouse.silver_batch(SALES, bronze.where(F.col("processed_at") > ntz_literal("2025-12-01 00:00:00")))
    plan = plan_of(upsert(target, batch, "order_id", "processed_at", broadcast_bytes=1 << 30))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_monthly_fact_opens_only_the_months_asked_for(spark, sf01):
    fact = jobs.warehouse(spark, sf01).fact_sales_by_month("2026-01-01 00:00:00")
    asked = fact.where("sale_month = '2024-03'")
    assert asked.select("sale_month").distinct().count() == 1
    assert re.search(r"PartitionFilters: \[isnotnull\(sale_month", plan_of(asked))
    history = jobs.build_fact_sales_history(spark, sf01)
    assert fact.drop("sale_month").exceptAll(history.select(*fact.drop("sale_month").columns)).isEmpty()


def test_revenue_by_state_and_product_shuffles_once(spark, sf01):
    assert plan_of(reports.state_product_revenue(spark, sf01)).count("Exchange hashpartitioning") <= 2


def test_hot_keys_are_sought_in_the_table_below_a_join(spark, monkeypatch):
    from saleshouse.operators import joins
    from saleshouse.plans import star
    made_up = lambda text, rows: spark.createDataFrame(rows, text)
    fact = made_up("order_id long, customer_id long, product_id long", [(1, 1, 1), (2, 2, 9), (3, None, 1)])
    read, sought = [], joins.hot_keys
    monkeypatch.setattr(joins, "hot_keys", lambda rows, *args: read.append(plan_of(rows)) or sought(rows, *args))
    monkeypatch.setitem(joins.join_dimension.__kwdefaults__, "broadcast_bytes", 0)
    orphans = star.orphan_sales(fact, made_up("customer_id long", [(1,)]), made_up("product_id long", [(1,)]))
    assert sorted((r.order_id, r.missing) for r in orphans.collect()) == [(2, "both"), (3, "customer")]
    assert len(read) == 2 and not any("Join" in plan for plan in read)


def test_withdrawing_a_delivery_does_not_shuffle_all_sales(spark, sf01):
    from saleshouse.jobs import ingestion
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(ingestion.withdraw_sale_delivery(spark, sf01))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan

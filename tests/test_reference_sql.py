"""Every job with reference SQL returns what DuckDB returns for that SQL over the same tables."""

from __future__ import annotations

import pytest

from saleshouse.jobs import analysis, ingestion, reports, warehouse
from tests.compare import assert_same
from tests.conftest import duck

CASES = {
    "load_silver_sales": (warehouse.load_silver_sales, warehouse.SILVER_SALES_SQL),
    "load_silver_customers": (warehouse.load_silver_customers, warehouse.SILVER_CUSTOMERS_SQL),
    "load_silver_products": (warehouse.load_silver_products, warehouse.SILVER_PRODUCTS_SQL),
    "build_dim_customer": (warehouse.build_dim_customer, warehouse.DIM_CUSTOMER_SQL),
    "build_dim_product": (warehouse.build_dim_product, warehouse.DIM_PRODUCT_SQL),
    "build_dim_time": (warehouse.build_dim_time, warehouse.DIM_TIME_SQL),
    "build_fact_sales": (warehouse.build_fact_sales, warehouse.FACT_SALES_SQL),
    "build_fact_sales_history": (warehouse.build_fact_sales_history, warehouse.FACT_SALES_HISTORY_SQL),
    "incremental_sales_batch": (warehouse.incremental_sales_batch, warehouse.INCREMENTAL_SALES_BATCH_SQL),
    "upsert_sales_columns": (warehouse.upsert_sales_columns, warehouse.UPSERT_SALES_COLUMNS_SQL),
    "upsert_products_all": (warehouse.upsert_products_all, warehouse.UPSERT_PRODUCTS_ALL_SQL),
    "silver_sales_changes": (warehouse.silver_sales_changes, warehouse.SILVER_SALES_CHANGES_SQL),
    "silver_customer_changes": (warehouse.silver_customer_changes, warehouse.SILVER_CUSTOMER_CHANGES_SQL),
    "feed_high_water_marks": (warehouse.feed_high_water_marks, warehouse.FEED_HIGH_WATER_MARKS_SQL),
    "rejected_sales": (warehouse.rejected_sales, warehouse.REJECTED_SALES_SQL),
    "bronze_duplicate_rows": (warehouse.bronze_duplicate_rows, warehouse.BRONZE_DUPLICATE_ROWS_SQL),
    "late_sales_by_delivery": (warehouse.late_sales_by_delivery, warehouse.LATE_SALES_BY_DELIVERY_SQL),
    "bronze_file_counts": (warehouse.bronze_file_counts, warehouse.BRONZE_FILE_COUNTS_SQL),
    "monthly_revenue": (reports.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    "daily_orders": (reports.daily_orders, reports.DAILY_ORDERS_SQL),
    "orders_by_hour": (reports.orders_by_hour, reports.ORDERS_BY_HOUR_SQL),
    "hourly_orders_revenue": (reports.hourly_orders_revenue, reports.HOURLY_ORDERS_REVENUE_SQL),
    "revenue_by_weekday": (reports.revenue_by_weekday, reports.REVENUE_BY_WEEKDAY_SQL),
    "revenue_by_month_of_year": (reports.revenue_by_month_of_year, reports.REVENUE_BY_MONTH_OF_YEAR_SQL),
    "weekday_hour_revenue": (reports.weekday_hour_revenue, reports.WEEKDAY_HOUR_REVENUE_SQL),
    "top_products_by_units": (reports.top_products_by_units, reports.TOP_PRODUCTS_BY_UNITS_SQL),
    "top_products_by_revenue": (reports.top_products_by_revenue, reports.TOP_PRODUCTS_BY_REVENUE_SQL),
    "top_products_by_ticket": (reports.top_products_by_ticket, reports.TOP_PRODUCTS_BY_TICKET_SQL),
    "revenue_by_category": (reports.revenue_by_category, reports.REVENUE_BY_CATEGORY_SQL),
    "price_orders": (reports.price_orders, reports.PRICE_ORDERS_SQL),
    "revenue_by_age_band": (reports.revenue_by_age_band, reports.REVENUE_BY_AGE_BAND_SQL),
    "top_states_by_revenue": (reports.top_states_by_revenue, reports.TOP_STATES_BY_REVENUE_SQL),
    "state_product_revenue": (reports.state_product_revenue, reports.STATE_PRODUCT_REVENUE_SQL),
    "state_category_revenue": (reports.state_category_revenue, reports.STATE_CATEGORY_REVENUE_SQL),
    "customer_retention": (reports.customer_retention, reports.CUSTOMER_RETENTION_SQL),
    "build_dim_customer_history": (warehouse.build_dim_customer_history, warehouse.DIM_CUSTOMER_HISTORY_SQL),
    "top_customers_by_revenue": (reports.top_customers_by_revenue, reports.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "customer_recency": (reports.customer_recency, reports.CUSTOMER_RECENCY_SQL),
    "customer_frequency": (reports.customer_frequency, reports.CUSTOMER_FREQUENCY_SQL),
    "customer_rfm": (reports.customer_rfm, reports.CUSTOMER_RFM_SQL),
    "age_vs_ticket": (reports.age_vs_ticket, reports.AGE_VS_TICKET_SQL),
    "withdraw_sale_delivery": (ingestion.withdraw_sale_delivery, warehouse.WITHDRAW_SALE_DELIVERY_SQL),
    "sale_discounts": (reports.sale_discounts, reports.SALE_DISCOUNTS_SQL),
    "build_fact_sales_by_month": (warehouse.fact_sales_partitioned, warehouse.FACT_SALES_PARTITIONED_SQL),
    "star_sales_view": (reports.star_sales_view, reports.STAR_SALES_VIEW_SQL),
    "orphan_sales": (reports.orphan_sales, reports.ORPHAN_SALES_SQL),
    "amount_box_by_gender": (analysis.amount_box_by_gender, analysis.AMOUNT_BOX_BY_GENDER_SQL),
    "amount_box_by_marital_status": (analysis.amount_box_by_marital_status,
                                     analysis.AMOUNT_BOX_BY_MARITAL_STATUS_SQL),
    "product_revenue_box_by_state": (analysis.product_revenue_box_by_state,
                                     analysis.PRODUCT_REVENUE_BOX_BY_STATE_SQL),
    "box_outliers": (analysis.box_outliers, analysis.BOX_OUTLIERS_SQL),
    "recency_histogram": (analysis.recency_histogram, analysis.RECENCY_HISTOGRAM_SQL),
    "frequency_histogram": (analysis.frequency_histogram, analysis.FREQUENCY_HISTOGRAM_SQL),
    "recency_density": (analysis.recency_density, analysis.RECENCY_DENSITY_SQL),
    "ticket_training_set": (analysis.ticket_training_set, analysis.TICKET_TRAINING_SET_SQL),
    "index_categories": (analysis.index_categories, analysis.INDEX_CATEGORIES_SQL),
    "customer_features": (analysis.customer_features, analysis.CUSTOMER_FEATURES_SQL),
    "customer_feature_vectors": (analysis.customer_feature_vectors, analysis.CUSTOMER_FEATURE_VECTORS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    source = f"{data_root}/{folder}"
    job, sql = CASES[name]
    assert_same(job(spark, source), duck(source).execute(sql).fetchall(), digits=9)


def test_minimum_slice_known_answer(spark, sf01):
    """The monthly revenue of the first month, and the revenues adding up to the fact's total."""
    rows = {r["year_month"]: r["revenue"] for r in reports.monthly_revenue(spark, sf01).collect()}
    total = duck(sf01).execute(
        f"SELECT CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) FROM ({warehouse.FACT_SALES_HISTORY_SQL})"
    ).fetchone()[0]
    assert abs(sum(rows.values()) - total) < 0.01
    assert "2024-01" in rows and rows["2024-01"] > 0

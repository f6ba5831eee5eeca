"""Report jobs over the gold star (full-history fact, customer and product dimensions).

Every job refreshes the warehouse incrementally (no Spark job when bronze is unchanged) and reads the
stored gold tables. ``*_SQL`` constants state the same results in DuckDB SQL over the bronze tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleshouse.jobs import settings
from saleshouse.jobs.warehouse import (DIM_CUSTOMER_SQL, DIM_PRODUCT_SQL, FACT_SALES_HISTORY_SQL,
                                       warehouse)
from saleshouse.plans import reports, star
from saleshouse.sources.feeds import PRODUCTS, SALES, read_bronze


def _fact(spark: SparkSession, source_dir: str, at: str = settings.RUN_AT) -> DataFrame:
    """The full-history fact of the refreshed warehouse (a projection of current silver sales)."""
    return warehouse(spark, source_dir).fact_view(at)


def _customers(spark: SparkSession, source_dir: str, at: str = settings.RUN_AT) -> DataFrame:
    return warehouse(spark, source_dir).dim_customer(at)


def _products(spark: SparkSession, source_dir: str, at: str = settings.RUN_AT) -> DataFrame:
    return warehouse(spark, source_dir).dim_product(at)


# DuckDB building blocks: exact money sums, and the star as CTEs.
_MONEY = "CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE)"
_WITH_FACT = f"WITH fact AS ({FACT_SALES_HISTORY_SQL}) "
_WITH_STAR = (f"WITH fact AS ({FACT_SALES_HISTORY_SQL}), customers AS ({DIM_CUSTOMER_SQL}), "
              f"products AS ({DIM_PRODUCT_SQL}) ")
_FACT_CUSTOMERS = "fact JOIN customers ON fact.customer_id = customers.customer_id"


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_revenue(_fact(spark, source_dir))


MONTHLY_REVENUE_SQL = _WITH_FACT + (
    f"SELECT strftime(sold_at, '%Y-%m') AS year_month, {_MONEY} AS revenue FROM fact GROUP BY 1 ORDER BY 1")


def daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_orders(_fact(spark, source_dir), repeated_ids=False)


DAILY_ORDERS_SQL = _WITH_FACT + (
    "SELECT sale_date, count(DISTINCT order_id) AS orders FROM fact GROUP BY 1 ORDER BY 1")


def orders_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.orders_by_hour(_fact(spark, source_dir))


ORDERS_BY_HOUR_SQL = _WITH_FACT + (
    "SELECT CAST(hour(sold_at) AS INT) AS hour, count(order_id) AS orders FROM fact GROUP BY 1 ORDER BY 1")


def hourly_orders_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hourly_orders_revenue(_fact(spark, source_dir))


HOURLY_ORDERS_REVENUE_SQL = _WITH_FACT + (
    f"SELECT CAST(hour(sold_at) AS INT) AS hour, count(order_id) AS orders, {_MONEY} AS revenue "
    "FROM fact GROUP BY 1 ORDER BY 1")


def revenue_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_weekday(spark, _fact(spark, source_dir))


REVENUE_BY_WEEKDAY_SQL = _WITH_FACT + (
    "SELECT d.position, d.weekday_name, r.revenue FROM (VALUES (1, 'Dom'), (2, 'Seg'), (3, 'Ter'), "
    "(4, 'Qua'), (5, 'Qui'), (6, 'Sex'), (7, 'Sáb')) d(position, weekday_name) LEFT JOIN "
    f"(SELECT CAST(dayofweek(sold_at) + 1 AS INT) AS position, {_MONEY} AS revenue FROM fact "
    "WHERE sold_at IS NOT NULL GROUP BY 1) r ON d.position = r.position ORDER BY d.position")


def revenue_by_month_of_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_month_of_year(spark, _fact(spark, source_dir))


REVENUE_BY_MONTH_OF_YEAR_SQL = _WITH_FACT + (
    "SELECT d.position, d.month_name, r.revenue FROM (VALUES (1, 'Jan'), (2, 'Fev'), (3, 'Mar'), "
    "(4, 'Abr'), (5, 'Mai'), (6, 'Jun'), (7, 'Jul'), (8, 'Ago'), (9, 'Set'), (10, 'Out'), (11, 'Nov'), "
    "(12, 'Dez')) d(position, month_name) LEFT JOIN "
    f"(SELECT CAST(month(sold_at) AS INT) AS position, {_MONEY} AS revenue FROM fact "
    "WHERE sold_at IS NOT NULL GROUP BY 1) r ON d.position = r.position ORDER BY d.position")


def weekday_hour_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_hour_revenue(_fact(spark, source_dir))


WEEKDAY_HOUR_REVENUE_SQL = _WITH_FACT + (
    "SELECT CAST(dayofweek(sold_at) + 1 AS INT) AS position, CAST(hour(sold_at) AS INT) AS hour, "
    f"count(order_id) AS orders, {_MONEY} AS revenue FROM fact WHERE sold_at IS NOT NULL "
    "GROUP BY 1, 2 ORDER BY 1, 2")


def daily_buyers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_buyers_approx(_fact(spark, source_dir))


def top_products_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_units(_fact(spark, source_dir))


TOP_PRODUCTS_BY_UNITS_SQL = _WITH_FACT + (
    "SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM fact GROUP BY 1 "
    "ORDER BY units DESC NULLS LAST, product_id ASC NULLS FIRST LIMIT 10")


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_revenue(_fact(spark, source_dir))


TOP_PRODUCTS_BY_REVENUE_SQL = _WITH_FACT + (
    f"SELECT product_id, {_MONEY} AS revenue FROM fact GROUP BY 1 "
    "ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS FIRST LIMIT 10")


def top_products_by_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_ticket(_fact(spark, source_dir))


TOP_PRODUCTS_BY_TICKET_SQL = _WITH_FACT + (
    f"SELECT product_id, revenue, units, CASE WHEN units = 0 THEN NULL ELSE revenue / units END AS avg_ticket "
    f"FROM (SELECT product_id, {_MONEY} AS revenue, CAST(sum(quantity) AS BIGINT) AS units FROM fact GROUP BY 1) "
    "ORDER BY avg_ticket DESC NULLS LAST, product_id ASC NULLS FIRST LIMIT 10")


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_category(_fact(spark, source_dir), _products(spark, source_dir))


REVENUE_BY_CATEGORY_SQL = _WITH_STAR + (
    f"SELECT category, {_MONEY} AS revenue, CAST(sum(quantity) AS BIGINT) AS units "
    "FROM fact JOIN products ON fact.product_id = products.product_id GROUP BY 1 ORDER BY 1")


def price_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_orders(read_bronze(spark, source_dir, SALES), _products(spark, source_dir))


PRICE_ORDERS_SQL = f"WITH products AS ({DIM_PRODUCT_SQL}) " + (
    "SELECT s.order_id, s.product_id, s.quantity, p.unit_price AS catalogue_price, "
    "round(p.unit_price * s.quantity, 2) AS priced_amount "
    "FROM sale_feed s LEFT JOIN products p ON s.product_id = p.product_id")


def revenue_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_age_band(_fact(spark, source_dir), _customers(spark, source_dir))


REVENUE_BY_AGE_BAND_SQL = _WITH_STAR + (
    "SELECT CASE WHEN age < 20 THEN '<20' WHEN age < 30 THEN '20-29' WHEN age < 40 THEN '30-39' "
    "WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59' ELSE '60+' END AS age_band, "
    f"{_MONEY} AS revenue FROM {_FACT_CUSTOMERS} GROUP BY 1 ORDER BY 1")


def top_states_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_states_by_revenue(_fact(spark, source_dir), _customers(spark, source_dir))


TOP_STATES_BY_REVENUE_SQL = _WITH_STAR + (
    f"SELECT state, {_MONEY} AS revenue FROM {_FACT_CUSTOMERS} GROUP BY 1 "
    "ORDER BY revenue DESC NULLS LAST, state ASC NULLS FIRST LIMIT 10")


def state_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.state_product_revenue(_fact(spark, source_dir), _customers(spark, source_dir))


STATE_PRODUCT_REVENUE_BODY = f"SELECT state, product_id, {_MONEY} AS revenue FROM {_FACT_CUSTOMERS} GROUP BY 1, 2"
STATE_PRODUCT_REVENUE_SQL = _WITH_STAR + STATE_PRODUCT_REVENUE_BODY


def state_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which product categories sell best in which customer states."""
    return reports.state_category_revenue(_fact(spark, source_dir), _customers(spark, source_dir),
                                          _products(spark, source_dir))


STATE_CATEGORY_REVENUE_SQL = _WITH_STAR + (
    f"SELECT c.state, p.category, {_MONEY} AS revenue, CAST(sum(quantity) AS BIGINT) AS units "
    "FROM fact JOIN customers c ON fact.customer_id = c.customer_id "
    "JOIN products p ON fact.product_id = p.product_id GROUP BY 1, 2")


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers_by_revenue(_fact(spark, source_dir), repeated_ids=False)


TOP_CUSTOMERS_BY_REVENUE_SQL = _WITH_FACT + (
    f"SELECT customer_id, {_MONEY} AS revenue, count(DISTINCT order_id) AS orders FROM fact "
    "WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 10")


def customer_recency(spark: SparkSession, source_dir: str, as_of: str = settings.RECENCY_AS_OF) -> DataFrame:
    return reports.customer_recency(_fact(spark, source_dir), as_of)


CUSTOMER_RECENCY_SQL = _WITH_FACT + (
    "SELECT customer_id, max(sold_at) AS last_purchase, "
    f"CAST(date_diff('day', CAST(max(sold_at) AS DATE), DATE '{settings.RECENCY_AS_OF}') AS INT) AS recency_days "
    "FROM fact GROUP BY 1")


def customer_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_frequency(_fact(spark, source_dir), repeated_ids=False)


CUSTOMER_FREQUENCY_SQL = _WITH_FACT + (
    "SELECT customer_id, count(DISTINCT order_id) AS frequency FROM fact GROUP BY 1")


def customer_rfm(spark: SparkSession, source_dir: str, as_of: str = settings.RECENCY_AS_OF) -> DataFrame:
    return reports.customer_rfm(_fact(spark, source_dir), as_of, repeated_ids=False)


CUSTOMER_RFM_SQL = _WITH_FACT + (
    f"SELECT customer_id, CAST(date_diff('day', CAST(max(sold_at) AS DATE), DATE '{settings.RECENCY_AS_OF}') "
    f"AS INT) AS recency_days, count(DISTINCT order_id) AS frequency, {_MONEY} AS monetary "
    "FROM fact WHERE customer_id IS NOT NULL GROUP BY 1")


def age_vs_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.age_vs_ticket(_fact(spark, source_dir), _customers(spark, source_dir))


AGE_VS_TICKET_SQL = _WITH_STAR + (
    "SELECT age, CASE WHEN quantity = 0 THEN NULL ELSE amount / quantity END AS unit_ticket "
    f"FROM {_FACT_CUSTOMERS}")


# -- star views ---------------------------------------------------------------------------------------
def star_sales_view(spark: SparkSession, source_dir: str, at: str = settings.RUN_AT) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return star.star_sales_view(wh.fact_view(at), wh.dim_customer(at), wh.dim_product(at),
                                wh.dim_time())


def sale_discounts(spark: SparkSession, source_dir: str, at: str = settings.RUN_AT) -> DataFrame:
    """Every sale with the catalogue price of its time and the discount given."""
    return reports.sale_discounts(warehouse(spark, source_dir).fact_view(at), read_bronze(spark, source_dir, PRODUCTS))


SALE_DISCOUNTS_SQL = _WITH_FACT + (
    ", versions AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, processed_at ORDER BY product_name DESC "
    "NULLS LAST, category DESC NULLS LAST, unit_price DESC NULLS LAST) AS n FROM product_feed WHERE product_id IS NOT NULL) "
    "WHERE n = 1), priced AS (SELECT f.*, CASE WHEN v.unit_price > 0 THEN v.unit_price END AS list_price FROM fact f "
    "ASOF LEFT JOIN versions v ON f.product_id = v.product_id AND f.sold_at >= v.processed_at) "
    "SELECT order_id, product_id, sold_at, quantity, unit_price, list_price, "
    "round((list_price - unit_price) * quantity, 2) AS discount FROM priced")


def orphan_sales(spark: SparkSession, source_dir: str, at: str = settings.RUN_AT) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return star.orphan_sales(wh.fact_view(at), wh.dim_customer(at), wh.dim_product(at))


ORPHAN_SALES_SQL = _WITH_STAR + (
    "SELECT order_id, customer_id, product_id, missing FROM (SELECT f.order_id, f.customer_id, f.product_id, "
    "CASE WHEN c.customer_id IS NULL AND p.product_id IS NULL THEN 'both' WHEN c.customer_id IS NULL "
    "THEN 'customer' WHEN p.product_id IS NULL THEN 'product' END AS missing FROM fact f "
    "LEFT JOIN (SELECT DISTINCT customer_id FROM customers) c ON f.customer_id = c.customer_id "
    "LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON f.product_id = p.product_id) "
    "WHERE missing IS NOT NULL")

STAR_SALES_VIEW_SQL = _WITH_STAR + (
    "SELECT f.order_id, f.customer_id, f.product_id, f.sold_at, f.quantity, f.amount, c.age, c.gender, "
    "c.marital_status, c.state, p.category, p.unit_price AS catalogue_price, "
    "CAST(year(f.sold_at) AS INT) AS year, CAST(month(f.sold_at) AS INT) AS month, "
    "strftime(f.sold_at, '%a') AS weekday FROM fact f "
    "LEFT JOIN customers c ON f.customer_id = c.customer_id "
    "LEFT JOIN products p ON f.product_id = p.product_id")


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_retention(_fact(spark, source_dir))


CUSTOMER_RETENTION_SQL = _WITH_FACT + (
    ", m AS (SELECT DISTINCT customer_id, year(sold_at) * 12 + month(sold_at) - 1 AS month FROM fact "
    "WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL), "
    "c AS (SELECT month, min(month) OVER (PARTITION BY customer_id) AS first FROM m), "
    "g AS (SELECT first, CAST(month - first AS INT) AS months_since, count(*) AS customers FROM c GROUP BY 1, 2) "
    "SELECT printf('%04d-%02d', first // 12, first % 12 + 1) AS cohort_month, months_since, customers, "
    "customers / max(customers) FILTER (months_since = 0) OVER (PARTITION BY first) AS retention FROM g")

"""Jobs on how customers shop, over the full-history fact. ``*_SQL`` constants state the same results in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleshouse.jobs import settings
from saleshouse.jobs.ingestion import run_folder
from saleshouse.jobs.warehouse import DIM_PRODUCT_SQL, FACT_SALES_HISTORY_SQL, conform_customers, warehouse
from saleshouse.plans import forecast, people, recommend, shopping
from saleshouse.sources.tables import StoredTable

_WITH_FACT = f"WITH fact AS ({FACT_SALES_HISTORY_SQL}) "
_CENTS = "CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE)"


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).fact_view(settings.RUN_AT)


def customer_visits(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Shopping visits, rebuilt from orders of one product each."""
    return shopping.customer_visits(_fact(spark, source_dir), gap_minutes)


CUSTOMER_VISITS_SQL = _WITH_FACT + (
    ", s AS (SELECT *, coalesce(sold_at - lag(sold_at) OVER w >= INTERVAL 30 MINUTE, true) AS begins FROM fact "
    "WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY sold_at)), "
    "v AS (SELECT *, sum(begins::INT) OVER (PARTITION BY customer_id ORDER BY sold_at) AS n FROM s) "
    f"SELECT customer_id, min(sold_at) AS started_at, max(sold_at) AS ended_at, count(*) AS sales, count(DISTINCT product_id) AS products, "
    f"{_CENTS} AS revenue FROM v GROUP BY customer_id, n")


def products_bought_together(spark: SparkSession, source_dir: str, least_customers: int = 3) -> DataFrame:
    """Sets of products that several customers each bought on one day."""
    return shopping.products_bought_together(_fact(spark, source_dir), least_customers)


def customer_lifetime(spark: SparkSession, source_dir: str, as_of: str = settings.RECENCY_AS_OF, idle_days: int = 90) -> DataFrame:
    """How long customers keep buying; those still active count as long as they are known."""
    return shopping.customer_lifetime(_fact(spark, source_dir), as_of, idle_days)


CUSTOMER_LIFETIME_SQL = _WITH_FACT + (
    ", c AS (SELECT max(sale_date) - min(sale_date) AS days, max(sale_date) < DATE '2026-01-01' - 90 AS gone FROM fact "
    "WHERE customer_id IS NOT NULL AND sale_date <= DATE '2026-01-01' GROUP BY customer_id), "
    "t AS (SELECT d.days, (SELECT count(*) FROM c WHERE c.days >= d.days) AS at_risk, d.lost FROM "
    "(SELECT days, count(*) AS lost FROM c WHERE gone GROUP BY days) d) "
    "SELECT CAST(days AS INT) AS days, at_risk, lost, product(1 - lost / at_risk) OVER (ORDER BY days) AS staying FROM t")


def buyers_in_period(spark: SparkSession, source_dir: str, days: int = 28) -> DataFrame:
    """Different buyers of every period of ``days`` days, estimated from one stored summary per day."""
    summaries = StoredTable(spark, run_folder(spark, "daily-buyers"))
    summaries.write(shopping.buyer_sketches(_fact(spark, source_dir)))
    return shopping.buyers_in_period(summaries.read(), days)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by month, state and category with every subtotal."""
    products = warehouse(spark, source_dir).dim_product(settings.RUN_AT)
    return shopping.sales_cube(_fact(spark, source_dir), conform_customers(spark, source_dir), products)


# States as the cube spells them; customers without an id match no sale.
SALES_CUBE_SQL = _WITH_FACT + (
    f", p AS (SELECT product_id, lower(trim(category)) AS category FROM ({DIM_PRODUCT_SQL})), "
    "c AS (SELECT customer_id, upper(trim(state)) AS state FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY processed_at DESC, "
    "name DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST, marital_status DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST) "
    "AS n FROM customer_feed WHERE customer_id IS NOT NULL) WHERE n = 1), "
    "s AS (SELECT strftime(sold_at, '%Y-%m') AS sale_month, state, category, fact.customer_id, quantity, amount FROM fact "
    "LEFT JOIN c ON c.customer_id = fact.customer_id LEFT JOIN p ON p.product_id = fact.product_id) "
    "SELECT sale_month, state, category, grouping(sale_month) = 1 AS all_months, grouping(state) = 1 AS all_states, "
    "grouping(category) = 1 AS all_categories, count(*) AS sales, count(DISTINCT customer_id) AS customers, "
    f"CAST(sum(quantity) AS BIGINT) AS units, {_CENTS} AS revenue FROM s GROUP BY CUBE (sale_month, state, category)")


def link_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which customer ids belong to one person."""
    return people.link_customers(conform_customers(spark, source_dir))


def forecast_demand(spark: SparkSession, source_dir: str, as_of: str = settings.FORECAST_AS_OF) -> DataFrame:
    """Each product's daily units in the coming week."""
    return forecast.forecast_demand(_fact(spark, source_dir), as_of)


def recommend_products(spark: SparkSession, source_dir: str, until: str = settings.RECOMMEND_UNTIL) -> DataFrame:
    """Ten products for every customer that they have not bought before ``until``."""
    return recommend.recommend_products(_fact(spark, source_dir), until)

"""Distribution and model jobs over the gold star.

``*_SQL`` constants give DuckDB SQL for the results SQL can state exactly (box summaries, histograms,
densities, the ticket training set, customer features and the regression's normal equations).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleshouse.jobs import settings
from saleshouse.jobs.reports import STATE_PRODUCT_REVENUE_BODY, _WITH_STAR, _customers, _fact
from saleshouse.jobs.warehouse import FACT_SALES_HISTORY_SQL, warehouse
from saleshouse.plans import analysis, models


# -- box plots ---------------------------------------------------------------------------------------
def amount_box_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.amount_box(_fact(spark, source_dir), _customers(spark, source_dir), "gender")


def amount_box_by_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.amount_box(_fact(spark, source_dir), _customers(spark, source_dir), "marital_status")


def product_revenue_box_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.product_revenue_box_by_state(_fact(spark, source_dir), _customers(spark, source_dir))


def box_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.amount_outliers(_fact(spark, source_dir), _customers(spark, source_dir), "gender")


def amount_quartiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.amount_quartiles_approx(_fact(spark, source_dir), _customers(spark, source_dir), "gender")


def _box_sql(values: str, group: str) -> str:
    """DuckDB box summary of ``values`` (a query with columns g, v)."""
    return (
        f"vals AS ({values}), q AS (SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, "
        "quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY g), "
        "f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q) "
        f"SELECT f.g AS {group}, f.n, f.q1, f.median, f.q3, "
        "least(min(v) FILTER (WHERE v >= lf), f.q1) AS whisker_low, "
        "greatest(max(v) FILTER (WHERE v <= hf), f.q3) AS whisker_high, "
        "count(*) FILTER (WHERE v < lf OR v > hf) AS outliers "
        "FROM f JOIN vals ON f.g = vals.g GROUP BY f.g, f.n, f.q1, f.median, f.q3")


_AMOUNTS = ("SELECT customers.{g} AS g, amount AS v FROM fact JOIN customers "
            "ON fact.customer_id = customers.customer_id WHERE customers.{g} IS NOT NULL AND amount IS NOT NULL")

AMOUNT_BOX_BY_GENDER_SQL = _WITH_STAR.rstrip() + ", " + _box_sql(_AMOUNTS.format(g="gender"), "gender")
AMOUNT_BOX_BY_MARITAL_STATUS_SQL = (_WITH_STAR.rstrip() + ", "
                                    + _box_sql(_AMOUNTS.format(g="marital_status"), "marital_status"))
PRODUCT_REVENUE_BOX_BY_STATE_SQL = (
    _WITH_STAR.rstrip() + f", spr AS ({STATE_PRODUCT_REVENUE_BODY}), " + _box_sql("SELECT state AS g, revenue AS v FROM spr WHERE state IS NOT NULL AND revenue IS NOT NULL",
                      "state"))
BOX_OUTLIERS_SQL = (
    AMOUNT_BOX_BY_GENDER_SQL.split("SELECT f.g AS gender")[0]
    + "SELECT c.gender, fact.order_id, fact.amount FROM fact JOIN customers c ON fact.customer_id = c.customer_id "
    "JOIN f ON f.g = c.gender WHERE fact.amount < f.lf OR fact.amount > f.hf")


# -- histograms and densities ------------------------------------------------------------------------
def recency_histogram(spark: SparkSession, source_dir: str, as_of: str = settings.RECENCY_AS_OF) -> DataFrame:
    return analysis.recency_histogram(spark, _fact(spark, source_dir), as_of)


def recency_density(spark: SparkSession, source_dir: str, as_of: str = settings.RECENCY_AS_OF) -> DataFrame:
    return analysis.recency_density(spark, _fact(spark, source_dir), as_of)


def frequency_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.frequency_histogram(spark, _fact(spark, source_dir))


def _histogram_sql(values: str) -> str:
    return (
        f"WITH fact AS ({FACT_SALES_HISTORY_SQL}), vals AS ({values}), "
        "st AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo, "
        "CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals), "
        "w AS (SELECT lo, hi, (hi - lo) / 20 AS w FROM st), "
        "b AS (SELECT CAST(least(floor((v - lo) / w) + 1, 20) AS INT) AS bin, count(*) AS n "
        "FROM vals, w GROUP BY 1) "
        "SELECT CAST(i AS INT) AS bin, lo + (i - 1) * w AS lower, lo + i * w AS upper, coalesce(n, 0) AS n "
        "FROM range(1, 21) r(i) CROSS JOIN w LEFT JOIN b ON b.bin = r.i ORDER BY 1")


_RECENCY = (f"SELECT CAST(date_diff('day', CAST(max(sold_at) AS DATE), DATE '{settings.RECENCY_AS_OF}') "
            "AS DOUBLE) AS v FROM fact GROUP BY customer_id HAVING max(sold_at) IS NOT NULL")
RECENCY_HISTOGRAM_SQL = _histogram_sql(_RECENCY)
FREQUENCY_HISTOGRAM_SQL = _histogram_sql(
    "SELECT CAST(count(DISTINCT order_id) AS DOUBLE) AS v FROM fact GROUP BY customer_id")
RECENCY_DENSITY_SQL = (
    f"WITH fact AS ({FACT_SALES_HISTORY_SQL}), vals AS ({_RECENCY}), "
    "st AS (SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM vals), "
    "p AS (SELECT n, s * pow(n, -0.2) AS h, lo, hi, lo + i * (hi - lo) / 199 AS x FROM st, range(0, 200) r(i) "
    "WHERE n >= 2 AND s > 0) "
    "SELECT x, sum(exp(-0.5 * pow((x - v) / h, 2))) / (n * h * sqrt(2 * pi())) AS density, "
    "sum(exp(-0.5 * pow((x - v) / h, 2))) / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 20 AS scaled "
    "FROM p, vals GROUP BY x, n, h, lo, hi ORDER BY x")


# -- ticket regression -------------------------------------------------------------------------------
def ticket_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.ticket_training_set(_fact(spark, source_dir), _customers(spark, source_dir))


TICKET_TRAINING_SET_SQL = _WITH_STAR + (
    "SELECT * FROM (SELECT age, gender, marital_status, amount, quantity, "
    "CASE WHEN quantity = 0 THEN NULL ELSE amount / quantity END AS unit_ticket "
    "FROM fact JOIN customers ON fact.customer_id = customers.customer_id) "
    "WHERE age IS NOT NULL AND gender IS NOT NULL AND marital_status IS NOT NULL AND amount IS NOT NULL "
    "AND NOT isnan(amount) AND quantity IS NOT NULL AND unit_ticket IS NOT NULL AND NOT isnan(unit_ticket)")

INDEX_CATEGORIES_SQL = (
    f"WITH t AS ({TICKET_TRAINING_SET_SQL}), c AS ("
    "SELECT 'gender' AS column_name, gender AS label, count(*) AS frequency FROM t GROUP BY 2 UNION ALL "
    "SELECT 'marital_status', marital_status, count(*) FROM t GROUP BY 2) "
    "SELECT column_name, label, frequency, CAST(row_number() OVER (PARTITION BY column_name "
    "ORDER BY frequency DESC, label) - 1 AS INT) AS index FROM c")


# Fitted ticket models, by Spark application and the silver loads of sales and customers they were fitted on.
_TICKET_MODELS: dict[tuple[str, ...], models.TicketModel] = {}


def _ticket_model(spark: SparkSession, source_dir: str, at: str = settings.RUN_AT) -> models.TicketModel:
    """The ticket model of the current star; fitted once per silver load of sales and customers."""
    wh = warehouse(spark, source_dir)
    fact, customers = wh.fact_view(at), wh.dim_customer(at)
    key = (spark.sparkContext.applicationId, *wh.star_version())
    if key not in _TICKET_MODELS:
        _TICKET_MODELS[key] = models.TicketModel.fit(models.ticket_training_set(fact, customers))
    return _TICKET_MODELS[key]


def index_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ticket_model(spark, source_dir).categories()


def ticket_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ticket_model(spark, source_dir).coefficients(spark)


def ticket_regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ticket_model(spark, source_dir).metrics()


def ticket_prediction_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.ticket_prediction_curve(spark, _ticket_model(spark, source_dir))


def score_ticket_per_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.score_ticket_per_sale(_ticket_model(spark, source_dir))


# -- customer segmentation ---------------------------------------------------------------------------
def customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.customer_features(_fact(spark, source_dir), _customers(spark, source_dir), repeated_ids=False)


CUSTOMER_FEATURES_SQL = _WITH_STAR + (
    "SELECT * FROM (SELECT f.customer_id, c.age, f.frequency, "
    "CASE WHEN f.units = 0 THEN NULL ELSE f.revenue / f.units END AS avg_ticket FROM "
    "(SELECT customer_id, count(DISTINCT order_id) AS frequency, "
    "CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue, sum(quantity) AS units FROM fact "
    "WHERE customer_id IS NOT NULL GROUP BY 1) f JOIN customers c ON f.customer_id = c.customer_id) "
    "WHERE age IS NOT NULL AND avg_ticket IS NOT NULL")


def customer_feature_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.feature_vectors(customer_features(spark, source_dir)).drop("vector")


CUSTOMER_FEATURE_VECTORS_SQL = (
    f"SELECT customer_id, [CAST(age AS DOUBLE), CAST(frequency AS DOUBLE), avg_ticket] AS features "
    f"FROM ({CUSTOMER_FEATURES_SQL})")


def customer_segments(spark: SparkSession, source_dir: str, at: str = settings.RUN_AT) -> DataFrame:
    """Four k-means customer segments, stored in the warehouse and reused until the star changes."""
    return warehouse(spark, source_dir).customer_segments(
        at, lambda fact, customers: models.segment_customers(models.customer_features(fact, customers, repeated_ids=False)))


def segment_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.segment_profiles(customer_segments(spark, source_dir), customer_features(spark, source_dir))

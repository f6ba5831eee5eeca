"""Distribution reports: box-plot summaries, outliers, quantiles, histograms and densities.

They return the statistics a chart would draw, computed on the executors (see
:mod:`saleshouse.operators.distributions`), instead of collecting sales to one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from saleshouse.operators import distributions as dist
from saleshouse.operators.joins import join_dimension
from saleshouse.plans.reports import customer_frequency, customer_recency, state_product_revenue


def _amounts_by(fact: DataFrame, customers: DataFrame, attribute: str) -> DataFrame:
    """(attribute, amount) of every sale of a known customer."""
    return join_dimension(fact.select("customer_id", "amount"), customers.select("customer_id", attribute),
                          "customer_id").select(attribute, "amount")


def amount_box(fact: DataFrame, customers: DataFrame, attribute: str) -> DataFrame:
    """Box-plot summary of sale amount per value of a customer attribute, exactly as stored."""
    return dist.box_summary(_amounts_by(fact, customers, attribute), attribute, "amount")


def product_revenue_box_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Box-plot summary, per state, of the revenue of each product sold there."""
    return dist.box_summary(state_product_revenue(fact, customers), "state", "revenue")


def amount_outliers(fact: DataFrame, customers: DataFrame, attribute: str = "gender") -> DataFrame:
    """The sales whose amount lies outside the box-plot fences of their customer's group."""
    rows = join_dimension(fact.select("order_id", "customer_id", "amount"),
                          customers.select("customer_id", attribute), "customer_id")
    return dist.box_outliers(rows, attribute, "amount", keep=["order_id"])


def amount_quartiles_approx(fact: DataFrame, customers: DataFrame, attribute: str = "gender",
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of sale amount per customer attribute, with bounded memory per group."""
    return dist.approx_quantiles(_amounts_by(fact, customers, attribute), attribute, "amount", (0.25, 0.5, 0.75), ("q1", "median", "q3"),
                                 accuracy)


def recency_histogram(spark: SparkSession, fact: DataFrame, as_of, bins: int = 20) -> DataFrame:
    return dist.histogram(spark, customer_recency(fact, as_of), "recency_days", bins)


def recency_density(spark: SparkSession, fact: DataFrame, as_of, points: int = 200) -> DataFrame:
    return dist.density(spark, customer_recency(fact, as_of), "recency_days", points)


def frequency_histogram(spark: SparkSession, fact: DataFrame, bins: int = 20) -> DataFrame:
    return dist.histogram(spark, customer_frequency(fact, repeated_ids=False), "frequency", bins)

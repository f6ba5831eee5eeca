"""Sales, product, customer and calendar reports over the gold star.

``fact`` is the sales fact (full history for reports), ``customers`` the customer dimension and
``products`` the product dimension. Money is summed exactly in cents and returned as double.

Reports that need customer attributes aggregate the fact by customer first and join the much smaller
per-customer result to the dimension: a customer who owns a large share of the sales becomes one row
before any shuffle on the customer key. Reports that need one row per sale use the skew-safe
:func:`~saleshouse.operators.joins.join_dimension`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from saleshouse.functions.columns import (MONTH_LABELS, WEEKDAY_LABELS, age_band, cents, date_literal,
                                          money_sum, ratio, weekday_position, year_month)
from saleshouse.operators.joins import join_dimension
from saleshouse.operators.ranking import complete_domain, top_k


def _revenue_per(fact: DataFrame, *keys: str) -> DataFrame:
    """Exact revenue (decimal) and units per key combination; nulls form groups."""
    return fact.groupBy(*keys).agg(F.sum(cents("amount")).alias("_revenue"),
                                   F.sum("quantity").alias("_units"))


# -- calendar ---------------------------------------------------------------------------------------
def order_count(repeated_ids: bool) -> Column:
    """Distinct orders. The warehouse's fact has each order id once, so counting them needs no shuffle of sales."""
    return F.count_distinct("order_id") if repeated_ids else F.count("order_id")


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per yyyy-MM of the sale time, oldest first; a null sale time forms a null month."""
    return (fact.groupBy(year_month("sold_at").alias("year_month"))
            .agg(money_sum("amount").alias("revenue")).orderBy("year_month"))


def daily_orders(fact: DataFrame, repeated_ids: bool = True) -> DataFrame:
    """Distinct non-null order ids per sale date, oldest first."""
    return (fact.groupBy("sale_date").agg(order_count(repeated_ids).alias("orders"))
            .orderBy("sale_date"))


def orders_by_hour(fact: DataFrame) -> DataFrame:
    """Rows with a non-null order id per hour of the sale time (not distinct ids), by hour."""
    return (fact.groupBy(F.hour("sold_at").alias("hour")).agg(F.count("order_id").alias("orders"))
            .orderBy("hour"))


def hourly_orders_revenue(fact: DataFrame) -> DataFrame:
    """Rows with a non-null order id and revenue per hour of the sale time."""
    return (fact.groupBy(F.hour("sold_at").alias("hour"))
            .agg(F.count("order_id").alias("orders"), money_sum("amount").alias("revenue"))
            .orderBy("hour"))


def revenue_by_weekday(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """Always seven rows, Sunday first; a weekday without sales has a null revenue."""
    per_day = (fact.where(F.col("sold_at").isNotNull())
               .groupBy(weekday_position("sold_at").alias("position"))
               .agg(money_sum("amount").alias("revenue")))
    return complete_domain(spark, per_day, "position", WEEKDAY_LABELS, "weekday_name")


def revenue_by_month_of_year(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """Always twelve rows, January first, all years pooled; a month without sales has a null revenue."""
    per_month = (fact.where(F.col("sold_at").isNotNull())
                 .groupBy(F.month("sold_at").alias("position"))
                 .agg(money_sum("amount").alias("revenue")))
    return complete_domain(spark, per_month, "position", MONTH_LABELS, "month_name")


def weekday_hour_revenue(fact: DataFrame) -> DataFrame:
    """Rows and revenue per (weekday position, hour) that has sales; null sale times are left out."""
    return (fact.where(F.col("sold_at").isNotNull())
            .groupBy(weekday_position("sold_at").alias("position"), F.hour("sold_at").alias("hour"))
            .agg(F.count("order_id").alias("orders"), money_sum("amount").alias("revenue"))
            .orderBy("position", "hour"))


def daily_buyers_approx(fact: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Estimated distinct buying customers per sale date (HyperLogLog++, mergeable partial sketches).

    A relative standard error of 2 % gives Spark's sketch 4,096 registers (1.7 % in fact).
    """
    return (fact.groupBy("sale_date")
            .agg(F.approx_count_distinct("customer_id", rsd=relative_error).alias("buyers"))
            .orderBy("sale_date"))


# -- products ---------------------------------------------------------------------------------------
def top_products_by_units(fact: DataFrame, k: int = 10) -> DataFrame:
    units = fact.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    return top_k(units, "units", ["product_id"], k)


def top_products_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    revenue = fact.groupBy("product_id").agg(money_sum("amount").alias("revenue"))
    return top_k(revenue, "revenue", ["product_id"], k)


def top_products_by_ticket(fact: DataFrame, k: int = 10) -> DataFrame:
    """Revenue per unit sold, a ratio of sums (not a mean of per-sale ratios)."""
    per_product = (_revenue_per(fact, "product_id")
                   .select("product_id", F.col("_revenue").cast("double").alias("revenue"),
                           F.col("_units").cast("bigint").alias("units")))
    ticket = per_product.withColumn("avg_ticket", ratio("revenue", "units"))
    return top_k(ticket, "avg_ticket", ["product_id"], k)


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per product category; sales of unknown products drop out."""
    per_product = _revenue_per(fact.where(F.col("product_id").isNotNull()), "product_id")
    joined = per_product.join(products.select("product_id", "category"), "product_id")
    return (joined.groupBy("category")
            .agg(F.sum("_revenue").cast("double").alias("revenue"),
                 F.sum("_units").cast("bigint").alias("units"))
            .orderBy("category"))


def sale_discounts(fact: DataFrame, bronze_products: DataFrame) -> DataFrame:
    """Every sale beside the catalogue price in force when it was made, and what the difference cost.

    A product becomes one row that lists its prices by the time they came into force, so the join keeps one row per
    sale and a popular product is spread like any hot key. Of catalogue rows with the same ingestion time, the one
    that silver would take counts. A price that is missing or not above 0 gives none.
    """
    version = F.max(F.struct("product_name", "category", "unit_price"))
    prices = (bronze_products.where(F.col("product_id").isNotNull()).groupBy("product_id", "processed_at").agg(version.alias("v"))
              .groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("processed_at", "v.unit_price"))).alias("prices")))
    joined = join_dimension(fact.select("order_id", "product_id", "sold_at", "quantity", "unit_price"), prices, "product_id", "left")
    in_force = F.get(F.reverse(F.filter("prices", lambda p: p["processed_at"] <= F.col("sold_at"))), F.lit(0))["unit_price"]
    priced = joined.withColumn("list_price", F.when(in_force > 0, in_force))
    return priced.select("order_id", "product_id", "sold_at", "quantity", "unit_price", "list_price",
                         F.round((F.col("list_price") - F.col("unit_price")) * F.col("quantity"), 2).alias("discount"))


def price_orders(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every sale priced at the current catalogue price: amount it should have, rounded half up."""
    catalogue = products.select("product_id", F.col("unit_price").alias("catalogue_price"))
    joined = join_dimension(sales.select("order_id", "product_id", "quantity"), catalogue, "product_id",
                            "left")
    return joined.select("order_id", "product_id", "quantity", "catalogue_price",
                         F.round(F.col("catalogue_price") * F.col("quantity"), 2).alias("priced_amount"))


# -- customers --------------------------------------------------------------------------------------
def _per_customer_revenue(fact: DataFrame, customers: DataFrame, *attributes: str) -> DataFrame:
    """Per-customer exact revenue joined to customer attributes (matched, non-null keys only)."""
    per_customer = _revenue_per(fact.where(F.col("customer_id").isNotNull()), "customer_id")
    return per_customer.join(customers.select("customer_id", *attributes), "customer_id")


def revenue_by_age_band(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer age band, ordered by band label as text (so '<20' comes last)."""
    joined = _per_customer_revenue(fact, customers, "age")
    return (joined.groupBy(age_band("age").alias("age_band"))
            .agg(F.sum("_revenue").cast("double").alias("revenue")).orderBy("age_band"))


def top_states_by_revenue(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    joined = _per_customer_revenue(fact, customers, "state")
    per_state = joined.groupBy("state").agg(F.sum("_revenue").cast("double").alias("revenue"))
    return top_k(per_state, "revenue", ["state"], k)


def state_product_revenue(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer state and product."""
    joined = join_dimension(fact.select("customer_id", "product_id", "amount"), customers.select("customer_id", "state"),
                            "customer_id")
    return joined.groupBy("state", "product_id").agg(money_sum("amount").alias("revenue"))


def state_category_revenue(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per customer state and product category, for sales of known customers and
    products."""
    per_product = _revenue_per(
        join_dimension(fact.select("customer_id", "product_id", "amount", "quantity"), customers.select("customer_id", "state"),
                       "customer_id"), "state", "product_id")
    joined = join_dimension(per_product, products.select("product_id", "category"), "product_id")
    return (joined.groupBy("state", "category")
            .agg(F.sum("_revenue").cast("double").alias("revenue"), F.sum("_units").cast("bigint").alias("units")))


def top_customers_by_revenue(fact: DataFrame, k: int = 10, repeated_ids: bool = True) -> DataFrame:
    per_customer = (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(money_sum("amount").alias("revenue"),
                         order_count(repeated_ids).alias("orders")))
    return top_k(per_customer, "revenue", ["customer_id"], k)


def customer_recency(fact: DataFrame, as_of) -> DataFrame:
    """Last purchase per customer id (null is a group) and calendar days from it to ``as_of``."""
    last = fact.groupBy("customer_id").agg(F.max("sold_at").alias("last_purchase"))
    days = F.datediff(date_literal(as_of), F.to_date("last_purchase"))
    return last.withColumn("recency_days", days.cast("int"))


def customer_frequency(fact: DataFrame, repeated_ids: bool = True) -> DataFrame:
    """Distinct non-null order ids per customer id (null is a group)."""
    return fact.groupBy("customer_id").agg(order_count(repeated_ids).alias("frequency"))


def customer_rfm(fact: DataFrame, as_of, repeated_ids: bool = True) -> DataFrame:
    """Recency, frequency and monetary value per non-null customer id, in one aggregation."""
    per_customer = (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.max("sold_at").alias("_last"),
                         order_count(repeated_ids).alias("frequency"),
                         money_sum("amount").alias("monetary")))
    days = F.datediff(date_literal(as_of), F.to_date("_last")).cast("int")
    return per_customer.select("customer_id", days.alias("recency_days"), "frequency", "monetary")


def age_vs_ticket(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyer age beside amount per unit, one row per sale of a known customer."""
    joined = join_dimension(fact.select("customer_id", "amount", "quantity"),
                            customers.select("customer_id", "age"), "customer_id", "inner")
    return joined.select("age", ratio("amount", "quantity").alias("unit_ticket"))


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10])


def customer_retention(fact: DataFrame) -> DataFrame:
    """For each month of first purchases, how many of its customers buy again so many months later.

    A customer becomes one row with the set of months they bought in, which has one entry a month at most, so
    one shuffle of partly reduced rows gives both the first month and the later ones.
    """
    month = F.year("sold_at") * 12 + F.month("sold_at") - 1
    bought = (fact.where(F.col("customer_id").isNotNull() & F.col("sold_at").isNotNull())
              .groupBy("customer_id").agg(F.collect_set(month).alias("months")))
    later = bought.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = later.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count("*").alias("customers"))
    whole = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return counts.select(F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort_month"),
                         "months_since", "customers", (F.col("customers") / whole).alias("retention"))

"""Views over the star: every sale with its dimension attributes, and sales missing a dimension row."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from saleshouse.operators.joins import join_dimension


def star_sales_view(fact: DataFrame, customers: DataFrame, products: DataFrame,
                    calendar: DataFrame) -> DataFrame:
    """One row per fact row: customer, product and calendar attributes, null where no row matches.

    The time dimension has one row per sale timestamp; it is reduced to one row per date before the
    join, so a date with many sale times does not multiply the sales of that date.
    """
    cust = customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "age", "gender", "marital_status", "state")
    prod = products.where(F.col("product_id").isNotNull()).select(
        "product_id", "category", F.col("unit_price").alias("catalogue_price"))
    days = (calendar.where(F.col("date").isNotNull())
            .select(F.col("date").alias("sale_day"), "year", "month", "weekday").distinct())
    rows = fact.select("order_id", "customer_id", "product_id", "sold_at", "quantity", "amount",
                       F.to_date("sold_at").alias("sale_day"))
    rows = join_dimension(rows, cust, "customer_id", "left")
    rows = join_dimension(rows, prod, "product_id", "left", counted=fact)
    rows = join_dimension(rows, days, "sale_day", "left", counted=fact.select(F.to_date("sold_at").alias("sale_day")))
    return rows.select("order_id", "customer_id", "product_id", "sold_at", "quantity", "amount", "age",
                       "gender", "marital_status", "state", "category", "catalogue_price", "year",
                       "month", "weekday")


def orphan_sales(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows whose customer or product has no dimension row; a null id never matches."""
    known_customers = (customers.where(F.col("customer_id").isNotNull()).select("customer_id")
                       .distinct().withColumn("_has_customer", F.lit(True)))
    known_products = (products.where(F.col("product_id").isNotNull()).select("product_id")
                      .distinct().withColumn("_has_product", F.lit(True)))
    rows = fact.select("order_id", "customer_id", "product_id")
    rows = join_dimension(rows, known_customers, "customer_id", "left")
    rows = join_dimension(rows, known_products, "product_id", "left", counted=fact)
    no_customer = F.col("_has_customer").isNull()
    no_product = F.col("_has_product").isNull()
    missing = (F.when(no_customer & no_product, F.lit("both")).when(no_customer, F.lit("customer"))
               .when(no_product, F.lit("product")))
    return rows.where(no_customer | no_product).select("order_id", "customer_id", "product_id",
                                                       missing.alias("missing"))

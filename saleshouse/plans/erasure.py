"""Erasing people's identifying data from the customer tables of a warehouse.

The library removes no files of earlier runs. So erased tables are written to a new place, and whoever runs the warehouse
then deletes the old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from saleshouse.operators.joins import join_dimension
from saleshouse.plans.warehouse import Warehouse
from saleshouse.sources.feeds import CUSTOMERS, bronze_path
from saleshouse.sources.tables import staging_folder
from saleshouse.streaming.ingest import BATCH

#: What identifies a person.
PERSONAL = ("name", "birth_date", "tax_id", "email")


def tax_number(tax_id: Column) -> Column:
    """The eleven digits of a tax id without punctuation; null if there are not eleven, or all are the same."""
    digits = F.regexp_replace(tax_id, r"(?U)[.\-\s\p{Z}]", "")
    return F.when(digits.rlike("^[0-9]{11}$") & ~digits.rlike(r"^(.)\1*$"), digits)


def without_people(rows: DataFrame, ids: DataFrame, numbers: DataFrame) -> DataFrame:
    """Customer rows, with the identifying columns null in those that have one of the ``ids`` or tax ``numbers``."""
    by_id = join_dimension(rows, ids.withColumn("_id", F.lit(True)), "customer_id", "left")
    both = join_dimension(by_id.withColumn("_number", tax_number(F.col("tax_id"))), numbers.withColumn("_tax", F.lit(True)), "_number", "left")
    stays = F.col("_id").isNull() & F.col("_tax").isNull()
    return both.select(*[F.when(stays, F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in rows.columns])


def erase_customers(wh: Warehouse, requests: DataFrame, target: Warehouse, at) -> DataFrame:
    """Write the customer tables of ``wh`` to the new warehouse ``target`` without the people in ``requests``; returns its silver customers.

    Bronze and silver keep all rows, and the dimensions are built from them. A row is a requested person's if it has one of the
    ``customer_id`` values in ``requests``, or the tax number of any row that has one. So their other ids and rows that lost
    their id are found too, but nobody further on. Null ids ask for nobody.
    """
    spark, bronze = wh.spark, wh.bronze(CUSTOMERS)
    with staging_folder(spark) as work:
        (requests.where("customer_id IS NOT NULL").select(F.col("customer_id").cast("long").alias("customer_id")).distinct()
         .write.parquet(f"{work}/ids"))
        ids = spark.read.parquet(f"{work}/ids")
        (join_dimension(bronze, ids, "customer_id").select(tax_number(F.col("tax_id")).alias("_number"))
         .where("_number IS NOT NULL").distinct().write.parquet(f"{work}/numbers"))
        numbers = spark.read.parquet(f"{work}/numbers")
        writer = without_people(bronze, ids, numbers).write
        # Folders of micro-batches stay apart, so that the stream of deliveries can go on in the new table.
        (writer.partitionBy(BATCH) if BATCH in bronze.columns else writer).parquet(bronze_path(target.bronze_dir, CUSTOMERS))
        target.start_silver(CUSTOMERS, without_people(wh.load_silver(CUSTOMERS), ids, numbers))
    target.dim_customer(at)
    target.dim_customer_history()
    return target.load_silver(CUSTOMERS)

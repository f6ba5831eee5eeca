"""Ingestion jobs: landed deliveries → bronze, delivery exports, and checks on landed lines.

Streaming jobs take ``landing``, a folder with one sub-folder per feed (``customers``, ``products``,
``sales``) where deliveries land. Every run writes its tables and checkpoints to a new folder in the
session's shared folder, so runs never interfere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from saleshouse.jobs import settings
from saleshouse.operators.joins import join_dimension
from saleshouse.plans import audits, erasure, star
from saleshouse.sources import delivery_files
from saleshouse.sources.feeds import CUSTOMERS, FEEDS, PRODUCTS, SALE_FILE_SCHEMA, SALES, bronze_path, read_bronze
from saleshouse.plans.warehouse import SILVER_KEY_RANGE, Warehouse
from saleshouse.sources.tables import KeyRangeTable, shared_folder
from saleshouse.streaming import ingest, totals


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder for one run of a job, in the session's shared folder."""
    return f"{shared_folder(spark)}/saleshouse/runs/{label}-{uuid.uuid4().hex[:12]}"


def feed_landing(landing: str, feed_name: str) -> str:
    return f"{landing.rstrip('/')}/{feed_name}"


# -- streaming into bronze ---------------------------------------------------------------------------
def drain_into_bronze(spark: SparkSession, landing: str, feed_name: str, table_path: str,
                      checkpoint: str, one_stamp: bool = True) -> None:
    """Take every delivery landed so far (and not taken before) into the bronze table, then stop."""
    feed = FEEDS[feed_name]
    _drained(ingest.append_deliveries(ingest.stream_feed(spark, feed, feed_landing(landing, feed_name)), feed,
                                      table_path, checkpoint, one_stamp=one_stamp))


def bronze_rows(spark: SparkSession, table_path: str, feed_name: str) -> DataFrame:
    """The rows of a bronze table filled by :func:`drain_into_bronze`."""
    schema = FEEDS[feed_name].bronze_schema()
    return spark.read.schema(schema).parquet(table_path).select(*schema.names)


def stream_bronze(spark: SparkSession, landing: str, feed_name: str) -> DataFrame:
    """Ingest a feed's landed deliveries as a stream into a new bronze table and return its rows."""
    run = run_folder(spark, f"bronze-{feed_name}")
    drain_into_bronze(spark, landing, feed_name, f"{run}/table", f"{run}/checkpoint")
    return bronze_rows(spark, f"{run}/table", feed_name)


def landing_to_gold(spark: SparkSession, landing: str, bronze_dir: str, checkpoints: str,
                    at: str = settings.RUN_AT) -> DataFrame:
    """Carry newly landed deliveries through the whole warehouse; returns every sale with its attributes.

    The deliveries of each feed are appended to its bronze table in ``bronze_dir``, silver takes the new rows, and
    the dimensions and the full-history fact are built from silver. Run it again whenever more deliveries have
    landed: only those are read. ``checkpoints`` holds one checkpoint per feed.
    """
    for feed in FEEDS.values():
        drain_into_bronze(spark, landing, feed.name, bronze_path(bronze_dir, feed), f"{checkpoints}/{feed.name}",
                          one_stamp=False)
    wh = Warehouse.for_source(spark, bronze_dir)
    return star.star_sales_view(wh.fact_sales_history(at), wh.dim_customer(at), wh.dim_product(at), wh.dim_time())


def withdraw_delivery(spark: SparkSession, bronze_dir: str, delivery: str, at: str = settings.RUN_AT) -> DataFrame:
    """Take a wrongly delivered sales file back out of the warehouse fed from ``bronze_dir``.

    Its rows leave bronze; silver sales, the time dimension and the history fact are built again from what remains.
    Returns the orders whose silver row changed: 'restored' with their newest remaining version, or 'removed'.
    """
    wh = Warehouse.for_source(spark, bronze_dir)
    orders = wh.bronze(SALES).where(F.col("source_file") == delivery).select(SALES.key).distinct()
    # A delivery is small beside all sales, so these are not shuffled to find its orders.
    before = join_dimension(wh.load_silver(SALES), orders, SALES.key).checkpoint()
    ingest.remove_delivery(spark, SALES, bronze_path(bronze_dir, SALES), delivery, run_folder(spark, "withdrawn"))
    after = wh.load_silver(SALES)
    wh.dim_time()
    wh.fact_sales_history(at)
    others = [c for c in SALES.silver_columns if c != SALES.key]
    was = before.select(SALES.key, F.struct(*others).alias("was"))
    now = join_dimension(after, before.select(SALES.key), SALES.key).select(SALES.key, F.struct(*others).alias("now"))
    return (was.join(now, SALES.key, "left").where(~F.col("was").eqNullSafe(F.col("now")))
            .select(SALES.key, F.when(F.col("now").isNull(), "removed").otherwise("restored").alias("action"), "now.*"))


def erase_customers(spark: SparkSession, bronze_dir: str, requests: DataFrame, target: str | None = None,
                    at: str = settings.RUN_AT) -> DataFrame:
    """Erase what identifies the people with the ``customer_id`` values in ``requests``; returns silver customers without it.

    Name, birth date, tax id and e-mail become null in all their rows; their sales and other attributes stay, so no report changes.
    The erased bronze table is written to the folder ``target``, and silver and the customer dimensions to the warehouse fed from
    there. To finish, put that bronze table in the place of the old one and delete the old tables.
    """
    target = target or run_folder(spark, "erased")
    return erasure.erase_customers(Warehouse.for_source(spark, bronze_dir), requests, Warehouse.for_source(spark, target), at)


def withdraw_sale_delivery(spark: SparkSession, source_dir: str, delivery: str | None = None) -> DataFrame:
    """Copy bronze sales to a warehouse of its own and withdraw ``delivery`` from it (by default the last by name)."""
    run = run_folder(spark, "withdraw")
    bronze = read_bronze(spark, source_dir, SALES)
    delivery = delivery or bronze.agg(F.max("source_file")).first()[0]
    ingest.start_bronze(bronze, SALES, bronze_path(f"{run}/bronze", SALES), f"{run}/checkpoint")
    return withdraw_delivery(spark, f"{run}/bronze", delivery or "")


def ingest_named_bronze_tables(spark: SparkSession, landing: str, database: str | None = None) -> DataFrame:
    """Stream the three feeds into named, commented bronze tables without stamps; count their rows."""
    run = run_folder(spark, "named-bronze")
    database = database or "saleshouse_bronze_" + run.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    counts = []
    for feed in (CUSTOMERS, PRODUCTS, SALES):
        name = f"`{database}`.`bronze_{feed.name}`"
        query = ingest.ingest_to_table(spark, feed, feed_landing(landing, feed.name), name,
                                       f"{run}/{feed.name}/table", f"{run}/{feed.name}/checkpoint")
        query.awaitTermination()
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("data_rows"))
                      .select(F.lit(feed.name).alias("feed"), "data_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def bronze_sales_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The bronze sales table at ``path`` as a stream, its files in the order they were written."""
    reader = spark.readStream.schema(SALES.bronze_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _drained(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_daily_sales(spark: SparkSession, bronze_path: str, target: str | None = None, max_files_per_trigger: int = 1) -> DataFrame:
    """Keep sales, units and revenue per day current from a stream of bronze sales; returns the totals.

    ``target`` holds the orders, the totals and the checkpoint. Run it again with the same one to take in what has come
    since.
    """
    target = target or run_folder(spark, "daily-sales")
    state = totals.BatchState(spark, f"{target}/totals", totals.DAY_SCHEMA)
    _drained(totals.daily_sales_stream(bronze_sales_stream(spark, bronze_path, max_files_per_trigger), f"{target}/orders", state, f"{target}/checkpoint"))
    return state.after(state.last_batch()).withColumn("revenue", F.col("revenue").cast("double"))


def stream_hourly_revenue(spark: SparkSession, bronze_path: str, target: str | None = None, lateness_hours: int = 48,
                          max_files_per_trigger: int = 1, ended: bool = True) -> DataFrame:
    """Publish each hour's final sales, units and revenue from a stream of bronze sales; returns the published hours.

    Sales that came too late are in ``target``/late. With ``ended`` no more sales will come, and open hours are
    published too.
    """
    target = target or run_folder(spark, "hourly-revenue")
    _drained(totals.hourly_revenue_stream(bronze_sales_stream(spark, bronze_path, max_files_per_trigger), target, f"{target}/checkpoint",
                                          lateness_hours))
    if ended:
        totals.close_hours(spark, target)
    return spark.read.schema("hour timestamp_ntz, sales long, units long, revenue double").parquet(f"{target}/hours").drop(ingest.BATCH)


def stream_silver_sales_upsert(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                               bronze_path: str | None = None, key_range_width: int | None = SILVER_KEY_RANGE) -> DataFrame:
    """Keep a silver sales table current from a stream of the bronze sales table; return the table."""
    run = run_folder(spark, "silver-stream")
    table = KeyRangeTable(spark, f"{run}/silver_sales", None, SALES.key, key_range_width, SALES.silver_schema())
    # A file stream watches a folder or a glob; "{name}" is a glob that matches the one bronze file.
    path = bronze_path or f"{source_dir.rstrip('/')}/{{{SALES.bronze_table}.parquet}}"
    _drained(ingest.silver_sales_stream(spark, bronze_sales_stream(spark, path, max_files_per_trigger), table, f"{run}/checkpoint"))
    return table.read(SALES.silver_columns)


# -- batch reads of landed files ---------------------------------------------------------------------
def read_feed_typed(spark: SparkSession, landing: str) -> DataFrame:
    """Every landed sales delivery read in batch with the declared sales schema."""
    return delivery_files.read_feed(spark, feed_landing(landing, SALES.name), SALE_FILE_SCHEMA)


def read_feed_inferred(spark: SparkSession, landing: str) -> DataFrame:
    """The landed catalogue read with types inferred from the values."""
    return delivery_files.read_feed(spark, feed_landing(landing, PRODUCTS.name), None)


def latest_customer_delivery(spark: SparkSession, landing: str) -> DataFrame:
    """The newest customer delivery only, every field as text."""
    return delivery_files.read_latest_delivery(spark, feed_landing(landing, CUSTOMERS.name))


# -- exports and landed-line checks ------------------------------------------------------------------
def export_sale_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write bronze sales back out as CSV deliveries, one folder per delivery file; read them back."""
    target = run_folder(spark, "export-sales") + "/sales"
    bronze = read_bronze(spark, source_dir, SALES)
    delivery_files.export_deliveries(bronze.select(*SALES.bronze_columns, "source_file"), target,
                                     order_within=("order_id",))
    return delivery_files.read_exported_sales(spark, target)


def quarantine_malformed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = spark.read.parquet(f"{source_dir.rstrip('/')}/landing_lines.parquet")
    return audits.quarantine_malformed_lines(lines)


def assign_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = spark.read.parquet(f"{source_dir.rstrip('/')}/landing_lines.parquet")
    return audits.assign_customer_ids(lines, read_bronze(spark, source_dir, CUSTOMERS))

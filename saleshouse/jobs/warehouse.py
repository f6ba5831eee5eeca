"""Warehouse jobs: silver loads, gold builds, the full refresh, catalog names, upserts and audits.

Each job takes a SparkSession and ``source_dir``, the folder holding the bronze tables
(``customer_feed``, ``product_feed``, ``sale_feed`` as Parquet), and returns a DataFrame. Stored tables
live in the session's shared folder (see :func:`saleshouse.sources.tables.shared_folder`).

Beside each job whose result SQL can state, a ``*_SQL`` constant gives that result as DuckDB SQL over
the bronze tables registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from saleshouse.jobs import settings
from saleshouse.operators.incremental import newer_than, upsert, upsert_actions
from saleshouse.plans import audits, warehouse as plans
from saleshouse.plans.warehouse import CATALOG_NAMES, Warehouse, silver_batch
from saleshouse.sources.feeds import CUSTOMERS, FEEDS, PRODUCTS, SALES, read_bronze
from saleshouse.sources.tables import register


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.for_source(spark, source_dir)


# ---------------------------------------------------------------------------------------------------
# Reference SQL building blocks
# ---------------------------------------------------------------------------------------------------
def _newest_per_key_sql(columns: list[str], key: str, source: str, null_keys: str = "keep") -> str:
    """DuckDB SQL: newest row per key of ``source`` by processed_at, ties by the other columns."""
    ties = [c for c in columns if c not in (key, "processed_at")]
    order = ", ".join(["processed_at DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in ties])
    cols = ", ".join(columns)
    keyed = (f"SELECT {cols} FROM (SELECT {cols}, row_number() OVER (PARTITION BY {key} ORDER BY {order}) "
             f"AS rn FROM {source} WHERE {key} IS NOT NULL) WHERE rn = 1")
    if null_keys == "keep":
        nulls = f"SELECT {cols} FROM {source} WHERE {key} IS NULL"
    else:
        nulls = f"SELECT {cols} FROM (SELECT {cols} FROM {source} WHERE {key} IS NULL ORDER BY {order} LIMIT 1)"
    return f"{keyed} UNION ALL {nulls}"


def _silver_sql(feed, where: str = "TRUE") -> str:
    cols = ", ".join(feed.silver_columns)
    valid = " AND quantity > 0 AND amount > 0" if feed is SALES else ""
    source = f"(SELECT {cols} FROM {feed.bronze_table} WHERE ({where}){valid})"
    return _newest_per_key_sql(list(feed.silver_columns), feed.key, source)


SILVER_CUSTOMERS_SQL = _silver_sql(CUSTOMERS)
SILVER_PRODUCTS_SQL = _silver_sql(PRODUCTS)
SILVER_SALES_SQL = _silver_sql(SALES)
# Orders that change when the last sales delivery is withdrawn.
WITHDRAW_SALE_DELIVERY_SQL = (
    f"WITH b AS ({SILVER_SALES_SQL}), a AS ({_silver_sql(SALES, 'source_file < (SELECT max(source_file) FROM sale_feed)')}) "
    "SELECT b.order_id, CASE WHEN a.order_id IS NULL THEN 'removed' ELSE 'restored' END AS action, a.customer_id, a.product_id, "
    "a.quantity, a.unit_price, a.amount, a.sold_at, a.processed_at FROM b LEFT JOIN a ON a.order_id = b.order_id "
    "WHERE b.order_id IS NOT NULL AND b IS DISTINCT FROM a")

DIM_CUSTOMER_SQL = (
    "SELECT customer_id, name, age, gender, marital_status, city, state, "
    f"TIMESTAMP '{settings.RUN_AT}' AS inserted_at FROM ("
    + _newest_per_key_sql(list(CUSTOMERS.silver_columns), "customer_id", f"({SILVER_CUSTOMERS_SQL})", "group")
    + ")")
_ATTRIBUTES = "name, age, gender, marital_status, city, state"
_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in CUSTOMERS.silver_columns if c not in ("customer_id", "processed_at"))
DIM_CUSTOMER_HISTORY_SQL = (
    f"WITH one AS (SELECT *, row_number() OVER (PARTITION BY customer_id, processed_at ORDER BY {_TIES}) AS n FROM customer_feed "
    f"WHERE customer_id IS NOT NULL), v AS (SELECT customer_id, {_ATTRIBUTES}, processed_at, row({_ATTRIBUTES}) IS DISTINCT FROM "
    f"lag(row({_ATTRIBUTES})) OVER (PARTITION BY customer_id ORDER BY processed_at) AS changed FROM one WHERE n = 1) "
    f"SELECT customer_id, {_ATTRIBUTES}, processed_at AS valid_from, lead(processed_at) OVER (PARTITION BY customer_id "
    "ORDER BY processed_at) AS valid_to FROM v WHERE changed")
DIM_PRODUCT_SQL = (
    "SELECT product_id, product_name, category, unit_price, "
    f"TIMESTAMP '{settings.RUN_AT}' AS inserted_at FROM ("
    + _newest_per_key_sql(list(PRODUCTS.silver_columns), "product_id", f"({SILVER_PRODUCTS_SQL})", "group")
    + ")")
DIM_TIME_SQL = (
    "SELECT sold_at, CAST(sold_at AS DATE) AS date, CAST(year(sold_at) AS INT) AS year, "
    "CAST(month(sold_at) AS INT) AS month, CAST(day(sold_at) AS INT) AS day, CAST(hour(sold_at) AS INT) AS hour, "
    f"strftime(sold_at, '%a') AS weekday FROM (SELECT DISTINCT sold_at FROM ({SILVER_SALES_SQL}))")


def _fact_sql(where: str = "TRUE") -> str:
    return ("SELECT DISTINCT order_id, customer_id, product_id, sold_at, CAST(sold_at AS DATE) AS sale_date, "
            "quantity, unit_price, amount, processed_at, "
            f"TIMESTAMP '{settings.RUN_AT}' AS loaded_at FROM ({SILVER_SALES_SQL}) WHERE {where}")


FACT_SALES_HISTORY_SQL = _fact_sql()
FACT_SALES_SQL = _fact_sql(f"CAST(sold_at AS DATE) >= date_trunc('month', DATE '{settings.FACT_AS_OF}')")


# ---------------------------------------------------------------------------------------------------
# Silver loads
# ---------------------------------------------------------------------------------------------------
def load_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring silver sales up to date with bronze: valid rows only, newest version per order wins."""
    return warehouse(spark, source_dir).load_silver(SALES)


def load_silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring silver customers up to date with bronze: newest ingestion per customer wins."""
    return warehouse(spark, source_dir).load_silver(CUSTOMERS)


def load_silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring silver products up to date with bronze: newest ingestion per product wins."""
    return warehouse(spark, source_dir).load_silver(PRODUCTS)


# ---------------------------------------------------------------------------------------------------
# Gold builds
# ---------------------------------------------------------------------------------------------------
def build_dim_customer(spark: SparkSession, source_dir: str, at: str = settings.RUN_AT) -> DataFrame:
    return warehouse(spark, source_dir).dim_customer(at)


def build_dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each customer with its period of validity, stored and registered by name."""
    return warehouse(spark, source_dir).dim_customer_history()


def conform_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers with one spelling of each attribute value."""
    return plans.conform_customers(warehouse(spark, source_dir).load_silver(CUSTOMERS))


def build_dim_product(spark: SparkSession, source_dir: str, at: str = settings.RUN_AT) -> DataFrame:
    return warehouse(spark, source_dir).dim_product(at)


def build_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_time()


def build_fact_sales(spark: SparkSession, source_dir: str, at: str = settings.RUN_AT,
                     as_of: str = settings.FACT_AS_OF) -> DataFrame:
    return warehouse(spark, source_dir).fact_sales(at, as_of)


def build_fact_sales_history(spark: SparkSession, source_dir: str, at: str = settings.RUN_AT) -> DataFrame:
    return warehouse(spark, source_dir).fact_sales_history(at)


def refresh_warehouse(spark: SparkSession, source_dir: str, at: str = settings.RUN_AT,
                      as_of: str = settings.FACT_AS_OF) -> DataFrame:
    """Run the whole load (silver, then dimensions, then the fact) and report stored row counts."""
    stored = warehouse(spark, source_dir).refresh(at, as_of)
    counts = None
    for name, df in stored.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def register_warehouse_tables(spark: SparkSession, source_dir: str, at: str = settings.RUN_AT,
                              as_of: str = settings.FACT_AS_OF) -> DataFrame:
    """After a refresh, give every stored table its catalog name and count rows through the name."""
    wh = warehouse(spark, source_dir)
    wh.refresh(at, as_of)
    counts = None
    for name in ("silver_customers", "silver_products", "silver_sales", "dim_customer", "dim_product",
                 "dim_time", "fact_sales"):
        if name.startswith("silver_"):
            table = wh.silver_table(FEEDS[name.split("_", 1)[1]])
            table.register()
        else:
            table = wh.table(name)
            register(spark, table.name, table.current_path())
        c = (spark.table(table.name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(CATALOG_NAMES[name]).alias("table_name"), "rows"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def fact_sales_partitioned(spark: SparkSession, source_dir: str, at: str = settings.RUN_AT) -> DataFrame:
    """Store the history fact with one folder per month of sale, for reads of a few months; count each folder's rows."""
    return warehouse(spark, source_dir).fact_sales_by_month(at).groupBy("sale_month").agg(F.count("*").alias("rows"))


FACT_SALES_PARTITIONED_SQL = (f"SELECT strftime(sold_at, '%Y-%m') AS sale_month, count(*) AS rows FROM ({FACT_SALES_HISTORY_SQL}) "
                              "GROUP BY 1")


# ---------------------------------------------------------------------------------------------------
# Incremental batches and upserts
# ---------------------------------------------------------------------------------------------------
INCREMENTAL_SALES_BATCH_SQL = f"SELECT * FROM sale_feed WHERE processed_at > TIMESTAMP '{settings.SILVER_SALES_MARK}'"


def incremental_sales_batch(spark: SparkSession, source_dir: str,
                            mark: str | None = settings.SILVER_SALES_MARK) -> DataFrame:
    """Bronze sales ingested strictly after ``mark``, the stored silver table's high-water mark."""
    return newer_than(read_bronze(spark, source_dir, SALES), mark)


def _split_at(bronze: DataFrame, cutoff: str):
    from saleshouse.functions.columns import ntz_literal
    before = bronze.where(F.col("processed_at") <= ntz_literal(cutoff))
    return before, newer_than(bronze, cutoff)


SALE_UPDATE_COLUMNS = ("customer_id", "product_id", "quantity", "unit_price", "amount", "sold_at",
                       "processed_at")


def upsert_sales_columns(spark: SparkSession, source_dir: str,
                         cutoff: str = settings.SALES_UPSERT_CUTOFF) -> DataFrame:
    """Silver sales as of ``cutoff`` merged with the later batch, listed columns updated when newer."""
    before, after = _split_at(read_bronze(spark, source_dir, SALES), cutoff)
    target = silver_batch(SALES, before)
    source = silver_batch(SALES, after)
    return upsert(target, source, SALES.key, "processed_at", SALE_UPDATE_COLUMNS)


def upsert_products_all(spark: SparkSession, source_dir: str,
                        cutoff: str = settings.PRODUCTS_UPSERT_CUTOFF) -> DataFrame:
    """Silver products as of ``cutoff`` merged with the later batch, every column replaced when newer."""
    before, after = _split_at(read_bronze(spark, source_dir, PRODUCTS), cutoff)
    return upsert(silver_batch(PRODUCTS, before), silver_batch(PRODUCTS, after), PRODUCTS.key, "processed_at")


def silver_sales_changes(spark: SparkSession, source_dir: str,
                         cutoff: str = settings.SALES_UPSERT_CUTOFF) -> DataFrame:
    """What the upsert of the batch after ``cutoff`` does to each order: insert, update or keep."""
    before, after = _split_at(read_bronze(spark, source_dir, SALES), cutoff)
    return upsert_actions(silver_batch(SALES, before), silver_batch(SALES, after), SALES.key, "processed_at")


def silver_customer_changes(spark: SparkSession, source_dir: str,
                            cutoff: str = settings.SALES_UPSERT_CUTOFF) -> DataFrame:
    """What the upsert of the customer batch after ``cutoff`` does to each customer: insert, update or
    keep; an audit of re-delivered customers (changed age, status, city or e-mail)."""
    before, after = _split_at(read_bronze(spark, source_dir, CUSTOMERS), cutoff)
    return upsert_actions(silver_batch(CUSTOMERS, before), silver_batch(CUSTOMERS, after), CUSTOMERS.key,
                          "processed_at")


UPSERT_SALES_COLUMNS_SQL = SILVER_SALES_SQL
UPSERT_PRODUCTS_ALL_SQL = SILVER_PRODUCTS_SQL

_BEFORE = _silver_sql(SALES, f"processed_at <= TIMESTAMP '{settings.SALES_UPSERT_CUTOFF}'")
_AFTER = _silver_sql(SALES, f"processed_at > TIMESTAMP '{settings.SALES_UPSERT_CUTOFF}'")
_CUSTOMERS_BEFORE = _silver_sql(CUSTOMERS, f"processed_at <= TIMESTAMP '{settings.SALES_UPSERT_CUTOFF}'")
_CUSTOMERS_AFTER = _silver_sql(CUSTOMERS, f"processed_at > TIMESTAMP '{settings.SALES_UPSERT_CUTOFF}'")
SILVER_CUSTOMER_CHANGES_SQL = (
    f"SELECT s.customer_id, CASE WHEN t.customer_id IS NULL THEN 'insert' "
    f"WHEN s.processed_at > t.processed_at THEN 'update' ELSE 'keep' END AS action "
    f"FROM ({_CUSTOMERS_AFTER}) s LEFT JOIN ({_CUSTOMERS_BEFORE}) t ON s.customer_id = t.customer_id "
    "WHERE s.customer_id IS NOT NULL")

SILVER_SALES_CHANGES_SQL = (
    f"SELECT s.order_id, CASE WHEN t.order_id IS NULL THEN 'insert' "
    f"WHEN s.processed_at > t.processed_at THEN 'update' ELSE 'keep' END AS action "
    f"FROM ({_AFTER}) s LEFT JOIN ({_BEFORE}) t ON s.order_id = t.order_id WHERE s.order_id IS NOT NULL")


# ---------------------------------------------------------------------------------------------------
# Audits of the bronze tables
# ---------------------------------------------------------------------------------------------------
def _bronze_tables(spark: SparkSession, source_dir: str) -> dict:
    return {feed: read_bronze(spark, source_dir, feed) for feed in FEEDS.values()}


def bronze_file_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.bronze_file_counts(_bronze_tables(spark, source_dir))


BRONZE_FILE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, source_file, count(*) AS rows, min(processed_at) AS first_processed_at, "
    f"max(processed_at) AS last_processed_at FROM {t} GROUP BY source_file"
    for t in ("customer_feed", "product_feed", "sale_feed"))


def feed_high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.feed_high_water_marks(_bronze_tables(spark, source_dir))


FEED_HIGH_WATER_MARKS_SQL = " UNION ALL ".join(
    f"SELECT '{f.bronze_table}' AS feed, max(processed_at) AS last_processed_at, "
    f"CAST(max({f.key}) AS BIGINT) AS max_key FROM {f.bronze_table}" for f in FEEDS.values())


def rejected_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.rejected_sales(read_bronze(spark, source_dir, SALES))


REJECTED_SALES_SQL = (
    "SELECT *, CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity' ELSE 'amount' END AS reason "
    "FROM sale_feed WHERE NOT coalesce(quantity > 0 AND amount > 0, FALSE)")


def bronze_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.bronze_duplicate_rows(read_bronze(spark, source_dir, SALES))


BRONZE_DUPLICATE_ROWS_SQL = (
    "SELECT order_id, customer_id, product_id, quantity, unit_price, amount, sold_at, processed_at, "
    "source_file, count(*) AS copies FROM sale_feed GROUP BY ALL HAVING count(*) > 1")


def late_sales_by_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.late_sales_by_delivery(read_bronze(spark, source_dir, SALES))


LATE_SALES_BY_DELIVERY_SQL = (
    "WITH s AS (SELECT source_file, sold_at, "
    "CAST(try_strptime(regexp_extract(source_file, '^sales_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS day "
    "FROM sale_feed) "
    "SELECT source_file, count(*) AS rows, "
    "count(*) FILTER (WHERE sold_at IS NOT NULL AND CAST(sold_at AS DATE) < day) AS late_rows, "
    "CAST(max(CASE WHEN sold_at IS NOT NULL AND CAST(sold_at AS DATE) < day "
    "THEN date_diff('day', CAST(sold_at AS DATE), day) END) AS INT) AS max_days_late "
    "FROM s GROUP BY source_file")

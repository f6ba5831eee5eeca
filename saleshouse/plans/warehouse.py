"""Bronze → silver → gold: the warehouse loads.

Pure transformations (DataFrames in, DataFrames out) come first; :class:`Warehouse` then stores them as
versioned tables with catalog names, each stage reading what the previous stage stored.

Silver keeps the current row of every business key (no history). Gold is a star: a customer, a product
and a time dimension around a sales fact.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import unicodedata
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from saleshouse.functions.columns import english_weekday, ntz_literal
from saleshouse.operators.incremental import (high_water_mark, latest_per_key, newer_than, upsert,
                                              valid_sales)
from saleshouse.sources.feeds import CUSTOMERS, FEEDS, PROCESSED_AT, PRODUCTS, SALES, Feed, read_bronze
from saleshouse.operators.joins import BROADCAST_BYTES
from saleshouse.sources.tables import (KeyRangeTable, StoredTable, catalog_location, register, register_folders, shared_folder,
                                      staging_folder, workspace_for)

DIM_CUSTOMER_COLUMNS = ("customer_id", "name", "age", "gender", "marital_status", "city", "state")
DIM_PRODUCT_COLUMNS = ("product_id", "product_name", "category", "unit_price")


# ---------------------------------------------------------------------------------------------------
# Silver
# ---------------------------------------------------------------------------------------------------
def silver_batch(feed: Feed, bronze: DataFrame, mark=None) -> DataFrame:
    """The bronze rows after ``mark``, cleaned and reduced to the newest row per non-null key.

    Sales must have a positive quantity and amount: a later invalid row (a cancellation to quantity 0)
    is dropped here, so it never replaces an earlier valid one. Null-key rows are all kept.
    """
    return newest_rows(feed, clean_rows(feed, newer_than(bronze, mark, PROCESSED_AT)))


def clean_rows(feed: Feed, bronze: DataFrame) -> DataFrame:
    """The bronze rows that silver accepts, with its columns."""
    return (valid_sales(bronze) if feed is SALES else bronze).select(*feed.silver_columns)


def newest_rows(feed: Feed, rows: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """The newest row per non-null key, and every row without one (see :func:`latest_per_key` for ``together``)."""
    return latest_per_key(rows, feed.key, PROCESSED_AT, feed.silver_columns, null_keys="keep", together=together)


def load_silver(feed: Feed, bronze: DataFrame, current: DataFrame | None = None,
                broadcast_bytes: int | None = BROADCAST_BYTES) -> DataFrame:
    """Incrementally load ``bronze`` into the silver table ``current`` (None on the first load).

    A batch under ``broadcast_bytes`` is merged without shuffling the stored table (see
    :func:`~saleshouse.operators.incremental.upsert`).
    """
    mark = high_water_mark(current, PROCESSED_AT)
    batch = silver_batch(feed, bronze, mark)
    return upsert(current, batch, feed.key, PROCESSED_AT, broadcast_bytes=broadcast_bytes)


# ---------------------------------------------------------------------------------------------------
# Gold
# ---------------------------------------------------------------------------------------------------
def _current_per_key(silver: DataFrame, key: str) -> DataFrame:
    """One row per key of a silver table, null counting as one key value."""
    return latest_per_key(silver, key, PROCESSED_AT, silver.columns, null_keys="group")


def dim_customer(silver_customers: DataFrame, at) -> DataFrame:
    """Customer dimension: demographics per customer and the insertion stamp ``at``.

    Birth date, tax id and e-mail stay in silver.
    """
    return (_current_per_key(silver_customers, "customer_id")
            .select(*DIM_CUSTOMER_COLUMNS, ntz_literal(at).alias("inserted_at")))


def dim_customer_history(bronze_customers: DataFrame) -> DataFrame:
    """Every version of every customer with its period of validity; ``valid_to`` is null for the current one.

    A delivery starts a version if it changes name, age, gender, marital status, city or state. Of rows of one
    customer with the same ingestion time, the one that silver would take counts. One shuffle by customer serves
    all steps.
    """
    attributes = [c for c in DIM_CUSTOMER_COLUMNS if c != "customer_id"]
    ties = [F.col(c).desc_nulls_last() for c in CUSTOMERS.silver_columns if c not in ("customer_id", PROCESSED_AT)]
    rows = bronze_customers.where(F.col("customer_id").isNotNull()).select(*CUSTOMERS.silver_columns).repartition("customer_id")
    first = F.row_number().over(Window.partitionBy("customer_id", PROCESSED_AT).orderBy(*ties))
    in_time = Window.partitionBy("customer_id").orderBy(PROCESSED_AT)
    own = F.struct(*attributes)
    versions = (rows.withColumn("_first", first).where("_first = 1")
                .withColumn("_changed", ~own.eqNullSafe(F.lag(own).over(in_time))).where("_changed"))
    return versions.select("customer_id", *attributes, F.col(PROCESSED_AT).alias("valid_from"),
                           F.lead(PROCESSED_AT).over(in_time).alias("valid_to"))


def plain_text(text: Column) -> Column:
    """Lower case without accents, composed or not."""
    letters = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in range(0xC0, 0x250)}
    accented = {a: b for a, b in letters.items() if a != b}
    return F.lower(F.translate(F.regexp_replace(text, r"\p{M}", ""), "".join(accented), "".join(accented.values())))


def conform_customers(silver_customers: DataFrame) -> DataFrame:
    """Silver customers with one spelling of each gender, marital status and state, so that no group is split.

    All text is trimmed. E-mails become lower case, and tax ids of eleven digits lose their punctuation. Values
    that are none of the known labels stay as trimmed.
    """
    blank = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"
    trimmed = silver_customers.select(*[
        F.regexp_replace(f.name, blank, "").alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
        for f in silver_customers.schema])

    def label(column: str, labels: tuple[str, ...]) -> Column:
        plain = plain_text(F.col(column))
        return F.coalesce(*[F.when(plain == plain_text(F.lit(name)), name) for name in labels], F.col(column))

    digits = F.regexp_replace("tax_id", r"(?U)[.\-\s\p{Z}]", "")
    return trimmed.withColumns({
        "gender": label("gender", ("Masculino", "Feminino")),
        "marital_status": label("marital_status", ("Solteiro", "Casado", "Divorciado", "Viúvo")),
        "state": F.when(F.col("state").rlike("^[A-Za-z]{2}$"), F.upper("state")).otherwise(F.col("state")),
        "email": F.lower("email"),
        "tax_id": F.when(digits.rlike("^[0-9]{11}$"), digits).otherwise(F.col("tax_id"))})


def dim_product(silver_products: DataFrame, at) -> DataFrame:
    """Product dimension: name, category and price per product, and the insertion stamp ``at``."""
    return (_current_per_key(silver_products, "product_id")
            .select(*DIM_PRODUCT_COLUMNS, ntz_literal(at).alias("inserted_at")))


def dim_time(silver_sales: DataFrame) -> DataFrame:
    """Calendar fields of every distinct sale timestamp; dates and times without sales are absent."""
    ts = F.col("sold_at")
    return (silver_sales.select("sold_at").distinct()
            .select("sold_at", F.to_date(ts).alias("date"), F.year(ts).alias("year"),
                    F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"),
                    english_weekday(ts).alias("weekday")))


def month_start(as_of) -> dt.date:
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)[:10])
    return day.replace(day=1)


def fact_sales(silver_sales: DataFrame, at, as_of=None, full_history: bool = False,
               null_key_rows: DataFrame | None = None) -> DataFrame:
    """The sales fact: silver sales with their sale date and the load stamp ``at``.

    Without ``full_history`` only sales dated on or after the first day of ``as_of``'s month are kept
    (no upper bound; a null sale time is left out). The bound is a timestamp literal, so it reaches the
    Parquet scan. Sales of unknown customers or products are kept.

    Rows equal in every column appear once. Silver holds one row per non-null order id, so only the
    null-id rows can repeat: only they go through a distinct, and the keyed rows are not shuffled.
    When the caller has the null-id rows apart (``null_key_rows``, e.g. a partition of their own),
    ``silver_sales`` holds the keyed rows only and neither side needs a filter on the order id.
    """

    def shape(rows: DataFrame) -> DataFrame:
        if not full_history:
            start = month_start(as_of or dt.date.today())
            rows = rows.where(F.col("sold_at") >= ntz_literal(dt.datetime.combine(start, dt.time())))
        return rows.select("order_id", "customer_id", "product_id", "sold_at",
                           F.to_date("sold_at").alias("sale_date"), "quantity", "unit_price", "amount",
                           PROCESSED_AT, ntz_literal(at).alias("loaded_at"))

    if null_key_rows is None:
        keyed = shape(silver_sales).where(F.col("order_id").isNotNull())
        unkeyed = shape(silver_sales).where(F.col("order_id").isNull())
    else:
        keyed, unkeyed = shape(silver_sales), shape(null_key_rows)
    return keyed.unionByName(unkeyed.distinct())


# ---------------------------------------------------------------------------------------------------
# Storage
# ---------------------------------------------------------------------------------------------------
SILVER_TABLES = {"customers": "silver_customers", "products": "silver_products", "sales": "silver_sales"}
CATALOG_NAMES = {
    "silver_customers": "tb_sv_customers",
    "silver_products": "tb_sv_products",
    "silver_sales": "tb_sv_sales",
    "dim_customer": "tb_gd_dim_customer",
    "dim_customer_history": "tb_gd_dim_customer_history",
    "dim_product": "tb_gd_dim_product",
    "dim_time": "tb_gd_dim_time",
    "fact_sales": "tb_gd_fact_sales",
    "fact_sales_history": "tb_gd_fact_sales_history",
    "fact_sales_by_month": "tb_gd_fact_sales_by_month",
    "customer_segments": "tb_gd_customer_segments",
}


def _digest(*parts) -> str:
    return hashlib.sha1("|".join(str(p) for p in parts).encode("utf-8")).hexdigest()[:16]


def input_files(spark: SparkSession, path: str) -> DataFrame:
    """Name, length and modification time of every file under ``path``; Spark lists them, none is opened."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select(F.regexp_extract("path", "[^/]+$", 0).alias("name"), "length", "modificationTime"))


def input_fingerprint(files: DataFrame) -> str:
    """A digest of a file listing."""
    return _digest(*files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())


# Business keys per silver partition; None fits them to the first load.
SILVER_KEY_RANGE = None
# Version of the stored layout; part of the warehouse folder name, so a layout change starts afresh
# instead of reading tables written in an older layout.
STORAGE_LAYOUT = "layout4"


def merge_into_ranges(table: KeyRangeTable, feed: Feed, batch: DataFrame, mark, tag: str,
                      first: bool = False, span: Sequence | None = None, unique: bool = False) -> None:
    """Merge :func:`clean_rows` into the key ranges they touch, the newest row per key (``unique``: they are that already).

    A first load writes the whole table, and one shuffle finds the newest rows and brings each range together; ``span``
    may then hold its keys' span (see ``KeyRangeTable.replace``). Otherwise the batch is written once to the shared folder (it is read for its ranges, its size check and the
    merge); the touched partitions are read, merged newer-wins, staged, and replaced. No copies are left behind.
    """
    spark = batch.sparkSession
    if first:
        newest = None if unique else lambda rows, together: newest_rows(feed, rows, together)
        table.replace(batch, None, mark, tag, staging=None, span=span, reduce=newest)
        return
    with staging_folder(spark) as staging:
        (batch if unique else newest_rows(feed, batch)).write.parquet(f"{staging}/batch")
        batch = spark.read.schema(batch.schema).parquet(f"{staging}/batch")
        keyed = batch.where(F.col(feed.key).isNotNull())
        touched = [r[0] for r in keyed.select(table.range_of(F.col(feed.key))).distinct().collect()]
        current = table.read_ranges(feed.silver_columns, touched)
        merged = upsert(current, batch, feed.key, PROCESSED_AT, broadcast_bytes=BROADCAST_BYTES)
        table.replace(merged, touched, mark, tag, staging=f"{staging}/merged")


class Warehouse:
    """The stored silver and gold tables of one warehouse, under ``root``, named in ``database``.

    Silver tables are partitioned by ranges of their business key, and a load rewrites only the ranges
    its batch touches (see :class:`~saleshouse.sources.tables.KeyRangeTable`); each completed load
    records a tag of the bronze files it has taken in, so a refresh with unchanged bronze runs no Spark
    job. Gold tables are versions tagged with the silver loads and parameters they were built from, and
    are rebuilt only when those change.

    Reports read the fact as a projection of silver (:meth:`fact_view`), so they never wait for, or
    depend on, a full copy of the sales.
    """

    def __init__(self, spark: SparkSession, root: str, bronze_dir: str, database: str = "saleshouse",
                 key_range_width: int | None = SILVER_KEY_RANGE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze_dir = bronze_dir.rstrip("/")
        self.database = database
        self.key_range_width = key_range_width

    @classmethod
    def for_source(cls, spark: SparkSession, bronze_dir: str, label: str = "warehouse",
                   key_range_width: int | None = SILVER_KEY_RANGE) -> "Warehouse":
        """The warehouse fed from the bronze tables in ``bronze_dir``, kept in the shared folder.

        ``label`` tells apart several warehouses fed from the same bronze tables.
        """
        root = workspace_for(spark, f"{label}-{STORAGE_LAYOUT}", bronze_dir)
        return cls(spark, root, bronze_dir, database="saleshouse_" + root.rsplit("-", 1)[-1],
                   key_range_width=key_range_width)

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", f"{self.database}.{CATALOG_NAMES[name]}")

    def silver_table(self, feed: Feed) -> KeyRangeTable:
        name = SILVER_TABLES[feed.name]
        return KeyRangeTable(self.spark, f"{self.root}/{name}", f"{self.database}.{CATALOG_NAMES[name]}",
                             feed.key, self.key_range_width, feed.silver_schema())

    def catalog_name(self, name: str) -> str:
        return f"{self.database}.{CATALOG_NAMES[name]}"

    def bronze(self, feed: Feed) -> DataFrame:
        return read_bronze(self.spark, self.bronze_dir, feed)

    # -- silver -----------------------------------------------------------------------------------
    def load_silver(self, feed: Feed) -> DataFrame:
        """Bring the silver table of ``feed`` up to date with bronze and return it.

        Takes only bronze rows newer than the table's committed high-water mark (the greatest
        ``processed_at`` it holds); the first load (no stored table) takes all. The batch is merged into
        the key ranges it touches, newer wins, and the table is registered by name. If bronze files that were
        taken in have changed or gone, or new ones hold older rows, the table is built anew from all rows.
        """
        self._refresh_silver(feed)
        return self._silver(feed)

    def _silver(self, feed: Feed) -> DataFrame:
        return self.silver_table(feed).read(feed.silver_columns)

    def _refresh_silver(self, feed: Feed) -> str:
        """Bring silver up to date; returns an identifier of its newest completed load."""
        table = self.silver_table(feed)
        files = input_files(self.spark, f"{self.bronze_dir}/{feed.bronze_table}.parquet")
        fingerprint = input_fingerprint(files)
        last = table.last_commit()
        if last is not None and last[2] == fingerprint:
            return f"{last[0]}.{last[2]}"
        if last is not None and self._history_changed(feed, files, last[2], last[1]):
            last = None
        files.write.mode("overwrite").parquet(f"{table.root}/_taken/{fingerprint}")
        mark = None if last is None else last[1]
        fresh = newer_than(self.bronze(feed), mark, PROCESSED_AT)
        taken = valid_sales(fresh) if feed is SALES else fresh
        newest, *span = taken.agg(F.max(PROCESSED_AT), *(table.key_span() if last is None else [])).first()
        if last is not None and newest is None:
            table.record(mark, fingerprint)
            table.register([])
        else:
            new_mark = newest if mark is None else max(newest, _as_datetime(mark))
            merge_into_ranges(table, feed, clean_rows(feed, fresh), new_mark, fingerprint, first=last is None, span=span or None)
        last = table.last_commit()
        return f"{last[0]}.{last[2]}"

    def start_silver(self, feed: Feed, rows: DataFrame) -> None:
        """Start a silver table with ``rows`` that already reflect all of bronze, instead of loading them from there."""
        files = input_files(self.spark, f"{self.bronze_dir}/{feed.bronze_table}.parquet")
        table, fingerprint = self.silver_table(feed), input_fingerprint(files)
        files.write.parquet(f"{table.root}/_taken/{fingerprint}")
        merge_into_ranges(table, feed, rows, high_water_mark(rows, PROCESSED_AT), fingerprint, first=True, unique=True)

    def _history_changed(self, feed: Feed, files: DataFrame, taken_tag: str, mark: str | None) -> bool:
        """Whether taking only rows after ``mark`` would miss something."""
        taken = self.spark.read.parquet(f"{self.silver_table(feed).root}/_taken/{taken_tag}")
        if not taken.join(files, files.columns, "left_anti").isEmpty():
            return True
        added = files.join(taken, files.columns, "left_anti").select("name")
        if mark is None or added.isEmpty():
            return False
        old = self.bronze(feed).where(F.col(PROCESSED_AT) <= ntz_literal(mark)).select(F.col("_metadata.file_name").alias("name"))
        return not old.join(added, "name", "left_semi").isEmpty()

    def refresh_silver(self) -> dict[str, DataFrame]:
        return {name: self.load_silver(feed) for name, feed in FEEDS.items()}

    # -- gold -------------------------------------------------------------------------------------
    def _read(self, table: StoredTable) -> DataFrame:
        """The current version through its catalog name (Spark caches the resolved file listing)."""
        register(self.spark, table.name, table.current_path())
        return self.spark.table(table.name)

    def _gold(self, name: str, build, inputs: list[str], params, evolve: bool = False) -> DataFrame:
        table = self.table(name)
        tag = _digest(*inputs, params)
        if table.current_tag() != tag:
            # An older version with this tag would leave the name and the stored table at another build.
            table.write(build(), evolve=evolve, tag=tag)
        return self._read(table)

    def dim_customer(self, at) -> DataFrame:
        source = self._refresh_silver(CUSTOMERS)
        return self._gold("dim_customer", lambda: dim_customer(self._silver(CUSTOMERS), at), [source], at)

    def dim_customer_history(self) -> DataFrame:
        source = self._refresh_silver(CUSTOMERS)
        return self._gold("dim_customer_history", lambda: dim_customer_history(self.bronze(CUSTOMERS)), [source], "")

    def dim_product(self, at) -> DataFrame:
        """Stored with schema evolution: columns the stored table has and new rows lack stay, as nulls."""
        source = self._refresh_silver(PRODUCTS)
        return self._gold("dim_product", lambda: dim_product(self._silver(PRODUCTS), at), [source], at,
                          evolve=True)

    def dim_time(self) -> DataFrame:
        source = self._refresh_silver(SALES)
        return self._gold("dim_time", lambda: dim_time(self._silver(SALES)), [source], "")

    def _sales_fact(self, at, as_of=None, full_history: bool = False) -> DataFrame:
        keyed, unkeyed = self.silver_table(SALES).read_split(SALES.silver_columns)
        return fact_sales(keyed, at, as_of=as_of, full_history=full_history, null_key_rows=unkeyed)

    def fact_sales(self, at, as_of) -> DataFrame:
        source = self._refresh_silver(SALES)
        return self._gold("fact_sales", lambda: self._sales_fact(at, as_of=as_of), [source],
                          (at, month_start(as_of)))

    def fact_sales_history(self, at) -> DataFrame:
        """The stored full-history fact."""
        source = self._refresh_silver(SALES)
        return self._gold("fact_sales_history", lambda: self._sales_fact(at, full_history=True), [source], at)

    def fact_sales_by_month(self, at) -> DataFrame:
        """The full-history fact with one folder per month of sale (``sale_month``, yyyy-MM; null without a sale time)."""
        source = self._refresh_silver(SALES)
        table = self.table("fact_sales_by_month")
        tag = _digest(source, at)
        fact = self._sales_fact(at, full_history=True).withColumn("sale_month", F.substring(F.col("sold_at").cast("string"), 1, 7))
        if table.current_tag() != tag:
            table.write(fact, tag=tag, folders="sale_month")
        elif catalog_location(self.spark, table.name) is None:
            register_folders(self.spark, table.name, table.current_path(), fact.schema, "sale_month")
        return self.spark.table(table.name)

    def fact_view(self, at) -> DataFrame:
        """The full-history fact as a projection of current silver sales (nothing is copied)."""
        self._refresh_silver(SALES)
        return self._sales_fact(at, full_history=True)

    def star_version(self) -> tuple[str, str]:
        """Identifiers of the silver loads the star currently reflects (sales, customers)."""
        return self._refresh_silver(SALES), self._refresh_silver(CUSTOMERS)

    def customer_segments(self, at, segment) -> DataFrame:
        """The stored customer segmentation, recomputed only when sales or customers change.

        ``segment`` maps (fact, customers) to (customer_id, segment).
        """
        customers = self.dim_customer(at)
        return self._gold("customer_segments", lambda: segment(self.fact_view(at), customers),
                          list(self.star_version()), at)

    def refresh(self, at, as_of) -> dict[str, DataFrame]:
        """Run every load: each feed's silver before the gold tables built from it.

        The three feeds are independent (customers feed the customer dimension, products the product
        dimension, sales the time dimension and the fact), so their pipelines are submitted at once and
        Spark runs their jobs side by side; within a pipeline the order is silver, then gold.
        """
        pipelines = {
            "customers": lambda: {"silver_customers": self.load_silver(CUSTOMERS),
                                  "dim_customer": self.dim_customer(at)},
            "products": lambda: {"silver_products": self.load_silver(PRODUCTS),
                                 "dim_product": self.dim_product(at)},
            "sales": lambda: {"silver_sales": self.load_silver(SALES), "dim_time": self.dim_time(),
                              "fact_sales": self.fact_sales(at, as_of)},
        }
        shared_folder(self.spark)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        with ThreadPoolExecutor(max_workers=len(pipelines)) as pool:
            done = {name: pool.submit(run) for name, run in pipelines.items()}
            stored = {}
            for future in done.values():
                stored.update(future.result())
        order = ("silver_customers", "silver_products", "silver_sales", "dim_customer", "dim_product",
                 "dim_time", "fact_sales")
        return {name: stored[name] for name in order}


def _as_datetime(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)

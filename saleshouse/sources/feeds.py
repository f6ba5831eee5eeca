"""The three feeds: what their delivery files hold and which columns each warehouse layer keeps.

One description per feed replaces a separate copy of every step per feed. Delivery files bind their
fields by position to ``file_schema``; bronze keeps ``bronze_columns`` plus the ingestion stamp and the
delivery name; silver keeps ``silver_columns``, one current row per non-null ``key``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

PROCESSED_AT = "processed_at"
SOURCE_FILE = "source_file"

# Text formats of the delivery files.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


CUSTOMER_FILE_SCHEMA = _schema(
    ("customer_id", T.LongType()),
    ("name", T.StringType()),
    ("age", T.IntegerType()),
    ("gender", T.StringType()),
    ("marital_status", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("birth_date", T.DateType()),
    ("tax_id", T.StringType()),
    ("email", T.StringType()),
    ("exported_at", T.TimestampNTZType()),
)

PRODUCT_FILE_SCHEMA = _schema(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("unit_price", T.DoubleType()),
    ("brand", T.StringType()),
)

SALE_FILE_SCHEMA = _schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("unit_price", T.DoubleType()),
    ("amount", T.DoubleType()),
    ("sold_at", T.TimestampNTZType()),
)


@dataclass(frozen=True)
class Feed:
    """A delivery feed and the shape it takes in each layer."""

    name: str                     # landing folder and feed label: customers, products, sales
    bronze_table: str             # name of the append-only raw table
    key: str                      # business key
    file_schema: T.StructType     # fields of a delivery file, in file order
    bronze_columns: tuple[str, ...]
    silver_columns: tuple[str, ...]
    comment: str                  # description carried by the named bronze table

    def silver_schema(self) -> T.StructType:
        fields = {f.name: f for f in self.file_schema.fields}
        fields[PROCESSED_AT] = T.StructField(PROCESSED_AT, T.TimestampNTZType(), True)
        return T.StructType([fields[c] for c in self.silver_columns])

    def bronze_schema(self) -> T.StructType:
        fields = {f.name: f for f in self.file_schema.fields}
        out = [fields[c] for c in self.bronze_columns]
        out += [T.StructField(PROCESSED_AT, T.TimestampNTZType(), False),
                T.StructField(SOURCE_FILE, T.StringType(), False)]
        return T.StructType(out)


CUSTOMERS = Feed(
    name="customers",
    bronze_table="customer_feed",
    key="customer_id",
    file_schema=CUSTOMER_FILE_SCHEMA,
    bronze_columns=("customer_id", "name", "age", "gender", "marital_status", "city", "state",
                    "birth_date", "tax_id", "email"),
    silver_columns=("customer_id", "name", "age", "gender", "marital_status", "city", "state",
                    "birth_date", "tax_id", "email", PROCESSED_AT),
    comment="Customer deliveries as received: one row per data line of every customer file.",
)

PRODUCTS = Feed(
    name="products",
    bronze_table="product_feed",
    key="product_id",
    file_schema=PRODUCT_FILE_SCHEMA,
    bronze_columns=("product_id", "product_name", "category", "unit_price"),
    silver_columns=("product_id", "product_name", "category", "unit_price", PROCESSED_AT),
    comment="Catalogue deliveries as received: one row per data line of every product file.",
)

SALES = Feed(
    name="sales",
    bronze_table="sale_feed",
    key="order_id",
    file_schema=SALE_FILE_SCHEMA,
    bronze_columns=("order_id", "customer_id", "product_id", "quantity", "unit_price", "amount",
                    "sold_at"),
    silver_columns=("order_id", "customer_id", "product_id", "quantity", "unit_price", "amount",
                    "sold_at", PROCESSED_AT),
    comment="Sales deliveries as received: one row per data line of every sales file.",
)

FEEDS = {feed.name: feed for feed in (CUSTOMERS, PRODUCTS, SALES)}


def bronze_path(source_dir: str, feed: Feed) -> str:
    return f"{source_dir.rstrip('/')}/{feed.bronze_table}.parquet"


def read_bronze(spark, source_dir: str, feed: Feed):
    """The stored bronze table of a feed, ``<source_dir>/<bronze_table>.parquet``."""
    return spark.read.parquet(bronze_path(source_dir, feed))

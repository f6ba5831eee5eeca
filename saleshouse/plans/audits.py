"""Audits of the raw layers: what arrived, what was refused, what repeats, and what arrived late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from saleshouse.operators.incremental import sale_rejection_reason
from saleshouse.operators.ranking import continue_keys
from saleshouse.sources.feeds import CUSTOMERS, SALES, Feed


def bronze_file_counts(feeds: dict[Feed, DataFrame]) -> DataFrame:
    """Rows and first and last ingestion time per received file of each bronze table."""
    out = None
    for feed, bronze in feeds.items():
        per_file = (bronze.groupBy("source_file")
                    .agg(F.count(F.lit(1)).alias("rows"),
                         F.min("processed_at").alias("first_processed_at"),
                         F.max("processed_at").alias("last_processed_at"))
                    .select(F.lit(feed.bronze_table).alias("feed"), "source_file", "rows",
                            "first_processed_at", "last_processed_at"))
        out = per_file if out is None else out.unionByName(per_file)
    return out


def feed_high_water_marks(feeds: dict[Feed, DataFrame]) -> DataFrame:
    """Per bronze table: latest ingestion time and largest business key (nulls ignored)."""
    out = None
    for feed, bronze in feeds.items():
        marks = bronze.agg(F.max("processed_at").alias("last_processed_at"),
                           F.max(feed.key).cast("bigint").alias("max_key"))
        marks = marks.select(F.lit(feed.bronze_table).alias("feed"), "last_processed_at", "max_key")
        out = marks if out is None else out.unionByName(marks)
    return out


def rejected_sales(sales: DataFrame) -> DataFrame:
    """Every bronze sale the silver load refuses, repeats included, with the reason."""
    reason = sale_rejection_reason()
    return sales.where(reason.isNotNull()).withColumn("reason", reason)


def bronze_duplicate_rows(bronze: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (nulls equal to nulls) with more than one member."""
    return (bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def delivery_day(source_file: Column) -> Column:
    """The date in a sales delivery name ``sales_<yyyyMMdd>_...``; null when the name has none."""
    digits = F.regexp_extract(source_file, r"^sales_(\d{8})", 1)
    return F.to_date(F.try_to_timestamp(F.nullif(digits, F.lit("")), F.lit("yyyyMMdd")))


def late_sales_by_delivery(sales: DataFrame) -> DataFrame:
    """Per delivery file: all rows, rows sold before the delivery day, and the largest delay in days."""
    day = delivery_day(F.col("source_file"))
    sale_day = F.to_date("sold_at")
    late = F.col("sold_at").isNotNull() & (sale_day < day)
    return (sales.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(late, F.lit(1))).alias("late_rows"),
                 F.max(F.when(late, F.datediff(day, sale_day))).cast("int").alias("max_days_late")))


# -- landed lines -----------------------------------------------------------------------------------
def data_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Lines after the header of a feed's landed files, without a trailing carriage return, non-empty."""
    text = F.regexp_replace("line", "\r$", "")
    return (lines.where((F.col("feed") == feed) & (F.col("line_no") > 1))
            .withColumn("text", text).where(F.col("text") != ""))


# Field rules of a sales delivery line: the field count and what each field must look like.
SALE_FIELDS = ("order_id", "customer_id", "product_id", "quantity", "unit_price", "amount", "sold_at")
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _csv_field_count(text: Column) -> Column:
    """Number of fields of a CSV line: commas outside quoted sections, plus one.

    Only a quote at the start of a field opens a section; without a closing quote it runs to the line's end.
    Possessive repeats keep the matcher from recursing on long fields.
    """
    unquoted = F.regexp_replace(text, r'(^|,)"[^"]*+(?:""[^"]*+)*+("|$)', "$1")
    return F.size(F.split(unquoted, ",", -1))


def _field_ok(field: Column, name: str) -> Column:
    empty = field.isNull() | (field == "")
    if name in ("order_id", "customer_id", "product_id"):
        ok = F.regexp_like(field, F.lit(_INTEGER)) & field.try_cast("bigint").isNotNull()
    elif name == "quantity":
        ok = F.regexp_like(field, F.lit(_INTEGER)) & field.try_cast("int").isNotNull()
    elif name in ("unit_price", "amount"):
        ok = F.regexp_like(field, F.lit(_DECIMAL))
    else:
        ok = (F.regexp_like(field, F.lit(_TIMESTAMP))
              & F.try_to_timestamp(field, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull())
    return empty | F.coalesce(ok, F.lit(False))


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Landed sales lines a typed read cannot take whole, with the reason ('field_count' or 'bad_value').

    Parsing runs per line with built-in CSV functions (``from_csv``), so it is an ordinary map over the
    lines with no shuffle.
    """
    rows = data_lines(lines, SALES.name)
    schema = ", ".join(f"`{name}` string" for name in SALE_FIELDS)
    parsed = rows.withColumn("_f", F.from_csv(F.col("text"), schema, {"escape": '"'}))
    fields_ok = None
    for name in SALE_FIELDS:
        ok = _field_ok(F.col(f"_f.{name}"), name)
        fields_ok = ok if fields_ok is None else fields_ok & ok
    count = _csv_field_count(F.col("text"))
    reason = F.when(count != len(SALE_FIELDS), F.lit("field_count")).when(~fields_ok, F.lit("bad_value"))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def assign_customer_ids(lines: DataFrame, existing_customers: DataFrame, chunk_lines: int = 100_000) -> DataFrame:
    """Number landed customer records K+1, K+2, ... in (landed_at, file_name, line_no) order.

    K is the greatest existing customer id (0 when there is none). Files are cut into chunks of
    ``chunk_lines`` lines; only one row per chunk passes through the global running count.
    """
    records = (data_lines(lines, CUSTOMERS.name)
               .select("file_name", "line_no", "landed_at",
                       F.floor(F.col("line_no") / chunk_lines).alias("_chunk")))
    start = (existing_customers.agg(F.coalesce(F.max("customer_id"), F.lit(0)).cast("bigint").alias("k"))
             .first()["k"])
    numbered = continue_keys(records, int(start), ["landed_at", "file_name", "_chunk"], ["line_no"],
                             "new_customer_id")
    return numbered.select("file_name", "line_no", "new_customer_id")

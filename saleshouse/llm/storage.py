"""Intermediate tables in the folder that the cluster shares, and small Arrow helpers."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from saleshouse.sources.tables import shared_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder for one run, in the shared folder; it does not exist yet."""
    return f"{shared_folder(spark)}/saleshouse-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps then read the stored rows, whose size Spark knows, and a lost executor costs no more than
    the tasks it was running.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The strings of an Arrow column as UTF-8 bytes; null becomes an empty string."""
    wide = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [value or b"" for value in column.cast(wide).to_pylist()]

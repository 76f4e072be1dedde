"""Declared schemas of the raw extracts and readers for them.

Extracts arrive as one table per source with ids as BIGINT and every other column as
the source's text. Reading with the declared schema avoids footer-based inference over
many files and makes a missing or renamed column fail at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L = StringType(), LongType()

EXTRACT_SCHEMAS: dict[str, StructType] = {
    "users": _schema(("id", L), ("name", S), ("email", S), ("phone_number", S),
                     ("total_balance", S), ("is_vip", S), ("created_at", S)),
    "cards": _schema(("id", L), ("user_id", L), ("card_number", S), ("card_type", S),
                     ("balance", S), ("limit_amount", S), ("is_blocked", S), ("created_at", S)),
    "transactions": _schema(("id", L), ("from_card_id", L), ("to_card_id", L), ("amount", S),
                            ("status", S), ("created_at", S), ("transaction_type", S),
                            ("description", S)),
    "scheduled_payments": _schema(("id", L), ("card_id", L), ("amount", S), ("frequency", S),
                                  ("next_payment_date", S), ("status", S), ("created_at", S)),
    "logs": _schema(("id", L), ("transaction_id", L), ("event", S), ("message", S),
                    ("created_at", S)),
    "reports": _schema(("id", L), ("report_date", S), ("total_transactions", S),
                       ("flagged_transactions", S), ("total_amount", S), ("created_at", S)),
    "source_manifest": _schema(("table_id", S), ("table_name", S), ("file_name", S),
                               ("column_code", S), ("column_name", S)),
    "retrieveinfo": _schema(("retrieve_id", L), ("source_file", S),
                            ("retrieved_at", TimestampNTZType()), ("total_rows", L),
                            ("processed_rows", L), ("errors", L), ("notes", S)),
}

BASE_TABLES = ("users", "cards", "transactions", "scheduled_payments", "logs", "reports")


def table_path(data_dir: str, table: str) -> str:
    """Location of one extract table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw extract table with its declared schema."""
    reader = spark.read
    if table in EXTRACT_SCHEMAS:
        reader = reader.schema(EXTRACT_SCHEMAS[table])
    return reader.parquet(table_path(data_dir, table))


def read_extract_with_position(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an extract with its file-order position columns.

    ``_file`` is the file path and ``_row`` the row's 0-based index inside that file, both
    taken from the Parquet scan's hidden metadata, so no shuffle or global sort is needed.
    Ordering by (``_file``, ``_row``) is the arrival order of the extract.
    """
    from pyspark.sql import functions as F

    df = read_extract(spark, data_dir, table)
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))

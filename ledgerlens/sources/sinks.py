"""Sinks: published tables, CSV exports and relational databases.

Publishing never overwrites in place. Each write goes to a new folder and the catalog
table is pointed at it only after the write succeeded, so readers never see a partly
written table and a failed write leaves the previous table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerlens.sources.workspace import workspace_root

DATABASE = "ledgerlens"

# CSV settings that keep every value through a write and read: RFC 4180 quote doubling,
# no white-space trimming, microsecond times, NULL written as \N and '' as "" (the reader
# unquotes before comparing with the NULL marker, so an empty marker would turn '' into NULL).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "\\N",
    "emptyValue": '""',
    "encoding": "UTF-8",
}
# A file whose values hold line breaks is read whole by one task, so exports are cut into files of so many rows.
CSV_FILE_ROWS = 500_000


def _replace_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.regexp_replace(df[c], pattern, replacement) for c in texts})


def csv_sink(df: DataFrame, path: str, file_rows: int = CSV_FILE_ROWS) -> str:
    """Write ``df`` as a folder of CSV parts of at most ``file_rows`` rows with a header. ``path`` must be new.

    Text that reads like the NULL marker gets one more backslash, which ``csv_scan`` removes.
    """
    (_replace_text(df, r"^(\\+N)\z", r"\\$1").write.mode("errorifexists").options(**CSV_OPTIONS)
     .option("maxRecordsPerFile", file_rows).csv(path))
    return path


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             multiline: bool = True) -> DataFrame:
    """Read a CSV export; with ``schema`` the values come back typed as written.

    Without a schema every column is read as text. ``multiline`` allows line breaks in
    quoted values; it reads each file in one task, which suits part-file exports.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
    reader = reader.option("emptyValue", "")
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    return _replace_text(reader.csv(path), r"^\\(\\+N)\z", "$1")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str = DATABASE) -> None:
    """Create the catalog database if absent, with its folder in the workspace."""
    if spark.catalog.databaseExists(database):
        return
    location = f"{workspace_root(spark)}/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{location}'")


def register_table(spark: SparkSession, name: str, location: str, database: str = DATABASE) -> str:
    """Point catalog table ``database.name`` at the Parquet folder ``location``."""
    ensure_database(spark, database)
    full = f"{_quote(database)}.{_quote(name)}"
    if spark.catalog.tableExists(f"{database}.{name}"):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
        spark.catalog.refreshTable(f"{database}.{name}")
    else:
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{location}'")
    return f"{database}.{name}"


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet version folder under ``table_dir``; return its path."""
    location = f"{table_dir.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    return location


def table_replace(df: DataFrame, table_dir: str, name: str, database: str = DATABASE,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Replace table ``name`` with the rows of ``df`` and return the published table.

    The rows are written to a new version folder under ``table_dir``; the catalog entry
    moves to it only when the write has succeeded.
    """
    spark = df.sparkSession
    location = write_version(df, table_dir, partition_by)
    register_table(spark, name, location, database)
    return spark.read.schema(df.schema).parquet(location)


def staged_scan(spark: SparkSession, name: str, database: str = DATABASE) -> DataFrame:
    """Read a published table back, at the version the catalog currently points to."""
    full = f"{database}.{name}"
    spark.catalog.refreshTable(full)
    return spark.table(full)


def table_append(df: DataFrame, location: str) -> None:
    """Append rows to the Parquet table at ``location``, creating it when absent."""
    df.write.mode("append").format("parquet").save(location)


def jdbc_replace(df: DataFrame, url: str, table: str, **options: str) -> None:
    """Replace ``table`` in a relational database reachable over JDBC.

    The table is created anew with the columns of ``df``; ``batchsize`` and
    ``numPartitions`` bound the load on the database.
    """
    opts = {"batchsize": "10000", "isolationLevel": "READ_COMMITTED"}
    opts.update(options)
    df.write.mode("overwrite").options(**opts).jdbc(url, table)

"""Jobs that type, check and reshape the raw extracts of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality as Q
from ledgerlens.operators.cleaning import TABLE_SPECS
from ledgerlens.plans.inputs import Inputs, cleaned
from ledgerlens.sources.extracts import BASE_TABLES, read_extract, read_extract_with_position
from ledgerlens.sources.sinks import table_replace
from ledgerlens.sources.workspace import new_workspace


def clean_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir, "users")


def clean_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir, "cards")


def clean_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir, "transactions")


def clean_scheduled_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir, "scheduled_payments")


def clean_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir, "logs")


def clean_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir, "reports")


def coercion_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed column of every base table: rows, raw NULLs and silently defaulted values."""
    return Q.coercion_quality_report({t: read_extract(spark, data_dir, t) for t in BASE_TABLES})


def quarantine_invalid_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loadable transactions and the quarantined ones; return the quarantine."""
    inp = Inputs(spark, data_dir)
    kept, quarantined = Q.quarantine_split(inp.transactions, inp.cards)
    ws = new_workspace(spark)
    table_replace(kept, ws.table_dir("transactions"), "transactions", ws.database)
    return table_replace(quarantined, ws.table_dir("transactions_quarantine"),
                         "transactions_quarantine", ws.database)


def dedupe_exact_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dedupe_exact_repeats(read_extract(spark, data_dir, "transactions"))


def latest_transactions(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The last row per transaction id in file order (files by name, rows by position).

    Only ``id`` and ``columns`` are read and moved, by default all.
    """
    raw, spec = read_extract_with_position(spark, data_dir, "transactions"), TABLE_SPECS["transactions"]
    names = [c for c in spec.output if columns is None or c in ("id", *columns)]
    latest = Q.latest_per_key(raw.select(*names, "_file", "_row"), "id", ["_file", "_row"])
    return latest.select(*[spec.expression(c).alias(c) for c in names])


def upsert_into(spark: SparkSession, table_dir: str, updates: DataFrame, database: str,
                name: str = "transactions") -> DataFrame:
    """Merge ``updates`` by id into catalog table ``database.name`` and publish a new version.

    The merged rows are written to a new version folder before the catalog moves, so a
    run stopped midway leaves the previous table, and repeating the merge changes nothing.
    """
    full = f"{database}.{name}"
    current = spark.table(full) if spark.catalog.tableExists(full) else None
    return table_replace(Q.merge_by_key(current, updates, "id"), table_dir, name, database)


def upsert_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the transactions extract into a fresh id-keyed table; return the table."""
    ws = new_workspace(spark)
    return upsert_into(spark, ws.table_dir("transactions"), latest_transactions(spark, data_dir),
                       ws.database)

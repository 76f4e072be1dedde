"""Jobs that check the key rules of one data folder and of the snapshots derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import integrity as K
from ledgerlens.operators import rules as R
from ledgerlens.plans.inputs import Inputs
from ledgerlens.plans.rule_jobs import snapshot_frames
from ledgerlens.sources.extracts import BASE_TABLES, read_extract


def base_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The raw base tables; cleaning leaves key columns unchanged, so keys are checked raw."""
    return {t: read_extract(spark, data_dir, t) for t in BASE_TABLES}


def check_key_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.check_key_columns(base_tables(spark, data_dir))


def check_primary_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.check_primary_keys(base_tables(spark, data_dir))


def check_foreign_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.check_foreign_keys(base_tables(spark, data_dir))


def constraint_tables(spark: SparkSession, data_dir: str,
                      rules: R.Rules = R.Rules()) -> dict[str, DataFrame]:
    """Base tables plus the three snapshots, as the constraint rules name them."""
    tables = base_tables(spark, data_dir)
    tables.update(snapshot_frames(Inputs(spark, data_dir), rules))
    return tables


def validate_constraints_job(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """One violation count per constraint rule; ``strict`` raises when any is non-zero."""
    return K.validate_constraints(constraint_tables(spark, data_dir), strict=strict)


def _validate_sql() -> str:
    snapshots = {
        "fraud_detection": R.OVER_LIMIT_TRANSACTIONS_SQL,
        "vip_users": R.HIGH_BALANCE_USERS_SQL,
        "blocked_users": R.NEGATIVE_BALANCE_CARDS_SQL,
    }
    ctes = ",\n".join(f"{n} AS ({sql.strip()})" for n, sql in snapshots.items())
    parts = []
    for t, c in K.NOT_NULL_RULES:
        parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS kind, "
                     f"COUNT(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}")
    for t, c in K.PRIMARY_KEY_RULES:
        parts.append(f"SELECT '{t}', '{c}', 'primary_key', COUNT(*) FROM "
                     f"(SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1)")
    for fk in K.FOREIGN_KEY_RULES:
        parts.append(f"SELECT '{fk.table}', '{fk.column}', 'foreign_key', COUNT(*) FROM {fk.table} "
                     f"WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN "
                     f"(SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL)")
    return f"WITH {ctes}\n" + "\nUNION ALL\n".join(parts)


VALIDATE_CONSTRAINTS_SQL = _validate_sql()

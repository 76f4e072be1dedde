"""Lazily cleaned inputs of a data folder.

Cleaning is a projection, so jobs clean on read: Catalyst fuses the cleaning into each
job's plan and the Parquet scan reads only the columns the job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.cleaning import CLEANERS
from ledgerlens.sources.extracts import read_extract


def cleaned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One extract table of ``data_dir``, cleaned by its table's rules."""
    return CLEANERS[table](read_extract(spark, data_dir, table))


class Inputs:
    """Attribute access to the cleaned tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, table: str) -> DataFrame:
        return read_extract(self.spark, self.data_dir, table)

    @property
    def users(self) -> DataFrame:
        return cleaned(self.spark, self.data_dir, "users")

    @property
    def cards(self) -> DataFrame:
        return cleaned(self.spark, self.data_dir, "cards")

    @property
    def transactions(self) -> DataFrame:
        return cleaned(self.spark, self.data_dir, "transactions")

    @property
    def scheduled_payments(self) -> DataFrame:
        return cleaned(self.spark, self.data_dir, "scheduled_payments")

    @property
    def logs(self) -> DataFrame:
        return cleaned(self.spark, self.data_dir, "logs")

    @property
    def reports(self) -> DataFrame:
        return cleaned(self.spark, self.data_dir, "reports")

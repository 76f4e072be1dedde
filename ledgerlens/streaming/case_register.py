"""Keeping the register of fraud cases as transactions and processing logs are delivered.

Two streams feed the stored register. One adds what new transactions tell about cases, the other
adds disputed ids from new logs. Each remembers the files it has read, so a delivery is never
read again, and a delivery replayed after a failure adds nothing new.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.operators import cases as K
from ledgerlens.operators.rules import Rules
from ledgerlens.plans.inputs import cleaned
from ledgerlens.sources.sinks import table_append
from ledgerlens.sources.workspace import Workspace, new_workspace
from ledgerlens.streaming.jobs import clean_stream, run_available, stream_extract

_VERSION = "struct<_file: string, _row: bigint, reason: string>"
FACTS_SCHEMA = f"transaction_id bigint, first {_VERSION}, last {_VERSION}"
DISPUTED_SCHEMA = "transaction_id bigint"


@dataclass(frozen=True)
class CaseRegister:
    """The stored register: a folder of facts and one of disputed ids, only ever added to."""

    spark: SparkSession
    location: str

    def _stored(self, part: str, schema: str) -> DataFrame:
        empty = self.spark.createDataFrame([], schema)
        table_append(empty, f"{self.location}/{part}")
        return self.spark.read.schema(StructType.fromDDL(schema)).parquet(f"{self.location}/{part}")

    def add_transactions(self, delivery: DataFrame, cards: DataFrame, rules: Rules = Rules()) -> None:
        """Apply cleaned transactions with their place in the extract (``_file`` and ``_row``).

        Deliveries must come in order; one may be applied again before the next.
        """
        known = self._stored("facts", FACTS_SCHEMA)
        table_append(K.new_facts(K.case_facts(delivery, cards, rules), known), f"{self.location}/facts")

    def add_logs(self, delivery: DataFrame) -> None:
        """Apply cleaned processing logs; a dispute may be logged before its case opens."""
        table_append(K.disputed_ids(delivery), f"{self.location}/disputed")

    def cases(self) -> DataFrame:
        return K.case_register(self._stored("facts", FACTS_SCHEMA), self._stored("disputed", DISPUTED_SCHEMA))


def keep_case_register(spark: SparkSession, folder: str, cards: DataFrame, ws: Workspace,
                       rules: Rules = Rules(), files_per_batch: int | None = None) -> DataFrame:
    """Apply all deliveries in ``folder`` that the register of ``ws`` has not seen; return its cases."""
    register = CaseRegister(spark, ws.table_dir("fraud_cases"))
    steps = {"transactions": lambda rows: register.add_transactions(rows, cards, rules),
             "logs": register.add_logs}
    for table, apply in steps.items():
        stream = clean_stream(stream_extract(spark, folder, table, files_per_batch), table)
        run_available(stream.writeStream.foreachBatch(lambda rows, _, apply=apply: apply(rows)),
                      ws.state_dir(f"fraud_cases_{table}"))
    return register.cases()


def fraud_case_register_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register of fraud cases after all deliveries of a data folder."""
    return keep_case_register(spark, data_dir, cleaned(spark, data_dir, "cards"), new_workspace(spark))

"""Structured Streaming jobs: continuous fraud signals, daily summary, velocity, alerts, logs.

Every job reads its extract folder as a file stream with the declared schema, keeps its
progress and state in a checkpoint folder, and writes an exactly-once sink: a file sink
for append-only output; a folder that every batch adds its changed rows to, read back by
key; or, for small results, a merge into a versioned table. Restarting a job with the same checkpoint resumes after
the last committed batch, so rows are neither lost nor repeated.

``run_available`` drives a query until all currently available input is processed,
which is how the batch entry points use them; a deployment would leave them running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.functions.cleaning import status_key, timestamp_value
from ledgerlens.operators import rules as R
from ledgerlens.operators.cleaning import TABLE_SPECS, clean_ctes
from ledgerlens.plans.inputs import cleaned
from ledgerlens.sources.extracts import EXTRACT_SCHEMAS
from ledgerlens.sources.sinks import table_append, table_replace
from ledgerlens.sources.workspace import Workspace, new_workspace
from ledgerlens.streaming.arrival import late_rows

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state on local disk (RocksDB) unless a provider is configured."""
    try:
        configured = spark.conf.get(STATE_STORE_CONF)
    except Exception:
        configured = None
    if not configured or configured.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def stream_extract(spark: SparkSession, folder: str, table: str,
                   files_per_batch: int | None = None,
                   pattern: str | None = None) -> DataFrame:
    """The Parquet files of ``table`` in ``folder`` as a stream, with arrival positions.

    Files are those matching ``pattern``; by default ``<table>.parquet`` alone, which may be one
    file or a folder of part files. A batch takes all files that have arrived, or at most
    ``files_per_batch``. ``_file`` and ``_row`` (row index inside the file) give the arrival
    order within a batch: by file name, whatever the files' modification times.
    """
    reader = spark.readStream.schema(EXTRACT_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    # A pattern, even one that fits a single name, may name files as well as folders.
    df = reader.parquet(f"{folder}/{pattern or f'{table}.parque[t]'}")
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def clean_stream(df: DataFrame, table: str) -> DataFrame:
    """Apply the table's cleaning rules to a stream, keeping the arrival positions."""
    spec = TABLE_SPECS[table]
    return df.select(*[spec.expression(c).alias(c) for c in spec.output], "_file", "_row")


def run_available(writer, checkpoint: str, path: str | None = None):
    """Start ``writer`` with the checkpoint, process everything available, then stop."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = w.start(path) if path else w.start()
    query.awaitTermination()
    return query


def merge_by_keys(existing: DataFrame | None, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` replace rows of ``existing`` with equal keys (NULL equals NULL)."""
    if existing is None:
        return updates
    cond = [existing[k].eqNullSafe(updates[k]) for k in keys]
    kept = existing.join(updates.select(*keys), cond, "left_anti")
    return kept.unionByName(updates)


def upsert_sink(ws: Workspace, name: str, keys: list[str], database: str):
    """A ``foreachBatch`` function merging each batch's rows into table ``database.name``.

    Each batch writes a new table version and then moves the catalog entry, so a batch
    replayed after a failure merges the same rows again and leaves the same table.
    """
    full = f"{database}.{name}"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = spark.table(full) if spark.catalog.tableExists(full) else None
        table_replace(merge_by_keys(current, batch, keys), ws.table_dir(name), name, database)

    return write


BATCH_FIELD = StructField("_batch", LongType())


def change_log(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """The rows that batches added to ``location`` so far, with their ``_batch`` number.

    Batches add rows by ``add_changes`` and never read or rewrite earlier ones. A batch
    replayed after a failure adds its rows again, so readers take one row per key.
    """
    logged = StructType([*schema.fields, BATCH_FIELD])
    table_append(spark.createDataFrame([], logged), location)
    return _read_sink(spark, location, logged)


def add_changes(rows: DataFrame, batch_id: int, location: str) -> None:
    table_append(rows.withColumn("_batch", F.lit(batch_id).cast("bigint")), location)


def _read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


# --- jobs ----------------------------------------------------------------------------


def stream_fraud_signals(spark: SparkSession, folder: str, cards: DataFrame, ws: Workspace,
                         rules: R.Rules = R.Rules(), pattern: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Append fraud signals of arriving transactions to a file sink; return the sink rows.

    Cards are static reference data joined to every micro-batch.
    """
    stream = clean_stream(stream_extract(spark, folder, "transactions", files_per_batch, pattern),
                          "transactions")
    signals = R.fraud_signals(stream.drop("_file", "_row"), cards, rules)
    sink = ws.table_dir("fraud_signals_stream") + "/data"
    run_available(signals.writeStream.format("parquet").outputMode("append"),
                  ws.state_dir("fraud_signals_stream"), sink)
    return _read_sink(spark, sink, signals.schema)


def stream_daily_summary(spark: SparkSession, folder: str, ws: Workspace,
                         pattern: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Running per-day totals, merged into the summary table after every batch.

    No watermark: a row arriving days late still updates its own day. The state holds
    one row per calendar day, so it stays small.
    """
    stream = clean_stream(stream_extract(spark, folder, "transactions", files_per_batch, pattern),
                          "transactions")
    s = status_key("status")
    daily = (stream.groupBy(F.to_date("created_at").alias("transaction_date"))
             .agg(F.count(F.lit(1)).alias("total_transactions"),
                  F.sum("amount").cast(R.SUM_TYPE).alias("total_amount"),
                  F.count_if(s == "failed").alias("failed_transactions"),
                  F.count_if(s == "success").alias("completed_transactions")))
    db = ws.database
    run_available(daily.writeStream.outputMode("update")
                  .foreachBatch(upsert_sink(ws, "daily_summary", ["transaction_date"], db)),
                  ws.state_dir("daily_summary_stream"))
    name = f"{db}.daily_summary"
    if not spark.catalog.tableExists(name):
        return spark.createDataFrame([], daily.schema)
    return spark.table(name)


def stream_card_velocity(spark: SparkSession, folder: str, ws: Workspace, min_rows: int = 5,
                         minutes: int = 10, watermark: str | None = None,
                         pattern: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """(card, ten-minute window) pairs with at least ``min_rows`` transactions.

    Each batch adds the windows it changed that have reached the threshold; of a window
    that several batches changed, the latest state counts.
    Without ``watermark`` every window stays open and late rows always count; a
    watermark such as '2 days' bounds the state at the cost of ignoring later rows.
    """
    use_rocksdb_state(spark)
    stream = clean_stream(stream_extract(spark, folder, "transactions", files_per_batch, pattern),
                          "transactions")
    rows = stream.filter(F.col("from_card_id").isNotNull() & F.col("created_at").isNotNull())
    if watermark:
        rows = rows.withWatermark("created_at", watermark)
    windows = (rows.groupBy("from_card_id", F.window("created_at", f"{minutes} minutes"))
               .agg(F.count(F.lit(1)).alias("transactions"),
                    F.sum("amount").cast(R.SUM_TYPE).alias("amount"))
               .filter(F.col("transactions") >= min_rows)
               .select("from_card_id", F.col("window.start").alias("window_start"),
                       F.col("window.end").alias("window_end"), "transactions", "amount"))
    sink = ws.table_dir("card_velocity") + "/changes"
    run_available(windows.writeStream.outputMode("update")
                  .foreachBatch(lambda batch, batch_id: add_changes(batch, batch_id, sink)),
                  ws.state_dir("card_velocity_stream"))
    latest = F.max_by(F.struct("transactions", "amount"), "_batch").alias("_latest")
    return (change_log(spark, sink, windows.schema)
            .groupBy("from_card_id", "window_start", "window_end").agg(latest)
            .select("from_card_id", "window_start", "window_end", "_latest.transactions",
                    "_latest.amount"))


ALERT_SCHEMA = StructType([StructField("user_id", LongType()),
                           StructField("alert_transaction_id", LongType())])
FAILURES_SCHEMA = StructType([StructField("user_id", LongType()), StructField("failures", LongType())])


def stream_failure_alerts(spark: SparkSession, folder: str, users: DataFrame, cards: DataFrame,
                          ws: Workspace, min_failures: int = 5,
                          pattern: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """One alert per user, at the arrival of their ``min_failures``-th failed transaction.

    Each batch adds its failures per user to a stored table. With those of earlier batches they
    tell which of its rows, if any, is the one to alert for; only the few earliest rows per user
    are ranked. A batch replayed after a failure finds the same alerts, and each counts once.
    """
    stream = clean_stream(stream_extract(spark, folder, "transactions", files_per_batch, pattern),
                          "transactions")
    failed = stream.filter(status_key("status") == "failed").select("id", "from_card_id",
                                                                    "_file", "_row")
    owners = (cards.filter(F.col("user_id").isNotNull())
              .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
              .select(F.col("id").alias("from_card_id"), "user_id"))
    counts, alerts = (f"{ws.table_dir('failure_alerts')}/{part}" for part in ("counts", "data"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(owners, "from_card_id", "inner").select("user_id", "id", "_file", "_row")
        earlier = (change_log(batch.sparkSession, counts, FAILURES_SCHEMA).filter(F.col("_batch") < batch_id)
                   .dropDuplicates(["_batch", "user_id"]).groupBy("user_id").agg(F.sum("failures").alias("earlier")))
        arrival = Window.partitionBy("user_id").orderBy("_file", "_row")
        first = rows.withColumn("place", F.row_number().over(arrival)).filter(F.col("place") <= min_failures)
        reached = F.col("place") + F.coalesce("earlier", F.lit(0)) == min_failures
        add_changes(first.join(earlier, "user_id", "left").filter(reached)
                    .select("user_id", F.col("id").alias("alert_transaction_id")), batch_id, alerts)
        add_changes(rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("failures")), batch_id, counts)

    run_available(failed.writeStream.foreachBatch(write), ws.state_dir("failure_alerts_stream"))
    return change_log(spark, alerts, ALERT_SCHEMA).dropDuplicates(["user_id"]).drop("_batch")


def stream_log_ingest(spark: SparkSession, folder: str, ws: Workspace,
                      pattern: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Load arriving logs once per id into the logs table, with the event time typed.

    The stream remembers every loaded id in its state, so redelivered rows are dropped
    within a batch, across batches and across restarts.
    """
    use_rocksdb_state(spark)
    stream = clean_stream(stream_extract(spark, folder, "logs", files_per_batch, pattern), "logs").drop(
        "_file", "_row")
    unique = stream.dropDuplicates(["id"])
    sink = ws.table_dir("logs_stream") + "/data"
    run_available(unique.writeStream.format("parquet").outputMode("append"),
                  ws.state_dir("logs_stream"), sink)
    return _read_sink(spark, sink, unique.schema)


# --- entry points over one data folder -------------------------------------------------


def _static(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return cleaned(spark, data_dir, table)


def stream_fraud_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_fraud_signals(spark, data_dir, _static(spark, data_dir, "cards"),
                                new_workspace(spark))


def stream_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_daily_summary(spark, data_dir, new_workspace(spark))


def card_velocity_bounded(spark: SparkSession, folder: str, ws: Workspace, min_rows: int = 5,
                          minutes: int = 10, files_per_batch: int | None = None) -> DataFrame:
    """``stream_card_velocity`` without state that the stream has to carry along.

    Every file has a clock of its own: its rows come roughly in order of time, whatever other
    files held. Since a batch takes whole files, each window's rows of those files are summed
    and stored once, and nothing of them stays in the stream's state. A window that several
    files touch is the sum of what each batch stored. Late rows are counted with their file.
    """
    stream = clean_stream(stream_extract(spark, folder, "transactions", files_per_batch), "transactions")
    sink = ws.table_dir("card_velocity_bounded") + "/changes"
    window = ["from_card_id", "window_start", "window_end"]

    def sums(rows: DataFrame) -> DataFrame:
        known = rows.filter(F.col("from_card_id").isNotNull() & F.col("created_at").isNotNull())
        return (known.groupBy("from_card_id", F.window("created_at", f"{minutes} minutes").alias("w"))
                .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast(R.SUM_TYPE).alias("amount"))
                .select("from_card_id", F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "transactions", "amount"))

    run_available(stream.writeStream.foreachBatch(lambda rows, batch: add_changes(sums(rows), batch, sink)),
                  ws.state_dir("card_velocity_bounded"))
    schema = sums(spark.createDataFrame([], stream.schema)).schema
    # A batch replayed after a failure stores the same sums again: each counts once.
    return (change_log(spark, sink, schema).dropDuplicates(["_batch", *window]).groupBy(*window)
            .agg(F.sum("transactions").alias("transactions"), F.sum("amount").cast(R.SUM_TYPE).alias("amount"))
            .filter(F.col("transactions") >= min_rows))


def card_velocity_bounded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards that send five or more transactions within ten minutes."""
    return card_velocity_bounded(spark, data_dir, new_workspace(spark))


def stream_card_velocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_card_velocity(spark, data_dir, new_workspace(spark))


def stream_failure_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_failure_alerts(spark, data_dir, _static(spark, data_dir, "users"),
                                 _static(spark, data_dir, "cards"), new_workspace(spark))


def stream_log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_log_ingest(spark, data_dir, new_workspace(spark))


def stream_late_rows(spark: SparkSession, folder: str, ws: Workspace, lateness: str = "2 days",
                     pattern: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Rows more than ``lateness`` behind the latest time seen earlier in their own file.

    A file stream never splits a file between micro-batches, so each batch holds whole
    files and the blocked running maximum of ``late_rows`` runs on the batch. Batches add
    their late rows with the place in the file, by which a replayed batch's rows count once.
    """
    raw = stream_extract(spark, folder, "transactions", files_per_batch, pattern)
    timed = raw.select("id", timestamp_value("created_at").alias("created_at"), "_file", "_row")
    place = ("_file", "_row")
    sink = ws.table_dir("late_rows") + "/changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        add_changes(late_rows(batch, lateness, keep=place), batch_id, sink)

    run_available(timed.writeStream.foreachBatch(write), ws.state_dir("late_rows_stream"))
    schema = late_rows(spark.createDataFrame([], timed.schema), lateness, keep=place).schema
    return (change_log(spark, sink, schema).dropDuplicates(list(place))
            .drop("_batch", *place))


def stream_late_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions more than two days behind the latest time seen earlier in their file."""
    return stream_late_rows(spark, data_dir, new_workspace(spark))


# --- the same results in DuckDB SQL over the raw extracts, where order plays no part ---

STREAM_FRAUD_SIGNALS_SQL = R.FRAUD_SIGNALS_SQL
STREAM_LOG_INGEST_SQL = clean_ctes("logs") + """
SELECT DISTINCT id, transaction_id, event, message, created_at FROM clean_logs
"""
STREAM_CARD_VELOCITY_SQL = clean_ctes("transactions") + """
SELECT from_card_id, time_bucket(INTERVAL 10 MINUTE, created_at) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, created_at) + INTERVAL 10 MINUTE AS window_end,
       COUNT(*) AS transactions, CAST(SUM(amount) AS DECIMAL(30,2)) AS amount
FROM clean_transactions WHERE from_card_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""

"""Cleaning of raw extracts into typed tables.

Each extract has a ``TableSpec`` naming which columns are money, counts, flags, times,
free text (missing-value tokens become NULL) or kept as given. ``clean_table`` applies a
spec as a single projection: one row out per row in, nothing dropped or deduplicated.

Sources without a spec get the load's name rules: the listed measure names are money,
``is_vip``/``is_blocked`` are flags, and names ending in ``_at`` or containing ``date``
are times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import cleaning as rules

# Column names that the load treats as numeric measures (unreadable text becomes 0).
NUMERIC_NAMES = ("amount", "total_balance", "balance", "limit_amount",
                 "total_transactions", "flagged_transactions", "total_amount")
# Column names that the load treats as yes/no flags.
FLAG_NAMES = ("is_vip", "is_blocked")


def is_time_name(name: str) -> bool:
    """The load's time rule: a name ending in '_at' or containing 'date' (case-sensitive)."""
    return name.endswith("_at") or "date" in name


@dataclass(frozen=True)
class TableSpec:
    """How each column of one extract is typed. Unlisted columns pass through."""

    money: tuple[str, ...] = ()
    counts: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    text: tuple[str, ...] = ()
    output: tuple[str, ...] | None = None
    money_type: str = rules.MONEY_TYPE
    flag_missing: bool = True

    def expression(self, name: str) -> Column:
        if name in self.money:
            return rules.money(name, self.money_type)
        if name in self.counts:
            return rules.count_value(name)
        if name in self.flags:
            return rules.flag(name, self.flag_missing)
        if name in self.times:
            return rules.timestamp_value(name)
        if name in self.text:
            return rules.text_value(name)
        return F.col(name)


TABLE_SPECS: dict[str, TableSpec] = {
    "users": TableSpec(money=("total_balance",), flags=("is_vip",), times=("created_at",),
                       text=("name", "email", "phone_number"),
                       output=("id", "name", "email", "phone_number", "total_balance", "is_vip",
                               "created_at")),
    "cards": TableSpec(money=("balance", "limit_amount"), flags=("is_blocked",),
                       times=("created_at",),
                       output=("id", "user_id", "card_number", "card_type", "balance",
                               "limit_amount", "is_blocked", "created_at")),
    "transactions": TableSpec(money=("amount",), times=("created_at",),
                              text=("status", "transaction_type", "description"),
                              output=("id", "from_card_id", "to_card_id", "amount", "status",
                                      "created_at", "transaction_type", "description")),
    "scheduled_payments": TableSpec(money=("amount",), times=("next_payment_date", "created_at"),
                                    text=("frequency", "status"),
                                    output=("id", "card_id", "amount", "frequency",
                                            "next_payment_date", "status", "created_at")),
    "logs": TableSpec(times=("created_at",), text=("event", "message"),
                      output=("id", "transaction_id", "event", "message", "created_at")),
    "reports": TableSpec(money=("total_amount",),
                         counts=("total_transactions", "flagged_transactions"),
                         times=("report_date", "created_at"),
                         output=("id", "report_date", "total_transactions",
                                 "flagged_transactions", "total_amount", "created_at")),
}


def spec_from_names(columns: list[str]) -> TableSpec:
    """The load's name-based rules for a source without a declared spec."""
    return TableSpec(money=tuple(c for c in columns if c in NUMERIC_NAMES),
                     flags=tuple(c for c in columns if c in FLAG_NAMES),
                     times=tuple(c for c in columns if is_time_name(c)
                                 and c not in NUMERIC_NAMES and c not in FLAG_NAMES))


def clean_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply ``spec`` to every present column in one projection."""
    names = list(spec.output) if spec.output else df.columns
    present = [n for n in names if n in df.columns]
    extras = [n for n in df.columns if n not in present] if spec.output is None else []
    return df.select(*[spec.expression(n).alias(n) for n in present + extras])


def clean_users(df: DataFrame) -> DataFrame:
    return clean_table(df, TABLE_SPECS["users"])


def clean_cards(df: DataFrame) -> DataFrame:
    return clean_table(df, TABLE_SPECS["cards"])


def clean_transactions(df: DataFrame) -> DataFrame:
    return clean_table(df, TABLE_SPECS["transactions"])


def clean_scheduled_payments(df: DataFrame) -> DataFrame:
    return clean_table(df, TABLE_SPECS["scheduled_payments"])


def clean_logs(df: DataFrame) -> DataFrame:
    return clean_table(df, TABLE_SPECS["logs"])


def clean_reports(df: DataFrame) -> DataFrame:
    return clean_table(df, TABLE_SPECS["reports"])


CLEANERS = {
    "users": clean_users,
    "cards": clean_cards,
    "transactions": clean_transactions,
    "scheduled_payments": clean_scheduled_payments,
    "logs": clean_logs,
    "reports": clean_reports,
}


def clean_source(df: DataFrame, table_name: str) -> DataFrame:
    """Clean one decoded source by its declared spec, or by the name rules.

    Columns beyond a declared spec pass through under the name rules.
    """
    spec = TABLE_SPECS.get(table_name)
    if spec is None:
        return clean_table(df, spec_from_names(df.columns))
    extra = [c for c in df.columns if c not in spec.output]
    by_name = spec_from_names(extra)
    return df.select(*[spec.expression(n).alias(n) for n in spec.output if n in df.columns],
                     *[by_name.expression(n).alias(n) for n in extra])


def _column_sql(spec: TableSpec, name: str) -> str:
    if name in spec.money:
        return rules.money_sql(name, spec.money_type)
    if name in spec.counts:
        return rules.count_sql(name)
    if name in spec.flags:
        return rules.flag_sql(name)
    if name in spec.times:
        return rules.timestamp_sql(name)
    if name in spec.text:
        return rules.text_sql(name)
    return name


def clean_sql(table: str) -> str:
    """DuckDB SELECT that cleans raw ``table`` by the same spec, for expected results."""
    spec = TABLE_SPECS[table]
    cols = ",\n  ".join(f"{_column_sql(spec, n)} AS {n}" for n in spec.output)
    return f"SELECT\n  {cols}\nFROM {table}"


def clean_ctes(*tables: str) -> str:
    """A WITH clause defining ``clean_<table>`` for each raw table, in DuckDB SQL."""
    return "WITH " + ",\n".join(f"clean_{t} AS (\n{clean_sql(t)}\n)" for t in tables)


# --- column-set coercions ----------------------------------------------------------


def coerce_flags(df: DataFrame, columns=FLAG_NAMES, missing: bool = True) -> DataFrame:
    """Make the present ``columns`` boolean by the flag rule; NULL becomes ``missing``."""
    return df.withColumns({c: rules.flag(c, missing) for c in columns if c in df.columns})


def coerce_numbers(df: DataFrame, columns=NUMERIC_NAMES, fill: int | None = 0,
                   to_type: str = rules.MONEY_TYPE) -> DataFrame:
    """Parse the present ``columns`` to ``to_type``; unreadable or missing becomes ``fill``."""
    return df.withColumns({c: rules.money(c, to_type, fill) for c in columns if c in df.columns})


def parse_numbers(df: DataFrame, columns, to_type: str = rules.MONEY_TYPE) -> DataFrame:
    """Parse the present ``columns`` to ``to_type`` without filling: unreadable is NULL."""
    return coerce_numbers(df, columns, None, to_type)


def coerce_timestamps(df: DataFrame, columns=None, formats: tuple[str, ...] = ()) -> DataFrame:
    """Parse time columns to ``timestamp_ntz``: ISO text first, then each of ``formats``.

    ``columns`` defaults to the name rule (ending in '_at' or containing 'date').
    Text no rule can read becomes NULL.
    """
    names = [c for c in (columns if columns is not None else df.columns)
             if c in df.columns and (columns is not None or is_time_name(c))]

    def parsed(c: str) -> Column:
        tries = [rules.timestamp_value(c)]
        tries += [F.try_to_timestamp(F.col(c), F.lit(fmt)).cast("timestamp_ntz") for fmt in formats]
        return F.coalesce(*tries) if len(tries) > 1 else tries[0]

    return df.withColumns({c: parsed(c) for c in names})


def load_metrics(raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Rows read and rows produced by a cleaning pass, as one row (two count actions).

    The load itself counts both sides with ``observe`` during its single write instead.
    """
    counts = [(raw_df.count(), clean_df.count())]
    return raw_df.sparkSession.createDataFrame(counts, "total_rows bigint, processed_rows bigint")


# --- headers -----------------------------------------------------------------------


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space around column names; cell values are untouched."""
    return df.toDF(*[c.strip() for c in df.columns])


def decode_headers(df: DataFrame, table_id: str, columns: dict[str, str]) -> DataFrame:
    """Rename coded headers '<table_id>-<code>' to their mapped names.

    Headers and codes are compared after trimming, so a padded header still decodes;
    the resulting names are trimmed too. Unmapped headers keep their (trimmed) name and
    unused mappings are ignored. Renaming is positional, so chained mappings such as
    a->b, b->c cannot merge two columns.
    """
    mapping = {f"{table_id.strip()}-{code.strip()}": name.strip()
               for code, name in columns.items() if code is not None and name is not None}
    names = [mapping.get(h.strip(), h.strip()) for h in df.columns]
    duplicates = sorted({n for n in names if names.count(n) > 1})
    if duplicates:
        raise ValueError(f"decoded headers are not unique: {duplicates}")
    return df.toDF(*names)


def encode_headers(df: DataFrame, table_id: str, columns: dict[str, str]) -> DataFrame:
    """Inverse of ``decode_headers``: give each mapped column its coded header."""
    reverse = {name.strip(): f"{table_id}-{code}" for code, name in columns.items()
               if code is not None and name is not None}
    return df.toDF(*[reverse.get(c, c) for c in df.columns])


# --- row numbering -----------------------------------------------------------------


def number_rows_in_file_order(df: DataFrame, file_col: str = "_file", row_col: str = "_row",
                              id_col: str = "id") -> DataFrame:
    """Prepend gap-free ids 1..N in file order: files by name, rows by position in the file.

    ``row_col`` is the row's 0-based index inside its file (the Parquet scan's
    ``_metadata.row_index``). One aggregation counts the rows of each file; a running
    total over that table, one row per file, gives each file's offset, and the id is
    offset + index + 1. No row is sorted; Spark sends the
    offsets to the tasks while they are few.
    """
    sizes = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        file_col,
        F.coalesce(F.sum("_n").over(Window.orderBy(file_col)
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    value_cols = [c for c in df.columns if c not in (file_col, row_col, id_col)]
    return (df.join(offsets, file_col, "inner")
            .select((F.col("_offset") + F.col(row_col) + 1).cast("bigint").alias(id_col),
                    *value_cols))


def ensure_id(df: DataFrame, file_col: str = "_file", row_col: str = "_row",
              id_col: str = "id") -> DataFrame:
    """Give a source without an ``id`` column ids 1..N in file order; else keep its ids."""
    if id_col in df.columns:
        return df.drop(*[c for c in (file_col, row_col) if c in df.columns])
    return number_rows_in_file_order(df, file_col, row_col, id_col)


# The cleaned tables in DuckDB SQL over the raw extracts, for tests.
CLEAN_USERS_SQL = clean_sql("users")
CLEAN_CARDS_SQL = clean_sql("cards")
CLEAN_TRANSACTIONS_SQL = clean_sql("transactions")
CLEAN_SCHEDULED_PAYMENTS_SQL = clean_sql("scheduled_payments")
CLEAN_LOGS_SQL = clean_sql("logs")
CLEAN_REPORTS_SQL = clean_sql("reports")

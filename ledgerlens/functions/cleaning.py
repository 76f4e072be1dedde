"""Column rules that turn extract text into typed values.

Every rule is a per-row built-in expression, so it runs inside whole-stage codegen,
never depends on how the data is split, and lets Catalyst prune and collapse it.

The same rules are also given as DuckDB SQL templates (``*_sql``) so that tests can
state expected results independently of Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"

# Text that the extracts use for a missing value in free-text columns.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")

# An optionally signed decimal number, plain or with an exponent: 12, -3.5, .5, 5., 1e3, 2.5E-2.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A calendar date, alone or followed by a space or 'T' and a time with 0 to 6 fraction digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white-space characters removed around numbers and flags.
SPACE_CHARS = " \t\n\r\f\u000b"


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(SPACE_CHARS))


def parse_number(c: str | Column, to_type: str = MONEY_TYPE) -> Column:
    """Read number text into ``to_type``; anything unreadable or out of range is NULL.

    Decimal targets round half away from zero (``7500.005`` -> ``7500.01``).
    """
    text = strip_space(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(to_type))


def money(c: str | Column, to_type: str = MONEY_TYPE, fill: float | int | None = 0) -> Column:
    """Money rule: parse to a decimal, and replace unreadable or missing text by ``fill``."""
    parsed = parse_number(c, to_type)
    if fill is None:
        return parsed
    return F.coalesce(parsed, F.lit(fill).cast(to_type))


def count_value(c: str | Column, fill: int | None = 0) -> Column:
    """Count rule: read a number at full precision and truncate it toward zero to a bigint.

    ``2.5E6`` -> 2500000, ``0012.5`` -> 12; unreadable, missing or out-of-range -> ``fill``.
    """
    parsed = parse_number(c, "decimal(38,18)").try_cast("bigint")
    if fill is None:
        return parsed
    return F.coalesce(parsed, F.lit(fill).cast("bigint"))


def timestamp_value(c: str | Column) -> Column:
    """Time rule: ISO date or date-time text naming a real calendar time, else NULL.

    A date alone means midnight. Values are zone-less (``timestamp_ntz``).
    """
    text = _col(c)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def flag(c: str | Column, missing: bool = True) -> Column:
    """Flag rule: 'false' in any case and numeric zero are false; other text is true.

    NULL takes ``missing`` (true by default, as the load has always treated it).
    """
    text = strip_space(c)
    is_false = (F.lower(text) == "false") | (parse_number(text, "double") == 0)
    return F.when(_col(c).isNull(), F.lit(missing)).otherwise(~F.coalesce(is_false, F.lit(False)))


def text_value(c: str | Column) -> Column:
    """Free text, unchanged except that the missing-value tokens become NULL."""
    return F.when(_col(c).isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(_col(c))


def status_key(c: str | Column = "status") -> Column:
    """Status for comparisons: trailing spaces removed, lower case; leading spaces kept."""
    return F.lower(F.rtrim(_col(c)))


def is_status(c: str | Column, word: str) -> Column:
    """True when the status means ``word`` (e.g. 'failed'); NULL status gives NULL."""
    return status_key(c) == word


# DuckDB SQL templates of the same rules, for independent expected results in tests.
_SPACE_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _strip_sql(col: str) -> str:
    return f"trim({col}, {_SPACE_SQL})"


def parse_number_sql(col: str, to_type: str = MONEY_TYPE) -> str:
    text = _strip_sql(col)
    return (f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN[1:-2]}') "
            f"THEN TRY_CAST({text} AS {to_type.upper()}) END")


def money_sql(col: str, to_type: str = MONEY_TYPE) -> str:
    return f"COALESCE({parse_number_sql(col, to_type)}, 0)"


def count_sql(col: str) -> str:
    text = _strip_sql(col)
    return (f"COALESCE(TRY_CAST(TRUNC(CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN[1:-2]}') "
            f"THEN TRY_CAST({text} AS DECIMAL(38,18)) END) AS BIGINT), 0)")


def timestamp_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{TIMESTAMP_PATTERN[1:-2]}') "
            f"THEN TRY_CAST({col} AS TIMESTAMP) END")


def flag_sql(col: str) -> str:
    text = _strip_sql(col)
    num = (f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN[1:-2]}') "
           f"THEN TRY_CAST({text} AS DOUBLE) END")
    return (f"CASE WHEN {col} IS NULL THEN TRUE "
            f"WHEN lower({text}) = 'false' OR COALESCE({num} = 0, FALSE) THEN FALSE ELSE TRUE END")


def text_sql(col: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in NULL_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"

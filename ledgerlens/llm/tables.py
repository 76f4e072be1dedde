"""Shared helpers: reading text tables, text functions over Arrow batches, and joins that
stay even when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A key is heavy when it holds more than one row in HEAVY_SHARE. There can be at most
# HEAVY_SHARE such keys in any table, so a list of them is always small.
HEAVY_SHARE = 1000

# Texts are handed to per-text Python code in slices of about this many characters, which
# bounds the memory of a worker whatever the length of an Arrow batch.
SLICE_CHARS = 4_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder: one Parquet file or a folder of part files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_slices(texts: pa.Array, limit: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts of an Arrow array in order, as short lists; null counts as empty.

    A slice ends once it holds ``limit`` characters, so it exceeds that by one text at most.
    """
    part, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        part.append(text)
        size += len(text)
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part


def per_text(make: Callable[[], Callable[[list[str]], pa.Array]], result: pa.DataType,
             schema: str) -> Callable[[Column | str], Column]:
    """A column function that runs Python code over whole texts, in Arrow batches.

    ``make`` is called once per task and returns the function for one slice of texts.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for texts in batches:
            parts = [work(part) for part in text_slices(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], type=result)

    # Marked as not repeatable so that a filter on the result does not run it twice.
    return F.arrow_udf(run, schema).asNondeterministic()


def with_fields(docs: DataFrame, result: Column, fields: list[str],
                holder: str = "_text_result") -> DataFrame:
    """``docs`` with the ``fields`` of the struct column ``result``, replacing equal names."""
    kept = [c for c in docs.columns if c.lower() not in {f.lower() for f in fields}]
    held = docs.withColumn(holder, result)
    return held.select(*[F.col(quoted(c)) for c in kept],
                       *[F.col(holder)[f].alias(f) for f in fields])


def quoted(name: str) -> str:
    """A column name that may hold dots or blanks, as a column reference."""
    return "`" + name.replace("`", "``") + "`"


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with one row per ``key`` in ``groups``, even with heavy keys.

    ``size`` is the column of ``groups`` with each key's number of rows, out of ``total``.
    Heavy keys (at most ``HEAVY_SHARE`` of them) are broadcast, so their rows stay where
    they are; the rest shuffle by key, where no key holds more than that share.
    """
    is_heavy = F.col(size) > F.lit(total / HEAVY_SHARE)
    heavy = F.broadcast(groups.filter(is_heavy))
    light = groups.filter(~is_heavy)
    return (rows.join(heavy, key, "inner")
            .unionByName(rows.join(heavy.select(key), key, "left_anti").join(light, key, "inner")))

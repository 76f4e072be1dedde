"""Exact duplicate texts, found with Bloom filters so that only possible repeats shuffle.

Two passes over the 64-bit hashes of the texts:

1. Tasks fill two bit planes: the bits of every hash seen, and the bits of hashes whose
   bits were all set before. Planes of different tasks merge by segment; bits that two
   tasks both saw count as repeated.
2. A hash with a bit missing in the merged plane of repeats occurs once: its row passes
   straight through. Only the other rows shuffle, and grouping them by their full SHA-256
   settles which are real repeats, so a filter that is too full costs time, never results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import join_groups, quoted
from ledgerlens.sources.workspace import ensure_checkpoint_dir

HASHES_PER_TEXT = 4
BITS_PER_TEXT = 16
MAX_FILTER_BITS = 1 << 31          # 256 MB, the most that is ever sent to a task
TEXTS_PER_BUILDER = 1 << 22
SEGMENT_BYTES = 1 << 20

DECISIONS = ("keep_id", "group_size", "kept", "text_sha256")


def normalised(text: Column | str) -> Column:
    """The text with each run of ASCII white space as one blank; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def filter_bits(texts: int) -> int:
    """Size of the filter for that many texts: a power of two, within fixed bounds."""
    wanted = max(1, texts) * BITS_PER_TEXT
    return int(min(MAX_FILTER_BITS, max(1 << 13, 1 << (wanted - 1).bit_length())))


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Bit positions of each hash, one row per hash (double hashing)."""
    h = hashes.view(np.uint64)
    first, step = h & np.uint64(0xFFFFFFFF), (h >> np.uint64(32)) | np.uint64(1)
    turns = np.arange(HASHES_PER_TEXT, dtype=np.uint64)
    return (first[:, None] + step[:, None] * turns) & np.uint64(bits - 1)


def _test(plane: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether all bits of each row of positions are set."""
    found = (plane[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
    return found.all(axis=1)


def _set(plane: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(plane, (at >> np.uint64(3)).ravel(),
                     (np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)).ravel())


def _build_planes(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            hashes = batch.column(0).to_numpy(zero_copy_only=False)
            # Repeats within a batch, then hashes whose bits earlier batches have set.
            values, counts = np.unique(hashes, return_counts=True)
            at = _positions(values, bits)
            _set(again, at[(counts > 1) | _test(seen, at)])
            _set(seen, at)
        for start in range(0, len(seen), SEGMENT_BYTES):
            part = seen[start:start + SEGMENT_BYTES]
            if part.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([start // SEGMENT_BYTES], pa.int32()), pa.array([part.tobytes()]),
                     pa.array([again[start:start + SEGMENT_BYTES].tobytes()])],
                    names=["segment", "seen", "again"])
    return build


def _merge_planes(parts: pa.Table) -> pa.Table:
    seen = again = None
    for one, more in zip(parts.column("seen"), parts.column("again")):
        s, a = (np.frombuffer(x.as_py(), np.uint8) for x in (one, more))
        seen, again = (s, a) if seen is None else (seen | s, again | a | (seen & s))
    return pa.table({"segment": parts.column("segment")[:1], "again": [again.tobytes()]})


def repeated_plane(hashes: DataFrame, column: str, total: int) -> np.ndarray:
    """The merged bit plane of hashes that may occur more than once.

    Its size is bounded by ``MAX_FILTER_BITS`` and is all that reaches the driver.
    """
    bits = filter_bits(total)
    builders = max(1, -(-total // TEXTS_PER_BUILDER))
    planes = (hashes.select(column).coalesce(builders)
              .mapInArrow(_build_planes(bits), "segment int, seen binary, again binary"))
    merged = planes.groupBy("segment").applyInArrow(_merge_planes, "segment int, again binary")
    plane = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        start = row.segment * SEGMENT_BYTES
        plane[start:start + len(row.again)] = np.frombuffer(row.again, np.uint8)
    return plane


def may_repeat(docs: DataFrame, plane: np.ndarray) -> Callable[[str], Column]:
    """A column function: whether a hash may occur more than once, by the filter."""
    shared = docs.sparkSession.sparkContext.broadcast(plane)

    def test(hashes: pa.Array) -> pa.Array:
        at = _positions(hashes.to_numpy(zero_copy_only=False), len(shared.value) * 8)
        return pa.array(_test(shared.value, at))

    return F.arrow_udf(test, "boolean").asNondeterministic()


def repeated_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, the row that stays of all rows with an equal text.

    Returns ``id_col``, ``keep_id`` (smallest id of the group; null if it has none),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text). Exactly one row of
    a group is kept, also when rows repeat an id or have none. Null texts equal empty ones.
    An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    digests = (docs.select(F.col(quoted(id_col)).alias("id"),
                           F.sha2(normalised(F.col(quoted(text_col))), 256).alias("sha"))
               .withColumn("hash", F.xxhash64("sha"))
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    total = digests.count()
    marked = digests.withColumn(
        "repeats", may_repeat(docs, repeated_plane(digests, "hash", total))("hash")).checkpoint()
    single = marked.filter(~F.col("repeats")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "sha")
    suspects = marked.filter("repeats").select("id", "sha", "row")
    order = F.struct(F.col("id").isNull(), "id", "row")
    groups = (suspects.groupBy("sha")
              .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size")).checkpoint())
    settled = join_groups(suspects, groups, "sha", "group_size", total).select(
        "id", F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "sha")
    return single.unionByName(settled).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept",
        F.col("sha").alias("text_sha256"))


def drop_repeated_texts(docs: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the smallest id.

    Rows whose text the filter has seen once are passed on without a shuffle; the others
    are reduced within their task before they shuffle. Columns and their order stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    columns = [F.col(quoted(c)) for c in docs.columns]
    row = docs.select(F.struct(*columns).alias("doc"),
                      F.sha2(normalised(F.col(quoted(text_col))), 256).alias("sha"))
    hashed = row.withColumn("hash", F.xxhash64("sha"))
    hashes = hashed.select("hash").checkpoint()
    marked = hashed.withColumn(
        "repeats", may_repeat(docs, repeated_plane(hashes, "hash", hashes.count()))("hash"))
    key = F.col("doc")[id_col]
    first = (marked.filter("repeats").groupBy("sha")
             .agg(F.min_by("doc", F.struct(key.isNull(), key)).alias("doc")).select("doc"))
    return marked.filter(~F.col("repeats")).select("doc").unionByName(first).select("doc.*")

"""Near-duplicate texts by SimHash: 64-bit fingerprints that differ in a few bits.

Fingerprints are compared exactly, in tiles: one numpy exclusive-or and bit count for all
pairs of two tiles. Tiles are ordered by population count, and tile pairs whose counts lie
further apart than the allowed distance are skipped, since a bit can change it by one only.

To keep the number of tiles that meet from growing with the square of the table, the bits
are split into blocks. Fingerprints within distance d agree on all but d of the blocks, so
only those meet that share some choice of the remaining blocks. More fingerprints get more
blocks; whatever their number, no pair is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import join_groups, per_text, quoted
from ledgerlens.operators.graph import connected_components
from ledgerlens.sources.workspace import ensure_checkpoint_dir

WORDS_PER_SHINGLE = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE = 512                          # fingerprints a side: 2 MB of differences at a time
MEET = 2000                         # about so many fingerprints should share a choice of blocks
LARGE_GROUP = 20_000                # larger groups are split over several tasks
ROWS_PER_TASK = 200_000
SHINGLES_AT_ONCE = 100_000


def shingle_hashes(text: str, width: int = WORDS_PER_SHINGLE) -> list[int]:
    """XXH64 of each run of ``width`` words; of the whole sequence if there are fewer.

    ASCII capitals count as lower case, and words are split at ASCII white space.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= width:
        return [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes)
    starts = (ends - sizes)[:len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[width - 1:] - 1).tolist())]


def fingerprint_of(hashes: list[int]) -> int:
    """The bits that are set in more than half of the hashes; zero without any."""
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = np.array(hashes[start:start + SHINGLES_AT_ONCE], ">u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, width: int = WORDS_PER_SHINGLE) -> Column:
    """SimHash of a whole text as a signed 64-bit integer. Null counts as an empty text."""
    def make() -> Callable[[list[str]], pa.Array]:
        return lambda texts: pa.array(np.array(
            [fingerprint_of(shingle_hashes(t, width)) for t in texts], np.uint64).view(np.int64))
    return per_text(make, pa.int64(), "long")(text)


def block_choices(count: int, distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` agree under at least one of them.

    Takes the fewest blocks with which about ``MEET`` of ``count`` fingerprints, or fewer,
    agree under a mask by chance.
    """
    for blocks in range(distance + 1, 2 * distance + 3):
        edges = [round(64 * i / blocks) for i in range(blocks + 1)]
        masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
        shared = 64 * (blocks - distance) / blocks
        if count / 2 ** shared <= MEET:
            break
    return [sum(chosen) for chosen in combinations(masks, blocks - distance)]


def _close_pairs(prints: np.ndarray, distance: int) -> np.ndarray:
    """A label per fingerprint, equal for all that are linked by steps within ``distance``.

    ``prints`` is ordered by population count.
    """
    label = np.arange(len(prints))
    counts = np.bitwise_count(prints).astype(np.int16)
    for a in range(0, len(prints), TILE):
        rows, most = prints[a:a + TILE], counts[min(a + TILE, len(prints)) - 1]
        for b in range(a, len(prints), TILE):
            if counts[b] - most > distance:
                break
            differ = np.bitwise_count(rows[:, None] ^ prints[None, b:b + TILE])
            i, j = np.nonzero(differ <= distance)
            i, j = i + a, j + b
            while len(i):
                # Hook the larger label of each link to the smaller, then shorten all chains.
                x, y = label[i], label[j]
                apart = x != y
                i, j, x, y = i[apart], j[apart], x[apart], y[apart]
                np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
                while not np.array_equal(shorter := label[label], label):
                    label = shorter
    return label


def _link_group(distance: int) -> Callable[[pa.Table], pa.Table]:
    def link(rows: pa.Table) -> pa.Table:
        mask, part, low, high, print_, node = (rows.column(c).to_numpy() for c in
                                               ("mask", "part", "low", "high", "print", "node"))
        prints = print_.view(np.uint64)
        order = np.lexsort((np.bitwise_count(prints), high, low, part, mask))
        keys = np.stack([mask, part, low, high])[:, order]
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        left, right = [], []
        for start, end in zip(starts, np.append(starts[1:], len(order))):
            if end - start > 1:
                own = order[start:end]
                label = _close_pairs(prints[own], distance)
                linked = np.flatnonzero(label != np.arange(len(own)))
                left.append(node[own[label[linked]]])
                right.append(node[own[linked]])
        return pa.table({"src": np.concatenate([np.empty(0, np.int64), *left]),
                         "dst": np.concatenate([np.empty(0, np.int64), *right])})
    return link


def fingerprint_links(prints: DataFrame, count: int, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``src``, ``dst``) that connect all fingerprints within ``distance``.

    ``prints`` has each ``print`` once, with the ``node`` that stands for it; ``count`` is
    their number. Groups of close fingerprints are linked as trees, not pair by pair.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in block_choices(count, distance)]
    choice = F.explode(F.array(*[F.struct(F.lit(n).alias("mask"), F.lit(m).alias("bits"))
                                 for n, m in enumerate(masks)])).alias("choice")
    keyed = prints.select("print", "node", choice).select(
        "print", "node", F.col("choice.mask").alias("mask"),
        F.col("print").bitwiseAND(F.col("choice.bits")).alias("part"))
    # A large group is dealt into lanes, and every two lanes meet in a task of their own.
    large = (keyed.groupBy("mask", "part").count().filter(F.col("count") > LARGE_GROUP)
             .select("mask", "part", F.ceil(F.col("count") / LARGE_GROUP).cast("int").alias("lanes")))
    lane = F.pmod(F.xxhash64("print"), F.col("lanes")).cast("int")
    dealt = (keyed.join(large, ["mask", "part"], "left").na.fill(1, ["lanes"])
             .withColumn("lane", lane)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
             .select("mask", "part", F.least("lane", "other").alias("low"),
                     F.greatest("lane", "other").alias("high"), "print", "node"))
    tasks = max(1, -(-count * len(masks) // ROWS_PER_TASK))
    task = F.pmod(F.xxhash64("mask", "part", "low", "high"), F.lit(max(tasks, 8)))
    return (dealt.groupBy(task.alias("task"))
            .applyInArrow(_link_group(distance), "src long, dst long"))


def _with_components(marked: DataFrame, distance: int) -> DataFrame:
    """``marked`` (``id``, ``print`` and others; checkpointed) with ``component_id``."""
    prints = (marked.groupBy("print").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("size"))
              .checkpoint())
    known = prints.filter(F.col("node").isNotNull())
    links = fingerprint_links(known, known.count(), distance).checkpoint()
    linked = links.select(F.col("src").alias("id")).union(links.select("dst"))
    groups = connected_components(linked, links).withColumnRenamed("id", "node")
    components = prints.join(groups, "node", "left").select(
        "print", "size", F.coalesce("component_id", "node").alias("component_id")).checkpoint()
    return join_groups(marked, components, "print", "size", marked.count())


def near_duplicates(docs: DataFrame, width: int = WORDS_PER_SHINGLE,
                    distance: int = MAX_DISTANCE, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every row of ``docs``.

    Returns ``id_col``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id that links of at most ``distance`` bits lead to. Texts without a word share
    the fingerprint zero. Rows without an id take part under the ids of the others; a group
    without any id has a null ``component_id``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(quoted(id_col)).alias("id"),
                         fingerprint(F.col(quoted(text_col)), width).alias("print")).checkpoint()
    return _with_components(marked, distance).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = WORDS_PER_SHINGLE,
                         distance: int = MAX_DISTANCE, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Rows are told apart by a number of their own, so ids may repeat or be missing; a row
    without an id stays only if its group has no id. Columns and their order stay as well.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Checkpointed, since the numbers could differ when the rows are computed again.
    numbered = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("doc"),
                           F.monotonically_increasing_id().alias("row")).checkpoint()
    marked = numbered.select(F.col("row").alias("id"), F.col("doc")[id_col].alias("key"),
                             fingerprint(F.col("doc")[text_col], width).alias("print")).checkpoint()
    rows = _with_components(marked, distance).select("component_id", "id", "key")
    order = F.struct(F.col("key").isNull(), "key", "id")
    groups = (rows.groupBy("component_id")
              .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
              .filter(F.col("group_size") > 1).checkpoint())
    dropped = (join_groups(rows, groups, "component_id", "group_size", marked.count())
               .filter(F.col("id") != F.col("first.id")).select(F.col("id").alias("row")))
    return numbered.join(dropped, "row", "left_anti").select("doc.*")

"""Phrases whose words occur together more often than chance, found by Toivonen's method.

A sample of the documents proposes phrases: those that occur there often enough to be worth a
look. One pass over all documents then counts every proposed phrase and the border around them:
phrases that were not proposed although both their longest parts were. A frequent phrase outside
both would have a frequent part in the border. So if no phrase of the border is frequent, none
was missed.

The border is large, so its phrases are counted by short keys instead of their texts. If some of
them are frequent, a second pass counts these by text, and with them all phrases that hold a
missed one and are made of frequent parts otherwise. That closes the search, since a frequent
phrase that the first pass left out must hold a missed one.

Tasks know phrases by tables of bits of fixed size. A phrase that shares its bit with another
may be counted needlessly, which costs time but changes no result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import quoted, text_slices
from ledgerlens.sources.workspace import new_workspace

UNKNOWN_LANGUAGE = "und"
SAMPLE_SHARE = 1 / 8
# A phrase is proposed at this share of the count to expect in the sample, so that few are missed.
CAUTION = 1 / 4
# Bits that mark the proposed phrases (16 MB in each worker).
BITS = 1 << 27
# Characters counted at a time, which bounds a worker's memory; longer texts are counted alone.
PART_CHARS = 1_500_000

_ENDS, _GAPS = b".,;:!?\n\x0b\x0c\r", b" \t"
# Lower-cases A-Z, turns ends of pieces into line breaks and gaps between words into blanks.
_BYTES = bytes(10 if b in _ENDS else 32 if b in _GAPS else b + 32 if 65 <= b <= 90 else b
               for b in range(256))


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Spreads the differences between 64-bit keys over all their bits."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(64 * len(bits) - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


class _Tables:
    """Tables of bits on their way to the tasks: compressed, since most of them is empty."""

    def __init__(self, *tables: np.ndarray):
        self.packed = [zlib.compress(t.tobytes(), 1) for t in tables]
        self._tables: list[np.ndarray] = []

    def unpacked(self) -> list[np.ndarray]:
        """The tables; each worker unpacks them once."""
        self._tables = self._tables or [np.frombuffer(zlib.decompress(p), np.uint64) for p in self.packed]
        return self._tables


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray]:
    """The words of some texts in order, each as its place in a list of the different words.

    Also returns the number of the piece that each word stands in, the list itself and a key
    for every word in it.
    """
    codes = np.frombuffer("\n".join(texts).encode().translate(_BYTES), np.uint8)
    inside = (codes != 32) & (codes != 10)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), [], np.zeros(0, np.uint64)
    piece = np.cumsum(codes == 10)[starts]
    # Without the gaps, each word ends where the next one starts.
    letters = codes[inside]
    edges = np.append(np.flatnonzero(first[inside]), len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(edges), pa.py_buffer(letters)]).dictionary_encode()
    names = words.dictionary.to_pylist()
    lengths = pc.binary_length(words.dictionary).to_numpy().astype(np.int64)
    offsets = np.cumsum(lengths) - lengths
    # A key sums the letters, each mixed with its place in the word.
    place = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
    mixed = _mixed((place.astype(np.uint64) << np.uint64(8)) + np.frombuffer(b"".join(names), np.uint8)
                   + np.uint64(1))
    return (words.indices.to_numpy().astype(np.int64), piece, [n.decode() for n in names],
            np.add.reduceat(mixed, offsets))


def count_phrases(texts: list[str], lang: str, lengths: range, known: np.ndarray,
                  missed: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, list[str | None]]]:
    """Keys, counts and texts of single words and of phrases whose longest parts are ``known``.

    Phrases that are not known themselves come without text. With ``missed``, parts may also
    hold a missed phrase, and only phrases that do so are returned, with their texts.
    """
    word, piece, names, keys = words_of(texts)
    if not len(word):
        return
    seed = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))
    word_keys = keys = _mixed(keys ^ seed)
    # Where phrases of the current length start, and which phrase it is there.
    at = np.arange(len(word))
    phrase, holds_missed = word, np.zeros(len(names), bool)
    for length in range(1, lengths.stop):
        wanted = _marked(known, keys)
        returned = np.ones(len(keys), bool)
        if missed is not None:
            returned = holds_missed = holds_missed | _marked(missed, keys)
            wanted |= holds_missed
        if length in lengths:
            start = np.empty(len(keys), np.int64)
            start[phrase] = at
            start[~wanted] = -1
            yield keys[returned], np.bincount(phrase)[returned], [
                " ".join([names[w] for w in word[i:i + length].tolist()]) if i >= 0 else None
                for i in start[returned].tolist()]
        here = np.full(len(word) + 1, -1)
        here[at] = phrase
        at = at[(at + length < len(word)) & wanted[phrase]]
        at = at[piece[at] == piece[at + length]]
        at = at[here[at + 1] >= 0]
        at = at[wanted[here[at + 1]]]
        if not len(at):
            return
        phrase, different = pd.factorize(here[at] * len(names) + word[at + length])
        head, last = different // len(names), different % len(names)
        tail = np.empty(len(different), np.int64)
        tail[phrase] = here[at + 1]
        holds_missed = holds_missed[head] | holds_missed[tail]
        keys = _mixed(keys[head] * np.uint64(3) + word_keys[last])


def _frequent(docs: DataFrame, least: int, lengths: range, known: np.ndarray,
              missed: np.ndarray | None = None) -> DataFrame:
    """What ``count_phrases`` counts at least ``least`` times in ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(_Tables(known, *([] if missed is None else [missed])))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"]
            for lang in langs.unique().to_pylist():
                for texts in text_slices(batch["text"].filter(pc.equal(langs, lang)), PART_CHARS):
                    for keys, totals, phrases in count_phrases(texts, lang, lengths, *shared.value.unpacked()):
                        phrases = pa.array(phrases, pa.string())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys.view(np.int64)), pa.array(totals), phrases,
                             pc.if_else(phrases.is_valid(), lang, None)], names=["key", "total", "phrase", "lang"])

    return (docs.mapInArrow(count, "key bigint, total bigint, phrase string, lang string")
            .groupBy("key", "phrase", "lang").agg(F.sum("total").alias("total")).filter(F.col("total") >= least))


def _bits(phrases: DataFrame) -> np.ndarray:
    """The table of bits for the keys of ``phrases``.

    No more rows than the table has numbers reach the driver.
    """
    place = F.col("key").bitwiseAND(F.lit(BITS - 1))
    rows = (phrases.select(F.shiftright(place, 6).alias("at"),
                           F.expr("shiftleft(1L, CAST(key & 63 AS INT))").alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("bit")).toArrow())
    bits = np.zeros(BITS // 64, np.uint64)
    bits[rows["at"].to_numpy()] = rows["bit"].to_numpy().view(np.uint64)
    return bits


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, text_col: str = "text",
                     lang_col: str = "lang", sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times in their language.

    Returns ``lang``, ``words`` (how many), ``phrase`` (words joined by blanks) and ``total``,
    all exact. A-Z counts as lower case. Phrases don't reach across ``.,;:!?`` or line breaks.
    Null texts are empty and null languages ``und``. The sample only decides how much is counted,
    not the result.
    """
    spark = docs.sparkSession
    ws = new_workspace(spark)
    texts = docs.select(F.coalesce(F.col(quoted(lang_col)), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col(quoted(text_col)), F.lit("")).alias("text"))
    texts.filter(F.rand(1) < sample_share).write.parquet(ws.table_dir("sample"))
    sample = spark.read.parquet(ws.table_dir("sample"))
    proposed = np.zeros(BITS // 64, np.uint64)
    for length in range(1, longest):
        proposed |= _bits(_frequent(sample, max(2, int(least * sample_share * CAUTION)),
                                    range(length, length + 1), proposed))
    lengths = range(1, longest + 1)
    _frequent(texts, least, lengths, proposed).write.parquet(ws.table_dir("counted"))
    counted = spark.read.parquet(ws.table_dir("counted"))
    found, missed = counted.filter("phrase IS NOT NULL"), _bits(counted.filter("phrase IS NULL"))
    if missed.any():
        _frequent(texts, least, lengths, _bits(counted), missed).write.parquet(ws.table_dir("missed"))
        # A phrase may come twice if it shares its bit with another, with equal counts.
        found = found.unionByName(spark.read.parquet(ws.table_dir("missed"))).distinct()
    return found.select("lang", F.size(F.split("phrase", " ")).alias("words"), "phrase", "total")


def count_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The number of words of each language, as ``lang`` and ``n``."""
    words = F.regexp_count(F.col(quoted(text_col)), F.lit(r"[^ \t.,;:!?\n\x0B\f\r]+"))
    return (docs.groupBy(F.coalesce(F.col(quoted(lang_col)), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
            .agg(F.sum(F.coalesce(words, F.lit(0)).cast("bigint")).alias("n")))


def score_phrases(frequent: DataFrame, sizes: DataFrame) -> DataFrame:
    """Scores the phrases of two and more words among ``frequent`` by their weakest cut.

    ``sizes`` has the number of words of each language, as ``count_words`` returns it.

    Cut in two, a phrase that occurs a times out of n words has parts that occur l and r times,
    and the score a * n / (l * r), in thousandths, rounded down. The lowest one counts, and the
    first cut among equals. Leaves out phrases that never occur outside one longer phrase of
    ``frequent``.
    """
    counts = frequent.select("lang", "phrase", "total")
    phrases = (frequent.filter("words > 1")
               .select("lang", "phrase", "words", F.col("total").alias("a"), F.split("phrase", " ").alias("w")))
    # A longer phrase never occurs more often, so one that occurs as often covers its parts.
    parts = phrases.filter("words > 2").select("lang", "a", F.explode(F.array(
        F.array_join(F.slice("w", F.lit(1), F.col("words") - 1), " "),
        F.array_join(F.slice("w", F.lit(2), F.col("words") - 1), " "))).alias("phrase"))
    open_phrases = phrases.join(parts, ["lang", "phrase", "a"], "left_anti")
    cuts = (open_phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k",
                    F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("first"),
                    F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("rest")))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("total").alias("l")),
                        ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("total").alias("r")),
                    ["lang", "rest"])
              .join(sizes, "lang")
              .withColumn("score", F.expr("""(1000 * CAST(a AS DECIMAL(19)) * CAST(n AS DECIMAL(19)))
                                             DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))""")))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_phrases(scored: DataFrame, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language, ranked from 1.

    Each language is first cut down in parts, so that no task ranks all its phrases.
    """
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    parts = 1 + int((scored.count() / most) ** 0.5)
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    ahead = scored.withColumn("_place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    return (ahead.filter(F.col("_place") <= most)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
            .filter(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))

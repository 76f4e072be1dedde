"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Features are hashed n-grams of one to three characters of the lower-cased text, weighted
by their share of the text's n-grams times their inverse document frequency. The document
frequencies cover all texts that may be learned from; the weights are fitted on a bounded
sample by follow-the-regularised-leader with an elastic-net penalty, which leaves most of
them at zero. A temperature fitted on held-back texts calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.samples import labelled_sample
from ledgerlens.llm.tables import per_text, quoted, text_slices, with_fields

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 1000
# N-grams are computed for this many characters at a time, whatever the text's length.
BLOCK_CHARS = 1 << 20


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all character n-grams of a text, in blocks of bounded size."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    for start in range(0, len(codes), BLOCK_CHARS):
        block = codes[start:start + BLOCK_CHARS + max(ORDERS) - 1]
        own = min(BLOCK_CHARS, len(codes) - start)
        mixed = np.zeros(len(block), np.uint32)
        for order in ORDERS:
            # Each turn appends the next character to every n-gram of the turn before.
            mixed = (mixed[:len(block) - order + 1] * np.uint32(0x9E3779B1)
                     + block[order - 1:] + np.uint32(order))
            if len(mixed):
                spread = mixed * np.uint32(0x85EBCA6B)
                yield (spread[:own] >> np.uint32(16)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray        # buckets x languages, inverse document frequency included
    bias: np.ndarray
    temperature: float

    def scores(self, text: str) -> np.ndarray:
        """Probability of each language."""
        total, count = np.zeros(len(self.languages)), 0
        for buckets in ngram_buckets(text):
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
            count += len(buckets)
        z = (self.bias + total / max(count, 1)) / self.temperature
        e = np.exp(z - z.max())
        return e / e.sum()


def document_frequencies(texts: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """Number of texts that hold each n-gram bucket, and the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for part in text_slices(batch.column(0)):
                for text in part:
                    here = np.zeros(BUCKETS, bool)
                    for buckets in ngram_buckets(text):
                        here[buckets] = True
                    found += here
                    rows += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)),
                                          pa.array(np.append(found[at], rows))],
                                         names=["bucket", "texts"])

    sums = (texts.select(F.col(quoted(text_col))).mapInArrow(count, "bucket long, texts long")
            .groupBy("bucket").agg(F.sum("texts").alias("texts")))
    frequency, total = np.zeros(BUCKETS, np.int64), 0
    for bucket, n in sums.collect():        # one row per bucket at most
        if bucket < 0:
            total = n
        else:
            frequency[bucket] = n
    return frequency, total


class _Leader:
    """Follow-the-regularised-leader (proximal) for multinomial logistic regression."""

    def __init__(self, classes: int, rate: float = 0.5, beta: float = 1.0,
                 l1: float = 2e-4, l2: float = 1e-4):
        self.z = np.zeros((BUCKETS + 1, classes))
        self.n = np.zeros((BUCKETS + 1, classes))
        self.rate, self.beta, self.l1, self.l2 = rate, beta, l1, l2

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, at: np.ndarray, x: np.ndarray, target: int) -> None:
        w = self.weights(at)
        logits = x @ w
        p = np.exp(logits - logits.max())
        p /= p.sum()
        p[target] -= 1
        g = x[:, None] * p
        before = self.n[at]
        after = before + g * g
        self.z[at] += g - (np.sqrt(after) - np.sqrt(before)) / self.rate * w
        self.n[at] = after


def _temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """The temperature with the least log loss, by search on a fine grid of factors."""
    def loss(t: float) -> float:
        z = logits / t
        z = z - z.max(axis=1, keepdims=True)
        return float((np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), targets]).mean())
    return min(np.geomspace(0.02, 20, 200), key=loss)


def fit_language_model(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id",
                       text_col: str = "text", per_language: int = TEXTS_PER_LANGUAGE,
                       passes: int = 3) -> LanguageModel | None:
    """Fit a model on ``docs``, using at most ``per_language`` texts of each language.

    Texts without a language count toward the document frequencies only. Gives None if no
    text has one.
    """
    sample = labelled_sample(docs, docs.select(id_col, lang_col), lang_col, per_language,
                             id_col, text_col)
    if not sample.texts:
        return None
    frequency, total = document_frequencies(docs, text_col)
    idf = np.log((1 + total) / (1 + frequency)) + 0.1
    languages = sorted(sample.totals)
    targets = np.array([languages.index(label) for label in sample.labels])

    # One row per text: its buckets with their weights, and a last feature for the bias.
    rows = []
    for text in sample.texts:
        counts = np.zeros(BUCKETS)
        for buckets in ngram_buckets(text):
            counts += np.bincount(buckets, minlength=BUCKETS)
        at = np.flatnonzero(counts)
        x = counts[at] / max(counts.sum(), 1) * idf[at] * 30
        rows.append((np.append(at, BUCKETS), np.append(x, 1.0)))
    held = np.arange(len(rows)) % 5 == 4 if len(rows) >= 50 else np.ones(len(rows), bool)
    learned = np.flatnonzero(~held) if len(rows) >= 50 else np.arange(len(rows))
    leader = _Leader(len(languages))
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(learned):
            leader.learn(*rows[i], targets[i])
    weights = leader.weights(slice(None))
    logits = np.array([x @ weights[at] for (at, x), h in zip(rows, held) if h])
    return LanguageModel(languages, (weights[:-1] * idf[:, None] * 30).astype(np.float32),
                         weights[-1], _temperature(logits, targets[held]))


def detect_language(docs: DataFrame, model: LanguageModel | None,
                    text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``, from the whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text if there
    is no model. Equal texts get equal results; equal probabilities go to the language that
    comes first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    def make() -> Callable[[list[str]], pa.Array]:
        fitted = shared.value

        def one(text: str) -> dict:
            if fitted is None or not any(map(str.isalpha, text)):
                return {"lang_pred": UNDETERMINED, "score": 0.0}
            p = fitted.scores(text)
            best = int(p.argmax())
            return {"lang_pred": fitted.languages[best], "score": float(p[best])}

        return lambda texts: pa.array([one(t) for t in texts], type=kind)

    found = per_text(make, kind, "lang_pred string, score double")
    return with_fields(docs, found(F.col(quoted(text_col))), ["lang_pred", "score"])

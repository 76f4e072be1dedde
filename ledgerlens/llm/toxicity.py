"""Toxic text by multiple-instance learning: labels name documents, scores name sentences.

A document is toxic if at least one of its sentences is. Each sentence gets a probability
from a logistic model over its words, and a document's probability is their noisy-or:
one minus the product of the sentences' chances to be harmless. The model is trained from
document labels alone and then points out the sentences at fault.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.quality import logistic_fit
from ledgerlens.llm.samples import LabelledSample, labelled_sample
from ledgerlens.llm.tables import per_text, quoted, with_fields

TEXTS_PER_LABEL = 2000
# Least evidence (twice the log-likelihood ratio) that a word occurs more in toxic texts.
LEAST_EVIDENCE = 18.0
TOXIC = 0.7
# Besides whole words, their beginnings of these lengths (in bytes) are features, so that
# forms of a word never seen in training still count.
BEGINNINGS = (4, 5, 6)
SENTENCE = re.compile(rb"[^.!?\n]+")
# ASCII capitals to lower case, other ASCII that is no letter or digit to a blank.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32
              for c in range(256))


def sentences(text: str) -> Iterator[tuple[int, int, list[bytes]]]:
    """Start and end (in UTF-8 bytes) and the lower-cased words of each sentence."""
    raw = text.encode("utf-8", "replace")
    folded = raw.translate(_FOLD)
    for found in SENTENCE.finditer(raw):
        words = folded[found.start():found.end()].split()
        if words:
            yield found.start(), found.end(), words


def features(words: list[bytes]) -> set[bytes]:
    """The distinct words of a sentence and their beginnings."""
    distinct = set(words)
    return distinct.union(*({w[:n] for w in distinct} for n in BEGINNINGS))


@dataclass(frozen=True)
class ToxicityModel:
    words: dict[bytes, float]      # weight of each feature that has one
    bias: float                    # log-odds of a sentence without such words
    slope: float                   # calibration of the document's log-odds
    offset: float

    def sentence_odds(self, words: list[bytes]) -> float:
        """Log-odds that a sentence is toxic; each distinct feature counts once."""
        known = self.words.keys() & features(words)
        return self.bias + sum(self.words[w] for w in sorted(known))

    def score(self, text: str, at_fault: float = 0.5) -> tuple[float, list[dict]]:
        """Probability that the text is toxic, and the sentences that make it so."""
        harmless, found, raw = 0.0, [], None
        for start, end, words in sentences(text):
            odds = self.sentence_odds(words)
            harmless -= np.logaddexp(0.0, odds)
            if odds > np.log(at_fault / (1 - at_fault)):
                raw = raw or text.encode("utf-8", "replace")
                found.append({"start": len(raw[:start].decode("utf-8", "replace")),
                              "sentence": raw[start:end].decode("utf-8", "replace"),
                              "score": float(1 / (1 + np.exp(-odds)))})
        odds = self.slope * document_odds(harmless) + self.offset
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500)))), found


def document_odds(harmless: np.ndarray | float) -> np.ndarray | float:
    """Log-odds of a noisy-or, from the log of the chance that no sentence is toxic."""
    harmless = np.minimum(harmless, -1e-12)
    return np.log(-np.expm1(harmless)) - harmless


def telling_words(texts: list[str], y: np.ndarray) -> list[bytes]:
    """Features that occur in toxic texts clearly more often than by chance, in order."""
    in_all, in_toxic = Counter(), Counter()
    for text, toxic in zip(texts, y):
        held = features([w for _, _, words in sentences(text) for w in words])
        in_all.update(held)
        if toxic:
            in_toxic.update(held)
    share, found = y.mean(), []
    for word, toxic in in_toxic.items():
        n = in_all[word]
        clean = n - toxic
        evidence = 2 * (toxic * np.log(toxic / (n * share))
                        + (clean * np.log(clean / (n * (1 - share))) if clean else 0.0))
        if toxic > n * share and evidence >= LEAST_EVIDENCE:
            found.append(word)
    return sorted(found)


def fit_toxicity_model(sample: LabelledSample, steps: int = 400, rate: float = 1.0,
                       l1: float = 1e-4) -> ToxicityModel | None:
    """Fit on texts labelled 1 (toxic) and 0. Gives None unless both labels occur."""
    if set(sample.labels) != {0, 1}:
        return None
    y = np.array(sample.labels)
    known = {w: i for i, w in enumerate(telling_words(sample.texts, y))}

    # Flat lists: the text of each sentence, and the (sentence, word) pairs.
    text_of, pair_sentence, pair_word = [], [], []
    for i, text in enumerate(sample.texts):
        for _, _, words in sentences(text):
            here = [known[w] for w in sorted(known.keys() & features(words))]
            pair_sentence += [len(text_of)] * len(here)
            pair_word += here
            text_of.append(i)
    text_of, pair_sentence, pair_word = (np.array(x, np.int64)
                                         for x in (text_of, pair_sentence, pair_word))
    # Both labels count alike in training; the calibration restores their true shares.
    weight = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())

    theta, bias = np.zeros(len(known)), -4.0
    past, past_bias = np.full(len(known), 1e-12), 1e-12
    for _ in range(steps):
        odds = bias + np.bincount(pair_sentence, theta[pair_word], len(text_of))
        p = 1 / (1 + np.exp(-odds))
        harmless = np.minimum(np.bincount(text_of, -np.logaddexp(0, odds), len(y)), -1e-9)
        # Slope of the log loss in each sentence's log-odds: its own probability, and for
        # toxic texts its share of the blame.
        blame = np.where(y == 1, -np.exp(harmless) / -np.expm1(harmless), 1.0) * weight
        g = blame[text_of] * p
        slope = np.bincount(pair_word, g[pair_sentence], len(known))
        past += slope ** 2
        past_bias += g.sum() ** 2
        step = rate / np.sqrt(past)
        theta = theta - step * slope
        theta = np.sign(theta) * np.maximum(np.abs(theta) - step * l1, 0)
        bias -= rate / np.sqrt(past_bias) * g.sum()
    odds = bias + np.bincount(pair_sentence, theta[pair_word], len(text_of))
    harmless = np.bincount(text_of, -np.logaddexp(0, odds), len(y))
    slope, offset = logistic_fit(document_odds(harmless), y, np.array(sample.weights()),
                                 penalty=1e-5)
    return ToxicityModel({w: float(theta[i]) for w, i in known.items() if theta[i]}, float(bias),
                         max(slope, 0.0), offset)


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                   per_label: int = TEXTS_PER_LABEL, id_col: str = "doc_id",
                   text_col: str = "text") -> ToxicityModel | None:
    """Fit a model on at most ``per_label`` texts of ``docs`` for each label in ``labels``."""
    return fit_toxicity_model(labelled_sample(docs, labels, label, per_label, id_col, text_col))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None,
                   text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, ``predicted`` (1 from 0.7) and ``toxic_sentences``.

    Each sentence at fault comes with its start (in characters), text and own score. Null
    counts as an empty text, which has no sentence. Without a model every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("score", pa.float64()), ("toxic_sentences", pa.list_(pa.struct(
        [("start", pa.int64()), ("sentence", pa.string()), ("score", pa.float64())])))])

    def make() -> Callable[[list[str]], pa.Array]:
        fitted = shared.value

        def one(text: str) -> dict:
            score, found = fitted.score(text) if fitted else (0.0, [])
            return {"score": score, "toxic_sentences": found}

        return lambda texts: pa.array([one(t) for t in texts], type=kind)

    found = per_text(make, kind, "score double, toxic_sentences array<struct<start bigint, "
                                 "sentence string, score double>>")
    out = with_fields(docs, found(F.col(quoted(text_col))), ["score", "toxic_sentences"])
    return out.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))

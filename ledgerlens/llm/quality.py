"""Text quality by compression: which of two dictionaries fits a text better?

One zstandard dictionary is trained on texts labelled good, one on texts labelled bad. A
text is compressed with both; the difference of the sizes, relative to the text's length,
is positive for texts like the good ones. Long texts are compressed in pieces, each with a
fresh dictionary, so that all of a text counts and not its beginning alone. A logistic curve fitted on texts that the
dictionaries have not seen turns the difference into a probability.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.samples import LabelledSample, labelled_sample
from ledgerlens.llm.tables import per_text, quoted, with_fields

TEXTS_PER_LABEL = 2000
DICTIONARY_BYTES = 112_640
LEVEL = 3
PIECE_BYTES = 2000
PIECES_PER_LABEL = 3000
# Added to a text's length, so that the fixed cost of a frame does not decide short texts.
FRAME_BYTES = 200
# So much of a text is compressed at once: later on, its own past would replace the dictionary.
BYTES_AT_ONCE = 16_000
GOOD = 0.7


class Compressors:
    """Compressors primed with the dictionaries for good and bad texts."""

    def __init__(self, good: bytes, bad: bytes):
        self._good, self._bad = self._primed(good), self._primed(bad)

    @staticmethod
    def _primed(dictionary: bytes) -> zstandard.ZstdCompressor:
        data = zstandard.ZstdCompressionDict(dictionary)
        data.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_checksum=False,
                                        write_content_size=False, write_dict_id=False)

    def difference(self, text: str) -> float:
        """Bytes saved by the good dictionary over the bad one, relative to the length."""
        raw = text.encode("utf-8", "replace")
        pieces = [raw[i:i + BYTES_AT_ONCE] for i in range(0, len(raw), BYTES_AT_ONCE)]
        saved = sum(len(self._bad.compress(piece)) - len(self._good.compress(piece)) for piece in pieces)
        return saved / (len(raw) + FRAME_BYTES)


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float

    def scorer(self) -> Callable[[str], float]:
        compressors = Compressors(self.good, self.bad)
        return lambda text: float(
            1 / (1 + np.exp(-(self.slope * compressors.difference(text) + self.offset))))


def _dictionary(texts: list[str], most_pieces: int = PIECES_PER_LABEL) -> bytes:
    """A dictionary trained on at most ``most_pieces`` pieces, drawn evenly from all of the texts."""
    pieces = [raw[i:i + PIECE_BYTES] for raw in (t.encode("utf-8", "replace") for t in texts)
              for i in range(0, len(raw), PIECE_BYTES)]
    drawn = np.random.default_rng(7).permutation(len(pieces))[:most_pieces]
    chosen = [pieces[i] for i in drawn]
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, chosen)) // 10))
    try:
        return zstandard.train_dictionary(size, chosen).as_bytes()
    except zstandard.ZstdError:
        # Too few or too short samples to train on: use the texts themselves as dictionary.
        return b"".join(chosen)[-size:] or b" " * 8


def logistic_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray,
                 penalty: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of a weighted logistic curve, by Newton's method."""
    scale = x.std() or 1.0
    a = np.column_stack([x / scale, np.ones_like(x)])
    weight = weight / weight.sum()
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(a @ theta)))
        gradient = a.T @ (weight * (p - y)) + penalty * theta
        curvature = (a * (weight * p * (1 - p))[:, None]).T @ a + penalty * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return float(theta[0] / scale), float(theta[1])


def fit_quality_model(sample: LabelledSample, pieces_per_label: int = PIECES_PER_LABEL) -> QualityModel | None:
    """Fit on texts labelled 1 (good) and 0 (bad). Gives None unless both labels occur.

    Of each label, two thirds train the dictionaries and one third the curve. A dictionary is
    trained on at most ``pieces_per_label`` pieces of ``PIECE_BYTES`` bytes, as it holds no more
    than ``DICTIONARY_BYTES`` bytes in the end.
    """
    if set(sample.labels) != {0, 1}:
        return None
    labels, weights = np.array(sample.labels), np.array(sample.weights())
    rank = np.empty(len(labels), int)
    for label in (0, 1):
        rank[labels == label] = np.arange((labels == label).sum())
    curve = rank % 3 == 2
    if len(set(labels[curve])) < 2:
        curve = np.ones(len(labels), bool)
    held = curve & ~curve.all()
    good, bad = (_dictionary([t for t, y, h in zip(sample.texts, labels, held)
                              if y == label and not h], pieces_per_label) for label in (1, 0))
    compressors = Compressors(good, bad)
    x = np.array([compressors.difference(t) for t, c in zip(sample.texts, curve) if c])
    return QualityModel(good, bad, *logistic_fit(x, labels[curve], weights[curve]))


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                  per_label: int = TEXTS_PER_LABEL, id_col: str = "doc_id",
                  text_col: str = "text", pieces_per_label: int = PIECES_PER_LABEL) -> QualityModel | None:
    """Fit a model on at most ``per_label`` texts of ``docs`` for each label in ``labels``.

    Their dictionaries are trained on at most ``pieces_per_label`` pieces of these texts.
    """
    sample = labelled_sample(docs, labels, label, per_label, id_col, text_col)
    return fit_quality_model(sample, pieces_per_label)


def score_quality(docs: DataFrame, model: QualityModel | None,
                  text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (probability that the text is good) and ``predicted``.

    ``predicted`` is 1 from a score of 0.7. Null counts as an empty text, whose difference
    is near 0. Without a model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[list[str]], pa.Array]:
        score = shared.value.scorer() if shared.value else lambda text: 0.5
        return lambda texts: pa.array([score(t) for t in texts], pa.float64())

    scored = per_text(make, pa.float64(), "double")(F.col(quoted(text_col)))
    result = F.struct(scored.alias("score"))
    out = with_fields(docs, result, ["score"])
    return out.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))

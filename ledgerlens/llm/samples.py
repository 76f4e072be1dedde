"""Bounded samples of labelled texts, for fitting classifiers on the driver."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import quoted


def fold_of(id_col: Column | str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its id's decimal text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str)
                   else id_col.cast("string")) % folds


@dataclass(frozen=True)
class LabelledSample:
    """Texts with their labels, and how many labelled rows there are in all of each label."""

    texts: list[str]
    labels: list
    totals: dict

    def weights(self) -> list[float]:
        """Per text, how many rows of its label it stands for."""
        drawn = {label: self.labels.count(label) for label in self.totals}
        return [self.totals[label] / drawn[label] for label in self.labels]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int,
                    id_col: str = "doc_id", text_col: str = "text") -> LabelledSample:
    """At most ``per_label`` whole texts of each label, drawn by a hash of their ids.

    ``labels`` holds the ids that may be learned from, with their label; null labels are
    left out. Ids are chosen before any text is read, so no more than the sample moves.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label).alias("_label"))
    totals = {row[0]: row[1] for row in known.groupBy("_label").count().collect()}
    if not totals:
        return LabelledSample([], [], {})
    # Draw a little more than asked for by a threshold on the hash, then cut to size.
    draw = F.pmod(F.xxhash64("_id", F.lit("sample")), F.lit(1 << 40))
    bar = F.lit(False)
    for value, count in totals.items():
        share = min(1.0, (1.3 * per_label + 30) / count)
        bar = bar | ((F.col("_label") == F.lit(value)) & (draw < F.lit(int(share * (1 << 40)))))
    chosen = known.withColumn("_draw", draw).filter(bar)
    rows = (docs.select(F.col(quoted(id_col)).alias("_id"), F.col(quoted(text_col)).alias("_text"))
            .join(F.broadcast(chosen), "_id", "inner").collect())
    texts, values, taken = [], [], dict.fromkeys(totals, 0)
    for row in sorted(rows, key=lambda r: (r["_draw"], r["_id"])):
        if taken[row["_label"]] < per_label:
            taken[row["_label"]] += 1
            texts.append(row["_text"] or "")
            values.append(row["_label"])
    return LabelledSample(texts, values, {k: v for k, v in totals.items() if taken[k]})

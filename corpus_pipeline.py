"""From raw documents to a training corpus: five stages over the documents table.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which ``run`` writes as
Parquet and reads again for the next one. All stages but the last return documents with the
columns they came with.

    spark-submit corpus_pipeline.py DATA_DIR
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import exact_dedup, language, mixture, pieces, simhash
from ledgerlens.llm.tables import read_table
from ledgerlens.sources.workspace import new_workspace

# A text is rejected if no language is at least this likely.
LEAST_LANGUAGE_SCORE = 0.3
# Columns that stages work with; documents may have any others, which stay as they are.
KNOWN_COLUMNS = ("doc_id", "text", "lang", "source")


def _beside(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` returns, with the columns of ``docs`` only.

    A column that ``step`` adds thus can't replace one of the documents with an equal name.
    """
    apart = docs.toDF(*[c if c in KNOWN_COLUMNS else f"_own_{n}" for n, c in enumerate(docs.columns)])
    return step(apart).select(apart.columns).toDF(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that some of them are marked with.

    Drops texts without a letter, and those that resemble no such language.
    """
    model = language.fit_language_model(docs)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return _beside(docs, lambda rows: language.detect_language(rows, model).filter(known))


def drop_repeated_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts, up to white space."""
    return exact_dedup.drop_repeated_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link within four bits."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out at random so that large sources weigh less, shuffled."""
    return _beside(docs, mixture.mix_sources)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the piece ids of their text, ready for training."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_pieces(docs, model_file)
    return encoded.select("doc_id", "lang", "source", F.size("piece_ids").cast("long").alias("n_tokens"),
                          "piece_ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_repeated_texts),
    ("near deduplication", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the encoded corpus.

    Stages write below a new run folder of the workspace.
    """
    workspace = new_workspace(spark)
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        folder = workspace.table_dir(f"corpus-{number}-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).show()

"""The five stages of the corpus pipeline on made-up documents with columns of clashing names."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_documents_columns(spark):
    """One exact copy and one near copy go; stages' own results never replace a column."""
    draw = random.Random(3)
    words = {"en": "the house was built by people who like rivers and bridges very much".split(),
             "de": "das haus wurde von leuten gebaut die gerne an flüssen und brücken wohnen".split()}
    rows = [(i, " ".join(draw.choices(words[lang], k=200)), lang, draw.choice("ab"), f"s{i}", f"c{i}")
            for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(100, rows[0][1], "en", "a", "s100", "c100"), (101, rows[2][1] + " again", "en", "a", "s101", "c101"),
             (102, None, None, None, "s102", "c102"), (103, "...", "en", "a", "s103", "c103")]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, score string, copy string")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "score", "copy"]
        assert docs.filter((F.concat(F.lit("s"), "doc_id") != F.col("score"))
                           | (F.concat(F.lit("c"), "doc_id") != F.col("copy"))).count() == 0
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    assert kept[0] == set(range(40)) | {100, 101}
    assert kept[1] == set(range(40)) | {101}
    assert 101 not in kept[2] and kept[3] <= kept[2] <= kept[1]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert encoded.filter(F.size("piece_ids") != F.col("n_tokens")).count() == 0 and encoded.count() == docs.count()

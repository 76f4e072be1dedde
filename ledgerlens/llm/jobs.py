"""Jobs over a data folder: each applies one text operator to its whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (byte_pairs, centroids, exact_dedup, language, licenses, main_text, mixture,
                            phrases, pieces, quality, rule_ledger, simhash, toxicity)
from ledgerlens.llm.samples import fold_of
from ledgerlens.llm.tables import read_table


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the document that stays of all with an equal text."""
    return exact_dedup.repeated_texts(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its predicted language; a third of the documents is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold_of("doc_id", 3) == 1
    model = language.fit_language_model(docs.filter(~held_out))
    return (language.detect_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the probability that its text is good; a quarter is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 4) == 2
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return (quality.score_quality(docs, quality.learn_quality(docs, labels))
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the probability that it is toxic and the sentences at fault."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 3) == 1
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return (toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
            .select("doc_id", held_out.alias("held_out"), "score", "predicted", "toxic_sentences"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its measurements, the rules it fails and whether it is kept."""
    ledger = rule_ledger.rule_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~rule_ledger.passes("base")).alias("base_failed"),
        rule_ledger.passes("prose-1").alias("kept"), "failed_rules")


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Per document, its number of pieces and digests of the piece ids and the decoded text.

    The vocabulary defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_pieces(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), model_file)
    return encoded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in random order, repeated so that large sources weigh less."""
    return mixture.mix_sources(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licence phrases in it and the labels of phrases and notices."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its fingerprint and the smallest id among its near duplicates."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page, its main text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = main_text.extract_main_text(pages, main_text.fit_page_model(spark))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def byte_pair_documents(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Per document, its number of byte-pair tokens and digests of the ids and the decoded text.

    The vocabulary defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = byte_pairs.encode_byte_pairs(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary_file)
    return encoded.select("doc_id", "n_tokens", F.sha2("packed_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding, its cluster, its distance from the centroid and the clusters' inertia."""
    found = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    digest = F.element_at(F.array(*map(F.lit, digests)), F.col("cluster") + 1) if digests else F.lit("")
    return centroids.with_inertia(found.vectors).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of each language, with the counts behind their score."""
    docs = read_table(spark, data_dir, "documents")
    scored = phrases.score_phrases(phrases.frequent_phrases(docs), phrases.count_words(docs))
    return phrases.top_phrases(scored)

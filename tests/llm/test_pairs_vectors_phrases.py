"""Byte-pair encoding against its library; clustering and phrases against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.byte_pairs import BytePairCodec, encode_byte_pairs
from ledgerlens.llm.centroids import Simplex, cluster_vectors, nearest, with_inertia
from ledgerlens.llm.phrases import count_words, frequent_phrases, score_phrases, top_phrases


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# --- byte pairs ------------------------------------------------------------------------


def test_byte_pairs_equal_the_library_on_odd_texts(vocabulary):
    """Random mixes of white space, contractions, scripts, symbols and the end marker."""
    library = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as f:
        codec = BytePairCodec(f.read())
    parts = ["a", "the", "ing", "'s", "'ll", "'", " ", "  ", "\n", "\r\n", "\t", chr(0x1C), chr(0x85), chr(0xA0),
             chr(0x3000), chr(0x2028), "é", "漢字", "🎉", "١", "12", ".", "!?", "<|endoftext|>", "<|endof", chr(0),
             "x" * 70, "ab" * 50]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(4000)] + ["", " ", "a" * 30_000]
    expected = library.encode_batch(texts, add_special_tokens=False)
    for text, ids, want in zip(texts, codec.encode_batch(texts), expected):
        assert np.frombuffer(ids, np.uint32).tolist() == want.ids, repr(text)
        assert codec.decode(ids) == library.decode(want.ids, skip_special_tokens=False)


def test_fragments_end_only_where_no_token_continues(vocabulary):
    with open(vocabulary, encoding="utf-8") as f:
        codec = BytePairCodec(f.read())
    inside = {(a, b) for token in codec.ids for a, b in zip(token, token[1:])}
    assert all(codec.together[a, b] == ((a, b) in inside) for a in range(256) for b in range(256))


def test_byte_pairs_keep_rows_with_nulls_repeats_and_equal_column_names(spark, vocabulary):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, decoded string")
    found = sorted(encode_byte_pairs(docs, vocabulary).collect(), key=lambda r: (r["n_tokens"], r["doc_id"] or 0))
    assert [(r["doc_id"], r["n_tokens"], r["decoded"]) for r in found] == [
        (None, 0, ""), (2, 0, ""), (1, 2, "one two"), (1, 2, "one two")]
    assert encode_byte_pairs(docs.limit(0), vocabulary).count() == 0


# --- centroids -------------------------------------------------------------------------


def plain_clusters(vectors: dict[int, list[float]], k: int, rounds: int):
    points = {i: [math.floor(64 * float(x)) for x in v] for i, v in vectors.items()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [points[i] for i in first]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids))
                for i, p in points.items()}

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [points[i] for i, (_, c) in found.items() if c == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return centroids, assign()


@pytest.mark.parametrize("size,k,spread", [(6, 4, 1.0), (2, 5, 0.05), (64, 16, 0.5)])
def test_clusters_equal_brute_force(spark, size, k, spread):
    """The narrow spread puts many vectors on equal points, so ties are common."""
    draw = np.random.default_rng(size)
    vectors = {i: draw.normal(0, spread, size).astype(np.float32).tolist() for i in range(300)}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<float>")
    found = cluster_vectors(frame.repartition(3), k=k, size=size)
    centroids, expected = plain_clusters(vectors, k, 3)
    assert found.centroids == centroids
    rows = with_inertia(found.vectors).collect()
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in rows} == expected
    assert {r["inertia"] for r in rows} == {sum(d for d, _ in expected.values())}
    for r in rows:
        assert r["cluster_inertia"] == sum(d for d, c in expected.values() if c == r["cluster"])


def test_apexes_keep_the_distances_to_the_pivots():
    draw = np.random.default_rng(1)
    points = draw.integers(-500, 500, (200, 20))
    simplex = Simplex(points[:8], 5)
    apexes, pivots = simplex.apexes(points), simplex.apexes(simplex.pivots)
    assert len(simplex.pivots) == 5
    apart = np.linalg.norm(apexes[:, None] - pivots[None], axis=2)
    true = np.linalg.norm(points[:, None] - simplex.pivots[None], axis=2)
    assert np.allclose(apart, true, atol=1e-3)
    # Few pivots leave wide bounds; the nearest centroid must still be exact.
    cluster, squares = nearest(points, apexes, points[50:60], simplex.apexes(points[50:60]))
    exact = ((points[:, None] - points[None, 50:60]) ** 2).sum(axis=2)
    assert (cluster == exact.argmin(axis=1)).all() and (squares == exact.min(axis=1)).all()


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [0.5, 1.0]), (2, [0.5, None]), (3, None), (4, [1.0]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 0.0]), (None, [0.25, 0.25]), (7, [0.5, 1.0]), (7, [0.5, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = cluster_vectors(frame, k=3, size=2)
    assert sorted(r["vec_id"] or 0 for r in found.vectors.collect()) == [0, 1, 7, 7]
    nothing = cluster_vectors(frame.filter("vec_id = 3"), size=2)
    assert nothing.centroids == [] and with_inertia(nothing.vectors).count() == 0


# --- phrases ---------------------------------------------------------------------------


def plain_phrases(docs: list[tuple], least: int, longest: int = 5) -> set[tuple]:
    """Scores by counting every run of words."""
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        own = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    result = set()
    for lang, own in counts.items():
        total = sum(c for p, c in own.items() if len(p) == 1)
        chosen = {p: c for p, c in own.items() if len(p) > 1 and c >= least}
        covered = {(q[i:i + n], c) for q, c in chosen.items() for n in range(2, len(q))
                   for i in range(len(q) - n + 1)}
        for p, a in chosen.items():
            if (p, a) not in covered:
                score, k = min((1000 * a * total // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                result.add((lang, " ".join(p), a, own[p[:k]], own[p[k:]], total, score))
    return result


def test_phrases_equal_brute_force(spark):
    """Most frequent phrases are missing from so small a sample, so several passes are needed."""
    draw = random.Random(9)
    words = ["alpha", "Beta", "gamma", "delta", "é", "x", chr(0x1C), "漢字"]
    docs = [(draw.choice(["en", "en", "de", None]),
             "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", "\n", ","])
                     for _ in range(draw.randrange(60)))) for _ in range(400)]
    docs += [("en", "one two three four five six seven")] * 30 + [("en", None), ("fr", ""), ("fr", " .")]
    frame = spark.createDataFrame(docs, "lang string, text string").repartition(4)
    for share in (0.02, 0.5):
        scored = score_phrases(frequent_phrases(frame, least=12, sample_share=share), count_words(frame))
        rows = [tuple(r) for r in scored.select("lang", "phrase", "a", "l", "r", "n", "score").collect()]
        assert len(rows) == len(set(rows)) and set(rows) == plain_phrases(docs, 12)
    best = top_phrases(scored, most=7).collect()
    for lang in ("en", "de", "und"):
        own = sorted((r for r in rows if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:7]
        assert [(r["rank"], r["phrase"]) for r in sorted((r for r in best if r["lang"] == lang),
                                                         key=lambda r: r["rank"])] == [
            (n + 1, r[1]) for n, r in enumerate(own)]


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3_000_000_000_000_007
    rows = [("en", 1, "a", big), ("en", 1, "b", big + 2), ("en", 2, "a b", big - 5)]
    frame = spark.createDataFrame(rows, "lang string, words int, phrase string, total bigint")
    sizes = spark.createDataFrame([("en", 9 * big)], "lang string, n bigint")
    assert score_phrases(frame, sizes).first()["score"] == 1000 * (big - 5) * 9 * big // (big * (big + 2))


def test_no_documents_give_no_phrases(spark):
    frame = spark.createDataFrame([], "lang string, text string")
    assert top_phrases(score_phrases(frequent_phrases(frame), count_words(frame))).count() == 0

"""Exact and near duplicates and source mixing on made-up rows, against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from ledgerlens.llm import exact_dedup, mixture, simhash

# Made-up texts: equal up to white space, null and empty, near copies, and different ones.
BASE = " ".join(f"word{i}" for i in range(400))
TEXTS = ["a b", "a \t\nb", "a  b ", None, "", " ", BASE, BASE + " more", BASE.upper(), "x", "é x", "É x"]
DOCS = "doc_id long, text string, kept string, `print` int, component_id string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(100 - i, t, "old", i, "old") for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_exact_duplicates_match_brute_force(docs):
    clean = {r.doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in docs.collect()}
    groups = defaultdict(list)
    for i, text in clean.items():
        groups[text].append(i)
    got = {r.doc_id: tuple(r)[1:] for r in exact_dedup.repeated_texts(docs).collect()}
    assert got == {i: (min(groups[t]), len(groups[t]), i == min(groups[t]),
                       hashlib.sha256(t.encode()).hexdigest()) for i, t in clean.items()}


def test_dropping_keeps_one_whole_row_of_each_group(docs):
    kept = exact_dedup.drop_repeated_texts(docs)
    assert kept.columns == docs.columns
    wanted = {r.doc_id for r in exact_dedup.repeated_texts(docs).collect() if r.kept}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(wanted)


def test_repeated_and_missing_ids_keep_one_row(spark):
    rows = [(1, "same"), (1, "same"), (None, "same"), (None, "other"), (None, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = exact_dedup.repeated_texts(docs).collect()
    assert sorted((str(r.keep_id), r.group_size, r.kept) for r in found) == [
        ("1", 3, False), ("1", 3, False), ("1", 3, True), ("None", 2, False), ("None", 2, True)]
    assert exact_dedup.drop_repeated_texts(docs).count() == 2


def test_a_full_filter_only_costs_time(docs, monkeypatch):
    expected = sorted(map(tuple, exact_dedup.repeated_texts(docs).collect()))
    monkeypatch.setattr(exact_dedup, "filter_bits", lambda texts: 8)
    assert sorted(map(tuple, exact_dedup.repeated_texts(docs).collect())) == expected


def _fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs):
    prints = {r.doc_id: _fingerprint(r.text) for r in docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id)
           for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_near_copies_with_repeated_or_missing_ids_keep_one_row(spark):
    # Made-up texts: the second is a near copy of the first, the others resemble none.
    near, other, third = BASE + " more", BASE[::-1], " ".join(f"thing{i}" for i in range(300))
    rows = [(1, BASE), (2, near), (2, other), (None, third), (None, third + " more"), (None, near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    assert len(kept) == 3 and (1, BASE) in kept and (2, other) in kept
    assert {i for i, text in kept if text.startswith(third)} == {None}


@pytest.mark.parametrize("count", [10, 10**7, 10**10])
def test_close_fingerprints_always_meet(count):
    rng = np.random.default_rng(1)
    masks = simhash.block_choices(count, 4)
    for _ in range(300):
        flipped = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(flipped & mask == 0 for mask in masks)


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE_GROUP", 7)
    chain = [0]
    for bit in range(60):
        chain.append(chain[-1] ^ (0b1111 << (bit % 16 * 4)) if bit < 16 else chain[-1] + (1 << 62))
    values = sorted({v & (2**63 - 1) for v in chain})
    prints = spark.createDataFrame([(v, n) for n, v in enumerate(values)], "print long, node long")
    links = simhash.fingerprint_links(prints, len(values)).collect()
    group = list(range(len(values)))
    wanted = list(range(len(values)))
    for _ in values:
        for link in links:
            group[link.src] = group[link.dst] = min(group[link.src], group[link.dst])
        for i, a in enumerate(values):
            wanted[i] = min(wanted[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= 4)
    assert group == wanted


def test_mixture_follows_the_target_weights(spark):
    # Made-up sources: one large, one small, and documents without a source.
    rows = [(i, "x" * 99, "big" if i % 10 else "small" if i % 20 else None, "old") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy string")
    sizes = mixture.source_sizes(docs)
    mixed = mixture.mix_sources(docs, mixture.smoothed_weights(sizes, 0.0))
    counts = Counter(r.source for r in mixed.select("source").collect())
    assert all(abs(counts[s] - 20_000 / 3) < 500 for s in ("big", "small", None)), counts
    small = mixed.filter("source = 'small'").groupBy("doc_id").count().collect()
    times = np.array([r["count"] for r in small] + [0] * (1000 - len(small)))
    assert abs(times.mean() - times.var()) < 1.0         # as in a Poisson distribution
    again = mixture.mix_sources(docs, mixture.smoothed_weights(sizes, 0.0))
    key = ["doc_id", "copy"]
    assert sorted(map(tuple, mixed.select(key).collect())) == sorted(map(tuple, again.select(key).collect()))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert exact_dedup.repeated_texts(docs).count() == 0
    assert exact_dedup.drop_repeated_texts(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert mixture.mix_sources(docs).count() == 0

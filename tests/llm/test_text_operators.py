"""Encoding, extraction, rules and licences on made-up texts, against plain versions."""

from __future__ import annotations

import os
import random
import re
import time

import pytest
import sentencepiece

from ledgerlens.llm import licenses, main_text, page_layouts, pieces, rule_ledger

# Made-up texts with blanks, control characters, several scripts and very long words.
ODD = [None, "", " ", "  a", "a  ", "\n", "▁", "a▁b", "\x00x", "中文 漢字 text", "🙂🙂 ok", "x" * 3000,
       " " * 100 + "a", "don't stop--now...", "é é", "\t\ttab\r\n", "<s> </s> <unk> <0x0A>", "1234 567,890",
       "مرحبا 数据 获取", "²»– «a»", "\xa0nbsp x", "lorem ipsum dolor sit amet " * 50]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(spark, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id int, text string").withColumnRenamed(
        "doc_id", "decoded")
    rows = pieces.encode_pieces(docs.selectExpr("decoded as n", "text", "'old' as piece_ids"), model_file).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        wanted = library.encode(ODD[row.n] or "")
        assert row.piece_ids == wanted, repr(ODD[row.n])
        assert row.decoded == library.decode(wanted)


def test_one_agenda_equals_many(model_file):
    with open(model_file, "rb") as f:
        codec = pieces.PieceCodec(f.read())
    words = ["▁the", "▁international", "▁" * 7 + "x", "aaaaaaaa", "▁Überraschungen", "b", "▁"]
    together = codec.merge_many(words)
    alone = [codec.chunk_ids(w) for w in words]
    assert [list(memoryview(ids).cast("i")) for ids in together] == alone


def test_main_text_leaves_the_surroundings_out(spark):
    model = main_text.fit_page_model(spark, pages=300)
    # A made-up page with unclosed paragraphs, references, and text in every usual place.
    page = ("<html><head><title>No</title><style>p{}</style></head><body><script>var t='</p>';</script>"
            "<div class='cookie-notice'>We use cookies. <button>OK</button></div>"
            "<nav><ul><li><a href='/'>Home</a></li><li><a href='/x'>News</a></li></ul></nav>"
            "<article class=post><h1>A &amp; B</h1><p>First  part,\n with <b>bold</b>ness and <i>more</i> text."
            "<p>Second&nbsp;part<br>goes on &lt;here&gt; for a while, as articles do.</p></article>"
            "<div id=comments><div class=comment><p>Great, thanks for sharing this.</p></div></div>"
            "<aside class=sidebar><h3>Related</h3><a href='/y'>Other</a></aside>"
            "<footer>&copy; 2024 Someone</footer></body></html>")
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old"), (4, "<p", "old")],
                                  "page_id int, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages, model).collect()}
    assert got[1] == ("A & B First part, with boldness and more text. "
                      "Second part goes on <here> for a while, as articles do.")
    assert got[2] == got[3] == "" and got[4] is not None

    right = 0
    for source, marker in page_layouts.composed_pages(100, seed=99):
        tree = main_text.parse_page(source)
        text = main_text.chosen_text(tree, model.log_odds(main_text.node_features(tree)))
        right += text == " ".join(t for t in tree.texts.values() if marker in t)
    assert right >= 85


# Made-up layouts that the composer doesn't know: no element tells its role in a word it uses.
FOREIGN_LAYOUTS = {
    "plain": "<body><div>{menu}</div><div><h1>{title}</h1>{p}</div><div>{legal}</div></body>",
    "generated names": "<body><div class=css-1a2>{menu}</div><div class=css-9k><div class=css-7>{p}</div></div>"
                       "<div class=css-0>{legal}</div></body>",
    "another language": "<body><div id=kopfzeile>{menu}</div><div id=inhalt><h1>{title}</h1>{p}</div>"
                        "<div class=werbung>Nur heute: alles billiger.</div><div id=fusszeile>{legal}</div></body>",
    "table": "<body><table><tr><td colspan=2>{menu}</td></tr><tr><td>{menu}</td><td><h2>{title}</h2>{p}</td></tr>"
             "<tr><td>{legal}</td></tr></table></body>",
    "nested": "<body><div><div><div>{menu}</div></div><div><div><h1>{title}</h1></div><div>{p}</div></div>"
              "<div><div>{legal}</div></div></div></body>",
}


def test_main_text_without_names_of_roles(spark):
    model = main_text.fit_page_model(spark)
    sentences = ["The council met on Monday, and agreed to rebuild the old bridge.", "Work starts in spring.",
                 "Until then, buses take the longer way round the lake.", "Nobody objected, said the mayor."]
    draw, found, wanted, right = random.Random(1), 0, 0, 0
    for layout in FOREIGN_LAYOUTS.values():
        for paragraphs in (4, 6, 9, 14, 25, 40):
            texts = [" ".join(draw.choices(sentences, k=draw.randint(2, 7))) for _ in range(paragraphs)]
            source = layout.format(menu="".join(f"<a href=/{w}>{w}</a> " for w in ("Home", "News", "Sport", "Contact")),
                                   title="A new bridge", legal="Copyright 2024 Someone", p="".join(
                                       f"<p>{t}</p>" for t in texts))
            tree = main_text.parse_page(source)
            got = main_text.chosen_text(tree, model.log_odds(main_text.node_features(tree)))
            assert "Home" not in got and len(got) > 0.7 * len(" ".join(texts)), source
            found += len(got)
            wanted += len(" ".join(texts))
            right += sum(map(len, filter(got.__contains__, texts)))
    # Of all characters: nearly all of the articles, and nearly nothing else.
    assert right >= 0.9 * wanted and right >= 0.9 * found


def test_stray_end_tags_take_little_time():
    began = time.process_time()
    main_text.parse_page("<div>" * 5000 + "</section>" * 50_000)
    assert time.process_time() - began < 5


@pytest.mark.parametrize("icon", [
    "<svg-icon name='x'></svg-icon>", "<title-bar></title-bar>", "<select-box/>", "<svg class='i' />", "<svg/>",
    "<svg><title>no</title></svg>", "<svg >no</svg >", "<title>no</title>"])
def test_an_icon_hides_no_text_after_it(icon):
    tree = main_text.parse_page(f"<header>{icon}</header><p>All of it</p><svg><path/></svg><p>stays</p>")
    assert list(tree.texts.values()) == ["All of it", "stays"]


def test_no_node_is_kept_without_its_parent():
    tree = main_text.parse_page("<div>a<div>b</div></div><p>c</p>")
    odds = {"#page": 0.0, "div": -5.0, "#text": 1.0, "p": 1.0}
    import numpy as np
    assert main_text.chosen_text(tree, np.array([odds[t] for t in tree.tags])) == "c"


def _repeat_words(words: list[str]) -> int:
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


@pytest.mark.parametrize("text", ["", "a", "a b", "a a a a a", "a b c a b c", "a b c d a b c x b c d", "b a " * 9])
def test_repeated_words_match_brute_force(text):
    assert rule_ledger.repeat_words(text.split()) == _repeat_words(text.split())


def test_rule_ledger_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(60))
    texts = [good, good + "\n" + " ".join("#$%" for _ in range(10)), "short", None, "same words here " * 40]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    ledger = rule_ledger.rule_ledger(docs)
    rows = {r.doc_id: r for r in ledger.select("*", rule_ledger.passes("prose-1").alias("ok"),
                                               rule_ledger.passes("base").alias("base")).collect()}
    assert [rows[i].ok for i in range(5)] == [True, False, False, False, False]
    assert [rows[i].base for i in range(5)] == [True, True, False, False, False]
    assert (rows[1].n_words, rows[1].n_symbols, rows[3].n_words) == (70, 30, 0)
    effect = {r.rule: (r.failed, r.only_by_this) for r in rule_ledger.rule_ablation(ledger, "prose-1").collect()}
    assert effect["many_symbols"] == (1, 1)
    assert effect["too_few_words"] == (2, 2)


def test_license_places_and_similar_blocks(spark):
    number, permission = next((n, text) for n, (_, text) in enumerate(licenses.TEMPLATES) if "hereby granted" in text)
    texts = ["see the Apache\n LICENSE, or cc-by 4.0; apache license", "pre\n" + permission.replace("free of charge", "gratis"),
             "xapache license é", None, "", "under the mit licence", "MIT License"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, labels string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    first = got[0]
    assert (first.n_words, first.n_base, first.first_word, first.last_word) == (11, 3, 2, 9)
    assert first.base_labels == ["apache", "cc-by"] and first.score == 1.0
    assert got[1].labels == ["mit"] and got[1].base_labels == [] and 0.8 <= got[1].score < 1
    assert [got[i].labels for i in (2, 3, 4, 5, 6)] == [[], [], [], [], ["mit"]]
    assert got[3].n_words == 0 and got[3].first_word is None
    blocks = licenses.similar_blocks(docs).collect()
    assert [(b.doc_id, b.line, b.template) for b in blocks] == [(1, 1, number)]


def test_notices_are_found_across_line_breaks(spark):
    # Made-up documents around customary notices, wrapped as in source files.
    bsd = ("// Redistribution and use in source and binary forms, with or without\n"
           "// modification, are permitted provided that the following conditions\n// are met:")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files")
    far_apart = mit.replace("\n", "\n" + "word " * 100)
    texts = [bsd, "pre\n\n" + mit, "of the " * 1000 + "\n" + mit + "\n" + bsd, far_apart]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(docs).collect()}
    assert got == {0: (["bsd"], 1.0), 1: (["mit"], 1.0), 2: (["bsd", "mit"], 1.0), 3: ([], 0.0)}
    best = {(b.doc_id, b.label): b.line for b in licenses.similar_blocks(docs).collect() if b.containment == 1}
    assert best[0, "bsd"] == 0 and best[1, "mit"] == 2


def test_license_places_equal_a_word_by_word_search(spark):
    # Made-up texts; characters beyond the 16-bit range stand before the phrases.
    texts = ["🙂🙂 the MIT license, now mit-license", "🙂 cc by", "🙂mit license", "𝔸 x\ncc\nby cc by by",
             "gnu general public gnu general public license 🙂 apache license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in licenses.phrase_places(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", row.text.lower())
        starts = [i for i in range(len(words)) for phrase in licenses.PHRASES
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(words), len(starts))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))


def test_licences_that_differ_in_a_word_are_told_apart(spark):
    # Made-up notices of licences with nearly the same wording.
    expected = {
        "subject to the terms of the GNU General Public License": ["gpl"],
        "subject to the terms of the Eclipse Public License": ["epl"],
        "subject to the terms of the Mozilla Public License, v. 2.0": ["mpl"],
        "licensed under the GNU Lesser General Public License": ["lgpl"],
        "licensed under the terms of the GNU Affero General Public License": ["agpl"],
        "Creative Commons Attribution-NonCommercial 4.0 License": ["cc-by-nc"],
        "Creative Commons Attribution-ShareAlike 4.0 International License": ["cc-by-sa"],
        "Creative Commons Attribution 4.0 International License": ["cc-by"],
        "see the license of the MIT lab under which": [],
        "under the GNU General Public License or under the GNU Lesser General Public License": ["gpl", "lgpl"],
    }
    docs = spark.createDataFrame([(t,) for t in expected], "text string").selectExpr("text AS doc_id", "text")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()} == expected


def test_licence_labels_follow_the_text_not_the_id(spark):
    bsd = dict(licenses.TEMPLATES)["bsd"]
    rows = [(1, bsd), (1, "nothing here"), (None, bsd), (None, None), (2, bsd), (2, bsd)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = sorted((str(r.doc_id), r.n_words, r.labels) for r in licenses.scan_licenses(docs).collect())
    n = len(bsd.replace(",", "").split())
    assert got == [("1", 2, []), ("1", n, ["bsd"]), ("2", n, ["bsd"]), ("2", n, ["bsd"]), ("None", 0, []),
                   ("None", n, ["bsd"])]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def plain_blocks(text: str, templates, threshold: float) -> dict[int, float]:
    """Best containment per template among all runs of words, tried one after the other."""
    words, best = re.findall(r"[0-9a-z\x80-\U0010FFFF]+", text.lower()), {}
    for number, (label, template) in enumerate(templates):
        wanted = re.findall(r"[0-9a-z\x80-\U0010FFFF]+", template.lower())
        names = [n.split() for n, named in licenses.NAMES.items() if named == label]
        for start in (i for i, word in enumerate(words) if word in wanted):
            block = words[start:start + licenses.BLOCK_SHARE * len(wanted)]
            named = any(block[i] == n[0] and words[start + i:start + i + len(n)] == n for n in names
                        for i in range(len(block)))
            share = len(set(block) & set(wanted)) / len(set(wanted))
            if share >= threshold and (named or not licenses.holds_name((label, template))):
                best[number] = max(share, best.get(number, 0))
    return best


def test_similar_blocks_equal_a_search_of_every_run_of_words(spark):
    # Made-up texts: pieces of templates with words left out, put in and repeated.
    rng, texts = random.Random(5), [None, ""]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 4)):
            part = rng.choice(licenses.TEMPLATES)[1].split()
            words += [w for w in part if rng.random() > 0.08]
            words += rng.choices(["word", "license", "public", "the", "gnu", "mit", "\n"], k=rng.randint(0, 12))
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found: dict = {}
    for b in licenses.similar_blocks(docs).collect():
        found[b.doc_id, b.template] = max(b.containment, found.get((b.doc_id, b.template), 0))
    assert found == {(i, number): share for i, text in enumerate(texts)
                     for number, share in plain_blocks(text or "", licenses.TEMPLATES, licenses.THRESHOLD).items()}
    assert len(found) > 100

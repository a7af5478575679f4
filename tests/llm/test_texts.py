"""Text operators against plain Python over small rows, odd ones included."""

from __future__ import annotations

import os
import re
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import language_id, licenses, main_text, packing, piece_dropout, quality, queries, shingle_join

# All texts in this module are made up for the tests.
STORY = " ".join(f"w{i * i % 97}x{i}" for i in range(120))
ODD = [None, "", " \n\t", "one", "One two", "a b c d e", "é ß 日本", "x" * 300_000, "same " * 500, "***"]


def documents(spark, texts):
    rows = [(i, t, "clash", -1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score double")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_similar_texts_match_brute_force(spark):
    words = STORY.split()
    texts = ODD + ODD + [STORY, STORY.upper()]
    for n in range(1, 9):  # edits that leave the similarity on either side of the limit
        edited = list(words)
        for k in range(n):
            edited[k * 13] = f"edit{n}"
        texts += [" ".join(edited), " ".join(words[:-4 * n])]
    sets = [shingles(t) for t in texts]
    classes = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((classes[a], classes[b]))
            classes = [low if c == high else c for c in classes]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_text_classes(documents(spark, texts)).collect()}
    assert got == {i: (len(s), classes[i]) for i, s in enumerate(sets)}


def test_texts_under_one_key_are_compared_in_blocks(spark, monkeypatch):
    """Most texts hold one passage; a few pairs of them are alike beyond it."""
    monkeypatch.setattr(shingle_join, "_BLOCK_ROWS", 16)
    texts = []
    for i in range(150):
        own = [f"t{i // 2 if i % 10 < 2 else i + 1000}n{k}" for k in range(45)]
        own[i % 2 * 44] = f"only{i}"
        texts.append(" ".join(STORY.split()[:60] + own))
    sets = [shingles(t) for t in texts]
    expected = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            expected[b] = expected[a]
    assert sum(c != i for i, c in enumerate(expected)) == 15
    got = {r.doc_id: r.component_id for r in shingle_join.similar_text_classes(documents(spark, texts)).collect()}
    assert got == dict(enumerate(expected))


def test_blocks_meet_once(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "_BLOCK_ROWS", 16)
    under_key = spark.range(100).select(F.lit(7).alias("key"), "id", F.lit(100).alias("holders"))
    left = shingle_join._in_blocks(under_key, "x", "y").withColumnRenamed("id", "a")
    right = shingle_join._in_blocks(under_key, "y", "x").withColumnRenamed("id", "b")
    pairs = left.join(right, ["key", "x", "y"])
    assert pairs.count() == pairs.select("a", "b").distinct().count() == 100 * 100
    assert pairs.groupBy("x", "y").count().count() == 7 * 7


def test_similar_texts_of_nothing(spark):
    assert shingle_join.similar_text_classes(documents(spark, [])).count() == 0


def test_licenses(spark):
    texts = ODD + ["Used under the MIT license, or under\nthe mit license.", "This work is licensed under the GNU General Public License, version 3.",
                   "apache license", "CC BY-NC 4.0; Apache License, Version 2.0", "under the mit", "license"]
    got = {r.doc_id: r for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    mit, gpl, none, both = (got[len(ODD) + i] for i in range(4))
    assert (mit.n_phrases, mit.first_word, mit.last_word, mit.phrase_labels, mit.score) == (2, 1, 6, "mit", 1.0)
    assert (gpl.n_phrases, gpl.first_word, gpl.phrase_labels, gpl.labels) == (0, None, "", "gpl-3")
    assert (none.n_phrases, none.labels, none.score) == (0, "", 0.0)
    assert both.phrase_labels == "apache-2,cc-by-nc"
    assert got[0].n_words == 0 and got[8].n_words == 500


def test_wrapped_license_statements(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n{0}of this software and associated documentation"
           "\n{0}files (the \"Software\"), to deal in the Software without restriction, including")
    gpl = ("/*\n * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public"
           " License as published by\n * the Free Software Foundation; either version 2\n */")
    words = licenses.TEMPLATES[0][0].split()
    texts = [mit.format(""), "int a;\n\n# " + mit.format("# ") + "\n\nint b;", gpl, "\n".join(words), "\n\n".join(words),
             ("\n" + "other words " * 40 + "\n").join(words), " ".join(words[:12]), " ".join(words[12:]), "x " * 99 + mit.format("\r")]
    got = {r.doc_id: r.labels for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == ["mit", "mit", "gpl", "mit", "mit", "", "", "", "mit"]


@pytest.mark.parametrize("texts", [[], ODD])
def test_models_without_labels(spark, texts):
    docs = documents(spark, texts).withColumn("lang", F.lit(None).cast("string"))
    language = language_id.fit_language_model(docs)
    found = docs.select(language_id.detect_language(F.col("text"), language).alias("f")).select("f.*").collect()
    assert all(not r.accepted and r.language == "und" for r in found)
    model = quality.fit_quality_model(docs, docs.select("doc_id", F.lit(None).cast("int").alias("quality")))
    assert all(r.s == 0.5 for r in docs.select(quality.quality_score(F.col("text"), model).alias("s")).collect())


def test_language_and_quality_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = language_id.fit_language_model(docs.where("not held_out"))
    found = docs.where("held_out").select("lang", language_id.detect_language(F.col("text"), model).alias("f"))
    right = found.agg(F.avg((F.col("lang") == F.col("f.language")).cast("double")), F.avg(F.col("f.accepted").cast("double"))).first()
    assert right[0] > 0.98 and right[1] > 0.99
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scorer = quality.fit_quality_model(docs, labels.join(docs.where("not held_out"), "doc_id", "left_semi"))
    scored = docs.where("held_out").join(labels, "doc_id").select("quality", (quality.quality_score(F.col("text"), scorer) >= 0.7).cast("int").alias("p"))
    assert scored.agg(F.avg((F.col("quality") == F.col("p")).cast("double"))).first()[0] > 0.95


def test_unknown_languages_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{os.path.dirname(sf001)}/sf0.1/documents.parquet")
    model = language_id.fit_language_model(docs)
    foreign = ["Η γρήγορη καφετιά αλεπού πηδάει πάνω από το τεμπέλικο σκυλί και τρέχει στο δάσος κάθε πρωί.",
               "Szybki brązowy lis przeskakuje nad leniwym psem i każdego ranka biegnie przez ciemny las do rzeki.",
               "Hızlı kahverengi tilki tembel köpeğin üzerinden atlar ve her sabah ormanın içinden nehre doğru koşar."]
    accepted = lambda rows: [r.ok for r in rows.select(language_id.detect_language(F.col("text"), model)["accepted"].alias("ok")).collect()]
    assert accepted(documents(spark, foreign)) == [False] * 3
    known = accepted(docs.where(F.col("text").rlike("[A-Za-z]{3}")))
    assert sum(known) > 0.9995 * len(known)
    few = language_id.fit_language_model(documents(spark, ["one text", None, ""]).withColumn("lang", F.lit("xx")))
    assert set(few.languages) == {"xx"}


def test_texts_without_letters_have_no_language(spark, sf0001):
    model = language_id.fit_language_model(spark.read.parquet(f"{sf0001}/documents.parquet"))
    got = [r.f.language for r in documents(spark, ODD).orderBy("doc_id").select(language_id.detect_language(F.col("text"), model).alias("f")).collect()]
    assert [g == "und" for g in got] == [True, True, True, False, False, False, False, False, False, True]
    signs = ["😀🎉 👍", "٣٤٥ ١٢", "“…” — ‘’", "。、「」！", "१२३", "٣ é", "😀 日"]
    found = documents(spark, signs).orderBy("doc_id").select(language_id.detect_language(F.col("text"), model).alias("f")).select("f.*").collect()
    assert [(r.language == "und", r.score == 0, r.accepted) for r in found[:5]] == [(True, True, False)] * 5
    assert all(r.language != "und" for r in found[5:])


def test_packing_places_every_token_once(spark):
    sizes = [0, None, 1, 5, 9, 10, 11, 40, 40, 63, 64, 65, 200, 3, 3, 3]
    docs = spark.createDataFrame([(i % 14, n, "clash") for i, n in enumerate(sizes)], "doc_id long, n long, piece string")
    rows = packing.pack_documents(docs, F.col("n"), capacities=(16, 64), overhead=2).collect()
    assert sum(r.piece_length for r in rows) == sum(n or 0 for n in sizes)
    bins = {}
    for r in rows:
        if r.piece_length:
            bins.setdefault((r.bin_id, r.bin_length, r.bin_used), []).append((r.bin_offset, r.piece_length))
    for (_, length, used), pieces in bins.items():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at == used <= length and length == (16 if used <= 16 else 64)
    assert len({b for b, _, _ in bins}) == len(bins)
    assert packing.pack_documents(docs.limit(0), F.col("n")).count() == 0


def test_pieces_decode_to_the_text(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from sentencepiece import SentencePieceProcessor

    path = piece_dropout.default_model_path()
    codec, model = piece_dropout.PieceCodec(path), SentencePieceProcessor(model_file=path)
    texts = [*ODD, "  two  spaces ", "▁mark▁", "nul\0 and\r\nbreaks\n", STORY]
    assert all(codec.encode(t) == model.encode(t) for t in texts if t and "▁" not in t and "\0" not in t)
    docs = documents(spark, texts)
    varied = docs.select("text", piece_dropout.encode_pieces(F.col("text"), F.col("doc_id"), path, 0.3, 5).alias("p"))
    rows = varied.select("text", "p", piece_dropout.decode_pieces(F.col("p"), path).alias("back")).collect()
    assert all(r.text == r.back for r in rows)
    assert rows[-1].p != codec.encode(STORY) and rows[-1].p == codec.encode(STORY, 0.3, 5, len(texts) - 1)
    assert codec.encode(STORY, 1.0) == [codec.characters[ord(c)] for c in " " + STORY]


def test_pieces_of_long_words_and_texts(spark, monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    codec = piece_dropout.PieceCodec(piece_dropout.default_model_path())
    texts = [*ODD[1:], STORY, "the" * 21, "the" * 22, "é漢" * 200, "a b  c\n" * 500]
    side_by_side = [codec.encode(t, 0.2, 1, i) for i, t in enumerate(texts)]
    assert [codec.decode(np.array(p)) for p in side_by_side] == texts
    monkeypatch.setattr(piece_dropout, "_BLOCK", 50)
    assert [codec.encode(t, 0.2, 1, i) for i, t in enumerate(texts)] == side_by_side
    monkeypatch.setattr(piece_dropout, "LONG_WORD", 1)  # now each word goes through the heap
    assert [codec.encode(t, 0.2, 1, i) for i, t in enumerate(texts)] == side_by_side


def test_documents_are_packed_by_pieces(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = documents(spark, [*ODD, STORY])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    codec = piece_dropout.PieceCodec(piece_dropout.default_model_path())
    want = {i: 0 if t is None else len(codec.encode(t)) + 1 for i, t in enumerate([*ODD, STORY])}
    for packed in (queries.packed_sequences(spark, str(tmp_path)), corpus_pipeline.packed(spark, docs, str(tmp_path))):
        assert {r.doc_id: r.n for r in packed.groupBy("doc_id").agg(F.sum("piece_length").alias("n")).collect()} == want


def test_license_templates_match_brute_force(spark):
    """Every window of words against every template, in made-up texts on one line and on many."""
    draw = np.random.default_rng(12)
    texts = []
    for template, _ in licenses.TEMPLATES:
        words = template.split()
        for gap, missing in ((0, 0), (0, 3), (0, 6), (1, 0), (400, 0), (0, 1)):
            kept = [w for i, w in enumerate(words) if i not in set(draw.choice(len(words), missing, replace=False).tolist())]
            spaced = [x for i, w in enumerate(kept) for x in [w, *["filler"] * (gap if i % 5 == 0 or gap > 1 else 0)]]
            texts += [" ".join(["before"] * 50 + spaced + ["after"] * 50), "\n * ".join(spaced)]

    def plain(text):
        found, words = set(), re.findall("[a-z0-9]+", text)
        for template, label in licenses.TEMPLATES:
            listed = re.findall("[a-z0-9]+", template)
            needed, reach = -(-len(set(listed)) * 8 // 10), -(-len(listed) * 10 // 8)
            if any(len(set(words[i:i + reach]) & set(listed)) >= needed for i in range(len(words))):
                found.add(label)
        return ",".join(sorted(found))

    got = {r.doc_id: r.labels for r in licenses.find_licenses(documents(spark, texts), phrases=[]).collect()}
    assert got == {i: plain(text) for i, text in enumerate(texts)}
    assert "" in got.values() and "gpl-3" in got.values()


def test_main_text_of_pages(spark):
    menu = "<div>home news sports weather travel about contact imprint help</div>"
    pages = [
        ("http://a.b/1", "<nav><a>Home</a></nav><article><h1>T&amp;C</h1><p>One <b>bo</b>ld\n  word<br>two<aside>x</aside><div class='comments'>no</div></article><footer>f</footer>"),
        ("http://a.b/2", f"<body>{menu}<p>First own text<script>if (a<b) '</p>'</script></p>"),
        ("http://a.b/3", f"<body>{menu}<p>Second own text < 3</p><form>mail</form><div class='cookie-notice'>ok</div>"),
        ("http://a.b/4", None), (None, ""), ("http://a.b/5", "<article>" + "long " * 50_000), ("x", "plain")]
    df = spark.createDataFrame([(i, u, h, "clash") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in main_text.main_text(df).collect()}
    assert got == {0: "T&C One bold word two", 1: "First own text", 2: "Second own text < 3", 3: "", 4: "", 5: ("long " * 50_000).strip(), 6: "plain"}
    assert main_text.main_text(df.limit(0)).count() == 0


def page_texts(spark, bodies, **options):
    df = spark.createDataFrame([(i, "http://a.b/", f"<p>{b}</p>") for i, b in enumerate(bodies)], "page_id long, url string, html string")
    return [r.text for r in main_text.main_text(df, **options).orderBy("page_id").collect()]


def test_copied_and_quoted_pages_keep_their_text(spark):
    menu = "home news sports weather travel about contact imprint help"
    own = [" ".join(f"{word}{i}" for word in STORY.split()[:30]) for i in range(6)]
    assert page_texts(spark, [own[0], own[0]]) == [own[0], own[0]]
    own[1] += " " + own[0]  # a quotation
    pages = [f"{menu}</p><p>{text}" for text in [*own, own[0]]]
    assert page_texts(spark, pages) == [*own, own[0]]


def test_repeats_are_found_on_the_whole_host(spark):
    """A menu that most pages have goes, a phrase that five of sixty have stays; in one group of pages or many."""
    menu, phrase = "home news sports weather travel about contact imprint help", "as our readers know from all our earlier reports"
    own = [" ".join(f"{word}{i}" for word in STORY.split()[:12]) for i in range(60)]
    own = [f"{text} {phrase} {text[::-1]}" if i % 12 == 0 else text for i, text in enumerate(own)]
    pages = [f"{menu}</p><p>{text}" if i % 5 else text for i, text in enumerate(own)]
    assert page_texts(spark, pages) == page_texts(spark, pages, group_pages=7) == own


def test_runs_match_brute_force():
    draw = np.random.default_rng(9)
    pages = [[f"w{x}" for x in draw.integers(0, 4, size)] for size in (0, 2, 3, 40, 41, 60)]
    joined = [w for page in pages for w in [*page, None]]
    starts, owner, runs = main_text.word_runs(pages, 3)
    want = [i for i in range(len(joined)) if len(joined[i:i + 3]) == 3 and None not in joined[i:i + 3]]
    assert starts.tolist() == want and [joined[:i].count(None) for i in want] == owner.tolist()
    same = {}
    for i, run in zip(want, runs.tolist(), strict=True):
        assert same.setdefault(tuple(joined[i:i + 3]), run) == run
    assert len(set(same.values())) == len(same)


@pytest.mark.parametrize(("page", "text"), [
    ('<div style="overflow:hidden"><article>Own</article></div>', "Own"),
    ('<article><p aria-hidden="false">Own</p><p hidden>no</p></article>', "Own"),
    ('<div class="content no-sidebar"><article>Own</article></div>', "Own"),
    ('<div class="page-header"><article>Own</article></div>', "Own"),
    ('<article><p class="ad">Buy<p>Own text</article>', "Own text"),
    ('<article>Own<ol class="commentlist"><li>I agree</ol></article>', "Own"),
    ("<article><a title=it's>Own</a> text isn't lost</article>", "Own text isn't lost"),
    ('<article><a title="open>Own</a> text</article>', "Own text"),
    ('<article>Own</article><div class="comments"><article>I agree</article></div>', "Own"),
    ('<p>Own</p><div class="comments"><article class="x">I agree</article></div>', "Own"),
    ('<article>Own</article><aside><article>Teaser</article></aside>', "Own"),
    ("<article><ul><li>a<li>b<ul><li>c</ul></ul><b>d<p>e</b>f</article>", "a b c d ef"),
    ("<article><span class='ad'>Buy</span>Own</div> text</article>", "Own text"),
    ("<!DOCTYPE html><?x?></ bogus><article>1 < 2 &amp; 3<br/>4</article", "1 < 2 & 3 4"),
])
def test_ordinary_markup_keeps_the_article(page, text):
    blocks = main_text.page_blocks(page)
    marked = any(main for _, main, _ in blocks)
    assert " ".join(t for t, main, apart in blocks if not apart and main == marked) == text


@pytest.mark.parametrize("part", ["a <b ", "<", "<a x=", "<a x='", '<a x="', "</", "<!", "<!--", "<b>", "<div class=ad>", "</div>", "<li><div>", "<svg>"])
def test_long_odd_pages_take_little_time(part):
    start = time.process_time()
    main_text.page_blocks(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20

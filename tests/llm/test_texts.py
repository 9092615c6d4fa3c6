"""Languages, licence notices, test items, mixing and token files."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ioclake.llm import decontaminate, language, licences, mixing, tokenstore, wordcache
from tests.llm.corpora import documents, empty, prose

OTHER = "gra zne po wie szcz ow ski ny em"  # syllables of a second made-up language


def test_languages_of_whole_and_mixed_texts(spark):
    rows = [(i, prose(i, 40), "one") for i in range(40)] + [(i, prose(i, 40, OTHER), "two") for i in range(40, 80)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [prose(900, 30), prose(901, 30, OTHER), f"{prose(902, 600)} {prose(903, 200, OTHER)}", None, "", "12 — …", "漢字"]
    found = language.identify(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()
    found = sorted(found, key=lambda r: r.row.doc_id)
    assert [r.lang_pred for r in found][:6] == ["one", "two", "one", "und", "und", "und"]
    assert found[6].lang_pred in ("one", "two")
    assert [(s.lang, s["first"]) for s in found[2].spans] == [("one", 0), ("two", 600)]
    assert all(0 <= r.score <= 1 for r in found)


def test_only_texts_in_known_languages_stay(spark):
    known = ["ka lo mi ren tos vu shal per dan ti", OTHER, "bru fi gol hax jun kep quo wim yez cro"]
    rows = [(i, prose(i, 60, known[i % 3]), str(i % 3)) for i in range(240)]
    mixed = " ".join(prose(700 + i, 100, k) for i, k in enumerate(known))
    rows += [(1_000, mixed, None), (1_001, "漢字 かな " * 40, None), (1_002, prose(800, 80, "ñu äph öth üdd ëss çob îlk ôrv"), None),
             (1_003, prose(801, 80, "aeg uith oyb iuf eocc ypp aodh"), None), (1_004, f"{prose(802, 80)} {'漢字 ' * 20}", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {*range(240), 1_000, 1_004}


def test_viterbi_matches_the_plain_recursion():
    rng = np.random.default_rng(5)
    counts = np.array([3, 0, 700, 1, 256])
    scores = rng.normal(0, 3, (counts.sum(), 3)).astype(np.float32)
    path, start = language.viterbi(scores, counts, 4.0), 0
    for n in counts:
        best, back = np.zeros(3), []
        for s in scores[start:start + n]:
            step = best[:, None] - 4.0 * (1 - np.eye(3))
            back.append(step.argmax(0))
            best = step.max(0) + s
        at, labels = int(best.argmax()), []
        for b in reversed(back):
            labels.append(at)
            at = int(b[at])
        assert path[start:start + n].tolist() == labels[::-1]
        start += n


def test_odd_rows_have_a_language(spark):
    docs = documents(spark)
    found = language.identify(docs, language.train(docs))
    assert found.select("row.*").columns == docs.columns and found.count() == docs.count()
    assert language.train(empty(spark)) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def normal_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_hits(texts, items, window):
    windows = {}
    for item, text in items:
        words = normal_words(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).update([] if item is None else [str(item)])
    for text in texts:
        words, hit, found = normal_words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(words[i:i + n])]
        yield len(words), len(hit), tuple(sorted(found))


@pytest.mark.parametrize("most", [1_000_000, 20])
def test_test_items_match_brute_force(spark, most):
    docs = documents(spark)
    passage = next(r.text for r in docs.collect() if r.doc_id == 8).split(" ")
    items = [(1, " ".join(passage[80:110]).upper()), (2, "One!"), (10, prose(55, 30)), (None, "漢字, かな"), (4, None), (5, ""),
             (1, " ".join(passage[100:125])), (12, " ".join(passage[90:120]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.scan(docs, benchmark, most=most)
    rows = docs.collect()
    expected = Counter((r.doc_id, *e) for r, e in zip(rows, expected_hits([r.text for r in rows], items, 10)))
    assert Counter((r.doc_id, r.n_words, sum(s["last"] - s["first"] for s in r.spans), tuple(r["items"]))
                   for r in found.collect()) == expected
    for r in decontaminate.cut_passages(found.where(F.size("spans") > 0)).collect():
        assert len(normal_words(r.text)) == r.n_words - sum(s["last"] - s["first"] for s in r.spans)
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(n for (_, _, hits, _), n in expected.items() if not hits)


def test_no_items_or_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.drop_contaminated(documents(spark), none).count() == documents(spark).count()
    assert decontaminate.scan(empty(spark), none).count() == 0


def test_licence_notices_are_found_and_other_text_is_not(spark):
    notices = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "All rights reserved."]
    rows = [(i, f"{prose(i, 20)}\n{notices[i % 3]}\n{prose(i + 500, 9)}" if i < 30 else prose(i, 30)) for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (902, " \n")], "doc_id long, text string")
    found = {(r.doc_id, r.paragraph, r.family) for r in licences.find_licences(docs).collect()}
    assert found == {(i, 1, ("mit", "apache", "reserved")[i % 3]) for i in range(30)}


def test_licence_training_counts_every_ordinary_paragraph(spark, monkeypatch):
    tables, write = {}, licences.written
    monkeypatch.setattr(licences, "written", lambda df, name: tables.setdefault(name, write(df, name)))
    lines = spark.range(20_000).selectExpr("id as doc_id", "concat('mo ', id, ' of the ra') as text")
    licences.train(licences.paragraphs(lines))
    assert tables["ordinary_paragraphs"].agg(F.sum("n")).first()[0] == 20_000


def test_wrapped_notices_and_short_forms_are_found(spark):
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General "
           "Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n"
           "# (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
           "following conditions\nare met:")
    narrow = "\n".join("Permission is hereby granted, free of charge, to any person obtaining a copy of this software".split())
    notices = [(gpl, "gpl"), (bsd, "bsd"), (narrow, "mit"), ("Licensed under the GPL v3.", "gpl"), ("License: MIT", "mit"),
               ("Distributed under the terms of the\nMozilla Public License.", "mozilla"),
               ("Released under the MIT License.", "mit"), ("Licensed under the terms agreed below.", None)]
    rows = [(i, f"{prose(i, 20)}\n\n{notices[i][0]}\n{prose(i + 500, 9)}" if i < len(notices) else prose(i, 30)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.paragraph, r.family) for r in licences.find_licences(docs).collect())
    assert found == [(i, 2, family) for i, (_, family) in enumerate(notices) if family]


def test_shortage_goes_to_siblings_first(spark):
    rows = [("a", "x", 10, 100), ("a", "y", 10, 1_000), ("b", "x", 10, 10_000), ("b", None, 10, 10_000), ("c", "x", 1, 0)]
    leaves = spark.createDataFrame(rows, "lang string, source string, n_docs long, n_tokens long")
    budgets = mixing.leaf_budgets(leaves, F.lit(2_000) * F.max(F.lit(1)), {"lang": {}, "source": {"y": 1.0}}, 1)
    assert {(r.lang, r.source): r.budget for r in budgets.collect()} == {
        ("a", "x"): 100, ("a", "y"): 900, ("b", "x"): 500, ("b", None): 500}


def test_mix_meets_its_budgets(spark):
    rows = [(i, prose(i, 20 + i % 30), "en" if i % 2 else None, f"s{i % 3}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {"domain": {}, "lang": {"en": 3.0}, "source": {"s0": 2.0}}
    mixed = mixing.mix(docs, targets, share=0.5)
    found = {(r.lang, r.source): r.n for r in mixed.groupBy("lang", "source").agg(F.sum("n_tokens").alias("n")).collect()}
    total = sum(len(r[1].split()) for r in rows) / 2
    for (lang, source), n in found.items():
        budget = total * (0.75 if lang else 0.25) * (0.5 if source == "s0" else 0.25)
        assert budget - 50 <= n <= budget
    again = mixing.mix(docs.repartition(7), targets, share=0.5)
    assert {(r.row.doc_id, r.epoch) for r in mixed.collect()} == {(r.row.doc_id, r.epoch) for r in again.collect()}
    assert mixing.mix(documents(spark)).select("row.*").columns == documents(spark).columns
    assert mixing.mix(empty(spark)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    import os
    return os.path.join(os.environ["TOKENIZER_DIR"], tokenstore.TOKENIZER_FILE)


def test_words_are_encoded_as_whole_texts_are(tokenizer_file):
    encoder = wordcache.encoder(tokenizer_file)
    texts = ["İstanbul ǅ x", "it's DON'T they'll", "a<|endoftext|>b  c", "̸=. á é É.", "", "  \n", "K K. ..,", "Σας ΣΑΣ.",
             "x" * 3_000, "​ a b\tc\r\nd", "ﬁ. ﬁ１２ ١٢", "ß ẞ. 한국어. 가.", prose(3, 500)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_store_round_trip(spark, scratch_dir, tokenizer_file, monkeypatch):
    docs = documents(spark)
    path = f"{scratch_dir}/tokens"
    tokenstore.write_store(docs, path, tokenizer_file)
    encode = lambda t: [*wordcache.encoder(tokenizer_file).tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
    expected = Counter((r.doc_id, tuple(encode(r.text))) for r in docs.collect())
    assert Counter((r.doc_id, tuple(r.ids)) for r in tokenstore.read_store(spark, path).collect()) == expected
    at, last = 0, -1
    for r in sorted(tokenstore.summary(spark, path).collect(), key=lambda r: r.start):
        assert r.start == at and r.doc_id >= last
        assert r.ids_crc32 in {zlib.crc32(np.array(ids, "<u4").tobytes()) for i, ids in expected if i == r.doc_id}
        at, last = at + r.n_tokens, r.doc_id


def test_workers_keep_no_words_after_encoding(spark, scratch_dir, tokenizer_file):
    def remembered(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(wordcache.encoder(tokenizer_file).words)] * batch.num_rows, pa.int64())})

    tokenstore.write_store(documents(spark), f"{scratch_dir}/forgotten", tokenizer_file)
    assert {r.n for r in spark.range(64).repartition(16).mapInArrow(remembered, "n long").collect()} == {3}


def test_planes_of_any_ids():
    import zstandard
    pack, unpack = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()
    for ids in ([0], [0, 0, 0], [2 ** 32 - 1, 0, 7], range(1_000)):
        ids = np.array(ids, np.uint32)
        assert tokenstore.from_planes(tokenstore.to_planes(ids, pack), len(ids), unpack).tolist() == ids.tolist()


def test_empty_store(spark, tokenizer_file):
    assert tokenstore.encode_documents(empty(spark), tokenizer_file).count() == 0

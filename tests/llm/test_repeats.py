"""Near-duplicate groups, repeated substrings, chunks and lines against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ioclake.llm import chunks, jaccard, substrings
from ioclake.operators import components
from tests.llm.corpora import documents, edited, empty, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows, linked):
    """Smallest id reachable over links, by plain search."""
    label = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(i):
                if label[i] != label[j] and linked(i, j):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def expected_groups(rows):
    sets = [shingles(r.text) for r in rows]
    return Counter(zip([r.doc_id for r in rows], map(len, sets), groups(rows, lambda i, j: sets[i] and sets[j] and
                   100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))))


def test_similar_groups_match_brute_force(spark):
    docs = documents(spark)
    assert Counter(map(tuple, jaccard.similar_groups(docs).collect())) == expected_groups(docs.collect())


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "LONG_COLUMN", 4)
    monkeypatch.setattr(jaccard, "BLOCK_NODES", 5)
    base = prose(11, 80)
    texts = [edited(f"{base} {prose(100 + i, i % 9)}", 30 + i) for i in range(24)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert Counter(map(tuple, jaccard.similar_groups(docs).collect())) == expected_groups(docs.collect())


def test_unrelated_documents_with_a_common_passage_form_no_family(spark):
    rows = [(i, f"{prose(700 + i, 60)} one passage that many documents have") for i in range(3 * jaccard.LONG_COLUMN)]
    rows += [(1000 + i, edited(prose(5, 200), 150 + i)) for i in range(2)]
    sets = jaccard.Sets(pa.array([text for _, text in rows]), jaccard.WORDS)
    nodes = sets.nodes().tolist()
    common = int(np.intersect1d(sets.of(0), sets.of(1)).view(np.int64)[0])
    described = spark.createDataFrame([(node, int(n), jaccard._bitmap(sets.of(k))) for k, (node, n) in enumerate(zip(nodes, sets.sizes))],
                                      "node long, n long, bitmap binary")
    pairs = spark.createDataFrame([(common, node, True) for node in nodes], "a long, b long, long boolean")
    families = jaccard.possible_families(pairs, described, jaccard.PERCENT)
    assert {r.node for r in families.collect()} == set(nodes[-2:])


def test_a_large_family_is_not_sent_to_every_block(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_NODES", 5)
    base = prose(11, 300)
    docs = spark.createDataFrame([(i, f"{base} {prose(100 + i, 3)}") for i in range(60)], "doc_id long, text string")
    sent = []
    products = jaccard._products
    monkeypatch.setattr(jaccard, "_products", lambda docs, wanted, *how: sent.append(
        wanted.select(F.sum(F.size("meets"))).first()[0]) or products(docs, wanted, *how))
    assert {r.component_id for r in jaccard.similar_groups(docs).collect()} == {0}
    assert sum(n or 0 for n in sent) <= 4 * 60


def test_one_of_each_group_stays_with_all_columns(spark):
    docs = documents(spark)
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 0 in ids and not {1, 2, 13} & ids and {9, 10, 11, 6} <= ids


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(60, 50), (50, 50), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 60: 50}


def plain_cut(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    for b in data:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        yield len(b), int(gone.sum()), runs, bytes(x for x, g in zip(b, gone) if not g)


@pytest.mark.parametrize("length", [400, 60])
def test_repeated_substrings_match_brute_force(spark, length):
    docs = documents(spark)
    rows = docs.collect()
    expected = Counter((r.doc_id, *cut) for r, cut in zip(rows, plain_cut([r.text for r in rows], length)))
    found = substrings.without_repeats(docs, length).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected


def test_chunks_find_the_shared_passage_only(spark):
    passage = prose(21, 90)
    texts = [prose(22, 80), f"{prose(23, 50)} {passage} {prose(24, 40)}", f"{prose(25, 33)} {passage}", None, "", prose(26, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = chunks.repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(2, 1)}
    assert all(texts[2].encode()[r.start:r.stop].decode() in passage for r in found)
    assert sum(r.stop - r.start for r in found) > 0.6 * len(passage)
    left = {r.row.doc_id: r.text for r in chunks.without_repeats(docs).collect()}
    assert {k: left[k] for k in (0, 1, 3, 4, 5)} == {k: texts[k] for k in (0, 1, 3, 4, 5)}
    assert len(left[2]) == len(texts[2]) - sum(r.stop - r.start for r in found)


def test_chunks_handle_odd_rows(spark):
    docs = documents(spark)
    assert chunks.without_repeats(docs).count() == docs.count()

"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random
from collections import Counter

from ioclake.llm import spellings


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def plain_variants(words: list[str]) -> dict:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 6 and n >= 5}
    result = {}
    for word, n in counts.items():
        others = [o for o in counts if near(word, o)]
        form = min(others, key=lambda o: (-counts[o], o), default=None)
        if form and counts[form] < 5 * n:
            form = None
        result[word] = [form, n, len(others), form and counts[form]]
    for word, row in result.items():
        root = word
        while result[root][0]:
            root = result[root][0]
        row.append(root)
    return result


def test_variants_equal_comparing_every_two_words(spark):
    # Made-up words over few letters, so that most have near words; some letters take two bytes.
    pick = random.Random(4)
    pool = ["".join(pick.choices("abé", k=pick.randint(5, 9))) for _ in range(250)] + ["aaaaaaaaaaaaaaaaaaaa" * 3]
    words = [w for w in pool for _ in range(pick.choice((1, 4, 5, 6, 30, 40, 900)))]
    table = spark.createDataFrame([(w, None) for w in words + [None]], "word string, n string")
    got = {r.word: [r.form, r.n, r.n_near, r.form_n, r.root] for r in spellings.variants(table).collect()}
    expected = plain_variants(words)
    assert got == expected
    assert any(r[0] and r[4] != r[0] for r in expected.values())  # some chains have several steps


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ça va, ÉTÉ x2-Y?"), (2, None), (3, ""), (4, "Ωmega")], "doc_id long, text string")
    assert sorted(r.word for r in spellings.words(docs).collect()) == sorted(["Ça", "va", "ÉtÉ", "x", "y", "mega"])


def test_no_words(spark):
    assert spellings.variants(spark.createDataFrame([], "word string")).count() == 0

"""Small made-up corpora for the tests, with the odd rows that real ones have."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, row string, n_words string"


def prose(seed: int, n_words: int, syllables: str = "ka lo mi ren tos vu shal per dan ti") -> str:
    """Invented words; other syllables make another language."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables.split(), k=draw.randint(1, 3))) for _ in range(n_words))


def edited(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


def documents(spark):
    """Copies, near copies, a shared passage, a very long text, and null, empty, blank and repeated rows.

    The columns ``row`` and ``n_words`` clash with names that the operators use.
    """
    base, passage = prose(1, 120), prose(2, 90)
    texts = [base, base, base.upper(), edited(base, 60), edited(base, 9), edited(base, 45), prose(3, 200),
             f"{prose(4, 60)}\n{passage}\n{prose(5, 50)}", f"{prose(6, 70)} {passage}", None, "", "  \n ", "one", "One",
             "été à Noël", "漢字 かな", "a" * 3_000, prose(7, 6_000), "¿…? — 12", "Released under the MIT License."]
    rows = [(i, t, "x" if i % 4 else None, "big" if i % 3 else "small", "r", None) for i, t in enumerate(texts)]
    rows += [rows[6], rows[0], (3, prose(8, 40), None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)

"""Grouping of spelling variants: rare words that differ from a far more frequent one by a single letter.

Words are compared by asymmetric chunks. Of two words that differ by one edit,
the shorter contributes its two halves, and the edit leaves one of them whole;
the other word contributes the pieces that could be that half: at the same
place, or one further if a letter came in before it. Thousands of words share
a half such as ``tion``, so the same rule is applied to the remaining half once
more, and a join key holds three quarters of a word. Every pair that shares a
key is then verified.

Everything is a grouping or an equi-join on built-in functions. The vocabulary
is joined, never the running text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ioclake.llm.storage import written

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 6  # letters of a word that is compared
LEAST_COUNT = 5   # occurrences of a word that is compared
DOMINANCE = 5     # how many times as frequent the proper form is


def words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``: every run of letters in every ``text``, A to Z in lower case; null texts have none."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def _keys(vocabulary: DataFrame, inserted: int) -> DataFrame:
    """Every word with one quarter cut out, four rows a word.

    ``size`` is the length of the shorter word of a pair. With ``inserted`` = 1
    the word is the longer one, and the quarter cut out holds one letter more.
    """
    size = F.length("word") - inserted
    half = F.floor(size / 2)
    cuts = F.array(F.lit(0), F.floor(half / 2), half, half + F.floor((size - half) / 2), size).cast("array<int>")
    word = F.col("word")
    rest = lambda i: F.concat(word.substr(F.lit(1), F.get(cuts, i)), F.lit("|"),
                              word.substr(F.get(cuts, i + 1) + F.lit(inserted + 1), F.length(word)))
    return vocabulary.select("word", "n", size.alias("size"),
                             F.explode(F.transform(F.sequence(F.lit(0), F.lit(3)), rest)).alias("key"))


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Pairs of different words that one inserted, deleted or replaced letter turns into each other.

    ``vocabulary`` has ``word, n``, each word once. Returns ``word, n, other,
    other_n``, every pair in both directions, once each.
    """
    chunks = _keys(vocabulary, 0)
    grams = _keys(vocabulary, 0).withColumn("longer", F.lit(False)).union(
        _keys(vocabulary, 1).withColumn("longer", F.lit(True)))
    grams = grams.select("size", "key", "longer", F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = (chunks.join(grams, ["size", "key"]).where("longer or word < other")
             .where(F.levenshtein("word", "other", 1) == 1)
             .select("word", "n", "other", "other_n").distinct())
    return pairs.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("turned")).selectExpr(
        "if(turned, other, word) word", "if(turned, other_n, n) n",
        "if(turned, word, other) other", "if(turned, n, other_n) other_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` of every word with a form: where its chain of forms ends.

    A form is several times as frequent as its word, so chains are short and
    never closed. Each round doubles the steps taken.
    """
    links = forms.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        links = written(links, "links")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))


def variants(occurrences: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
             dominance: int = DOMINANCE) -> DataFrame:
    """Group the words of a corpus; ``occurrences`` has one row per occurrence of a ``word``.

    Words of ``least_length`` letters or more that occur ``least_count`` times or
    more are returned with their count ``n``, the number of near words
    ``n_near``, the proper ``form`` with its count ``form_n``, and the ``root``.
    The form is the most frequent near word (ties: the smallest), provided it is
    ``dominance`` times as frequent; otherwise null. The root is where following
    the forms ends, or the word itself. Null words are left out, and an empty
    table gives an empty result.
    """
    vocabulary = written(occurrences.where(F.length("word") >= least_length)
                         .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "vocabulary")
    near = near_pairs(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form"))).alias("top"))
    proper = -F.col("top.rank") >= dominance * F.col("n")
    forms = written(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(proper, F.col("top.form")).alias("form"), F.when(proper, -F.col("top.rank")).alias("form_n")), "forms")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

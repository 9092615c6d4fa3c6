"""Language identification that also labels the spans of mixed-language texts.

Every word is scored for every learned language from its letter n-grams. The
script of a word narrows its languages to those seen in that script. The best
labelling of a whole text is the Viterbi path over its words, where each change
of language costs ``SWITCH_PENALTY``; the language that covers most of the text
is the text's language. A second path tells words of the learned languages from
those of any other, by how likely their n-grams are at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.llm.wordhash import byte_class, flat_bytes, pieces

UNDETERMINED = "und"
SAMPLE_DOCS = 2_000     # labelled documents per language that the model is fitted on, about
SWITCH_PENALTY = 12.0   # log-odds that a change of language must gain
WRONG_SCRIPT = -30.0    # score of a word in a script its language was not seen in
SCRIPT_SHARE = 0.01     # least share of a language's text for a script to count as its own
_SLICE = 256            # words of a text that are labelled in one run
_TABLE = 1 << 16
_BATCH_BYTES = 1 << 20   # of text that is labelled at a time; its scores take many times as much

_LETTERS = byte_class((0x61, 0x7A), (0x80, 0xFF))

# Scripts by the first UTF-8 byte of their characters: 1 Latin, 2 Greek, 3 Cyrillic, 4 Armenian and
# Hebrew, 5 Arabic and Syriac, 6 Indic and South-East Asian, 7 Georgian to Ethiopic and Khmer,
# 8 kana and CJK symbols, 9 Han, 10 Hangul, 11 beyond the basic plane. Other bytes have none.
_SCRIPTS = np.zeros(256, np.uint8)
for _script, _first, _last in ((1, 0x61, 0x7A), (1, 0xC3, 0xCA), (2, 0xCD, 0xCF), (3, 0xD0, 0xD3), (4, 0xD4, 0xD7),
                               (5, 0xD8, 0xDF), (6, 0xE0, 0xE0), (7, 0xE1, 0xE1), (8, 0xE3, 0xE3), (9, 0xE4, 0xE9),
                               (10, 0xEA, 0xED), (11, 0xF0, 0xF4)):
    _SCRIPTS[_first:_last + 1] = _script
_N_SCRIPTS = 12


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased texts as bytes, everything between words as spaces, and their offsets."""
    data, offsets = flat_bytes(pc.utf8_lower(texts))
    return np.where(_LETTERS[data], data, np.uint8(32)), offsets


def _features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the 2-gram and the 4-gram that end at each byte."""
    padded = np.concatenate([np.full(3, 32, np.uint32), data])
    two = padded[2:-1] << 8 | padded[3:]
    four = ((padded[:-3] << 8 | padded[1:-2]) << 16 | two) * np.uint32(2654435761)
    return two, four >> np.uint32(16)


def _log_shares(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * _TABLE))


def _least_likely(halves: list[np.ndarray]) -> np.ndarray:
    """Mean log-likelihood of an n-gram, per language, from which a text counts as written in it.

    ``halves`` has the n-gram counts (half, language, n-gram) of each table. One half of the labelled
    documents is scored by the other: the level lies midway between the language's own documents and the
    likeliest of the other languages, or n-grams never seen if there is no other.
    """
    own, other = 0.0, 0.0
    for fitted, asked in halves:
        logs = _log_shares(fitted)
        asked = np.where(asked.sum(1, keepdims=True) > 0, asked, fitted)
        means = asked @ logs.T / np.maximum(asked.sum(1, keepdims=True), 1)  # language of the text x of the model
        own = own + means.diagonal()
        other = other + (np.where(np.eye(len(means), dtype=bool), -np.inf, means) if len(means) > 1 else logs.min(1)[None])
    return (own + other.max(0)) / 2


class Model:
    """Scores of letter n-grams per language, and the scripts each language is written in.

    ``two`` and ``four`` have the n-gram counts of two halves of the documents: half, language, n-gram.
    """

    def __init__(self, languages: list[str], two: np.ndarray, four: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        self.tables = []
        self.least_likely = _least_likely([two, four])
        for counts in (two.sum(0), four.sum(0)):
            logs = _log_shares(counts)
            # The last column is the mean, which makes likelihoods of the differences from it.
            self.tables.append(np.ascontiguousarray(np.vstack([logs - logs.mean(0), logs.mean(0)]).T.astype(np.float32)))
        share = scripts / np.maximum(scripts.sum(1, keepdims=True), 1)
        known = (share >= SCRIPT_SHARE).T
        known[0] = True
        self.learned_scripts = known.any(1)
        self.script_scores = np.where(known | ~known.any(1, keepdims=True), 0, WRONG_SCRIPT).astype(np.float32)

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of every word (row) for every language (column), and how far it is above the least likely text of each."""
        two, four = _features(data)
        # A word's n-grams include the one that ends in the space behind it.
        edges = np.empty(2 * len(starts), np.int64)
        edges[0::2], edges[1::2] = starts, np.minimum(ends + 1, len(data))
        edges = np.minimum(edges, len(data) - 1)
        sums = np.add.reduceat(self.tables[0][two] + self.tables[1][four], edges, axis=0)[0::2]
        scores = np.ascontiguousarray(sums[:, :-1])
        above = scores + sums[:, -1:] - (ends + 1 - starts)[:, None] * self.least_likely
        scripts = np.maximum.reduceat(_SCRIPTS[data], starts)
        scores[~self.learned_scripts[scripts]] = 0  # no evidence for any language
        return scores + self.script_scores[scripts], above + self.script_scores[scripts]


def _counter(key: tuple, table: pa.Table) -> pa.Table:
    """n-gram and script counts of one language's sample."""
    two, four = np.zeros((2, _TABLE), np.int64), np.zeros((2, _TABLE), np.int64)
    scripts, seen = np.zeros(256, np.int64), 0
    for batch in pieces(iter(table.to_batches()), "text", _BATCH_BYTES):
        rows = np.arange(seen, seen + batch.num_rows)
        seen += batch.num_rows
        for half in (0, 1):
            texts = batch.column("text").filter(pa.array(rows % 2 == half))
            if not len(texts):
                continue
            data, _ = _letters(texts)
            ids = _features(data)
            in_words = ids[0] != 0x2020  # not between two spaces
            for total, grams in zip((two, four), ids):
                total[half] += np.bincount(grams[in_words], minlength=_TABLE)
            scripts += np.bincount(data, minlength=256)
    by_script = np.bincount(_SCRIPTS, scripts, _N_SCRIPTS).astype(np.int64)
    by_script[0] = 0
    return pa.table({"lang": [key[0].as_py()], "two": [two.tobytes()], "four": [four.tobytes()],
                     "scripts": [by_script.tobytes()]})


def train(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model | None:
    """Fit a model on ``text, lang`` rows; rows without either are left out.

    About ``sample_docs`` rows per language are used, picked by a hash of the
    text, so the fitted model is small whatever the input. None without rows.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    keep = F.lit(False)
    for lang, n in sizes.items():
        keep = keep | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(1 << 30))
                                                  < int(min(1.0, sample_docs / n) * (1 << 30))))
    rows = (labelled.where(keep).groupBy("lang")
            .applyInArrow(_counter, "lang string, two binary, four binary, scripts binary").collect())
    rows.sort(key=lambda r: (-sizes[r.lang], r.lang))
    stack = lambda name: np.stack([np.frombuffer(r[name], np.int64) for r in rows])
    halves = lambda name: stack(name).reshape(len(rows), 2, _TABLE).swapaxes(0, 1)
    return Model([r.lang for r in rows], halves("two"), halves("four"), stack("scripts"))


def _best_before(scores: np.ndarray, firsts: np.ndarray, n_slices: np.ndarray, penalty: float) -> np.ndarray:
    """Best score of any labelling up to each word, by the word's language.

    ``scores`` is words x slices x languages; text k owns ``n_slices[k]`` slices
    from ``firsts[k]`` on. All slices advance together: first from every
    possible start, then from the true score at their start.
    """
    steps, slices, n = scores.shape
    through = np.where(np.eye(n, dtype=bool), 0, -penalty).astype(np.float32)[None].repeat(slices, 0)
    for t in range(steps):
        through = np.maximum(through, through.max(2, keepdims=True) - penalty) + scores[t][:, None]
    start = np.zeros((slices, n), np.float32)
    for k in range(1, int(n_slices.max(initial=0))):
        at = firsts[n_slices > k] + k
        start[at] = (start[at - 1][:, :, None] + through[at - 1]).max(1)
        start[at] -= start[at].max(1, keepdims=True)
    best = np.empty_like(scores)
    for t in range(steps):
        start = np.maximum(start, start.max(1, keepdims=True) - penalty) + scores[t]
        best[t] = start
    return best


def viterbi(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Language of every word on the best path through its text.

    ``scores`` has the words of all texts in a row, ``counts`` the words of each
    text. A word's language is the one with the best labelling through it, which
    is the Viterbi path up to ties; ties go to the earlier language.
    """
    n_slices = -(-counts // _SLICE)
    firsts = np.cumsum(n_slices) - n_slices
    text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    step, at = within % _SLICE, firsts[text] + within // _SLICE
    grid = np.zeros((min(_SLICE, int(counts.max(initial=0))), int(n_slices.sum()), scores.shape[1]), np.float32)
    grid[step, at] = scores
    before = _best_before(grid, firsts, n_slices, penalty)
    # The same from the end: slices in reverse order, words in reverse order.
    after = _best_before(grid[::-1, ::-1], (grid.shape[1] - firsts - n_slices)[::-1], n_slices[::-1], penalty)
    return (before + after[::-1, ::-1] - grid)[step, at].argmax(1)


def _labeller(shared):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model | None = shared.value
        for batch in pieces(batches, "text", _BATCH_BYTES):
            texts = batch.column("text")
            data, offsets = _letters(texts)
            inside = np.concatenate([[False], data != 32, [False]])
            before, after = inside[:-2].copy(), inside[2:].copy()
            cuts = offsets[(offsets > 0) & (offsets < len(data))]
            before[cuts], after[cuts - 1] = False, False
            starts = np.flatnonzero(inside[1:-1] & ~before)
            ends = np.flatnonzero(inside[1:-1] & ~after) + 1
            first = np.searchsorted(starts, offsets)
            counts = np.diff(first)
            n = batch.num_rows
            langs, scores, known, spans = [UNDETERMINED] * n, [0.0] * n, [0.0] * n, [[] for _ in range(n)]
            if len(starts) and model:
                by_language, above = model.word_scores(data, starts, ends)
                path = viterbi(by_language, counts)
                text = np.repeat(np.arange(n), counts)
                above = above[np.arange(len(path)), path]
                # Few words are no evidence against the learned languages: a text starts in them.
                above[first[:-1][counts > 0]] += SWITCH_PENALTY
                learned = viterbi(np.stack([above, np.zeros_like(above)], 1), counts) == 0
                in_learned = np.bincount(text, (ends - starts) * learned, n)
                covered = np.zeros((n, len(model.languages)))
                np.add.at(covered, (text, path), ends - starts)
                plain = np.concatenate([[0], np.cumsum(data < 128) - np.cumsum(data == 32)])
                has_letter = np.diff(plain[offsets]) > 0
                new = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (text[1:] != text[:-1])]))
                last = np.concatenate([new[1:], [len(path)]])
                for k in np.flatnonzero((counts > 0) & ~has_letter).tolist():
                    has_letter[k] = any(map(str.isalpha, texts[k].as_py()))
                for k in np.flatnonzero((counts > 0) & has_letter).tolist():
                    best = int(covered[k].argmax())
                    langs[k], scores[k] = model.languages[best], float(covered[k][best] / covered[k].sum())
                    known[k] = float(in_learned[k] / covered[k].sum())
                for a, b in zip(new.tolist(), last.tolist()):
                    k = text[a]
                    if has_letter[k]:
                        spans[k].append({"first": a - int(first[k]), "last": b - int(first[k]),
                                         "lang": model.languages[path[a]]})
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(langs), pa.array(scores), pa.array(known),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()),
                                                     ("lang", pa.string())])))],
                names=["row", "lang_pred", "score", "confidence", "spans"])

    return label


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """Predict the language of every row's ``text``.

    Returns all columns of ``docs`` as ``row``, with ``lang_pred``; ``score``,
    the share of the text in that language; ``confidence``, the share that is in
    learned languages at all; and ``spans``, the runs of words (first, last
    exclusive) in one language. Words are runs of letters. A text
    that is null or has no letter is ``und`` with score and confidence 0 and no spans, and so is
    every text without a model. A text in a script that no language was learned
    in gets the most frequent one, with a confidence near 0.
    """
    columns = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"].alias("text"))
    row = columns.schema["row"].dataType.simpleString()
    return columns.mapInArrow(
        _labeller(docs.sparkSession.sparkContext.broadcast(model)),
        f"row {row}, lang_pred string, score double, confidence double, spans array<struct<first: bigint, last: bigint, lang: string>>")


def held_out(doc_id) -> F.Column:
    """Documents that the model never learns from: a third, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of the documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out(docs["doc_id"])))
    return identify(docs.select("doc_id", "text"), model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score",
        F.size("spans").alias("n_spans"))

"""Encoding texts word by word with a tokenizer that treats words alone.

Some tokenizers drop white space and never merge across it. The ids of a text
are then the ids of its words in a row, and each different word has to be
encoded once, not every time it occurs.
"""

from __future__ import annotations

from itertools import chain, islice

import numpy as np

MOST_WORDS = 1 << 20  # words remembered at a time; then the memory starts afresh


class _Numbers(dict):
    """Numbers strings from 0 in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


class WordEncoder:
    """Encodes texts with a ``tokenizers`` tokenizer, remembering the ids of words if it treats them alone.

    A word is one or two pieces: a full stop or comma behind letters is a piece
    of its own, and ASCII letters are looked up in lower case if the tokenizer
    lower-cases them anyway.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = not encode(" \n ") and encode("One two.\nthree") == [
            i for piece in ("one", "two", ".", "three") for i in encode(piece)]
        vocabulary = tokenizer.get_vocab() if self.by_word else {}
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        """Free the memory of all words seen so far."""
        self.words, self.pieces = _Numbers(), _Numbers()
        self.of_word = np.empty((0, 2), np.int64)  # the pieces of each word
        self.first, self.length, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)
        for word in ("", ".", ","):
            self.words[word]
        self._learn([*self.words])

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Add the pieces of new words, which are in the order of their numbers."""
        known, number = len(self.pieces), self.pieces.__getitem__
        of_word = []
        for word in words:
            mark = 0
            if word[-1:] in (".", ",") and word[:-1].isalpha():
                word, mark = word[:-1], number(word[-1])
            of_word += number(word.lower() if word.isascii() and word.isalpha() else word), mark
        self.of_word = np.concatenate([self.of_word, np.array(of_word, np.int64).reshape(-1, 2)])
        new = [*islice(self.pieces, known, None)]
        lengths = np.zeros(len(new), np.int64)
        letters = np.fromiter(map(str.isalpha, new), bool, len(new))
        together = [piece for piece, plain in zip(new, letters) if plain]
        # Letters are encoded as one text and cut behind each end of a word, unless a
        # letter that decomposes has split its word.
        ids = np.array(self._encoded([" ".join(together)])[0], np.uint32)
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) != len(together) or (len(ends) and ends[-1] != len(ids)):
            letters[:] = False
            ids, ends = ids[:0], ends[:0]
        lengths[letters] = np.diff(ends, prepend=0)
        alone = self._encoded([piece for piece, plain in zip(new, letters) if not plain])
        lengths[~letters] = [*map(len, alone)]
        first = np.empty(len(new), np.int64)
        first[letters] = np.cumsum(lengths[letters]) - lengths[letters]
        first[~letters] = len(ids) + np.cumsum(lengths[~letters]) - lengths[~letters]
        self.first = np.append(self.first, len(self.ids) + first)
        self.length = np.append(self.length, lengths)
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(alone), np.uint32)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text, without special tokens added."""
        if not self.by_word:
            return [np.array(x, np.uint32) for x in self._encoded(texts)]
        if not texts:
            return []
        if len(self.words) > MOST_WORDS:
            self.forget()
        words: list[str] = []
        stops = []
        for text in texts:
            words += text.replace("\n", " ").split(" ")
            stops.append(len(words))
        numbers = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        if len(self.words) > len(self.of_word):
            self._learn([*islice(self.words, len(self.of_word), None)])
        pieces = self.of_word[numbers].ravel()
        length = self.length[pieces]
        ends = np.cumsum(length)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.first[pieces] - ends + length, length)]
        return np.split(ids, ends[2 * np.array(stops[:-1], np.int64) - 1])


_encoders: dict[str, WordEncoder] = {}


def encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this process for a tokenizer file; a worker keeps it from task to task, but should ``forget`` the words."""
    if tokenizer_file not in _encoders:
        from tokenizers import Tokenizer
        _encoders[tokenizer_file] = WordEncoder(Tokenizer.from_file(tokenizer_file))
    return _encoders[tokenizer_file]

"""Encode whole texts with a vocabulary file of the tokenizers library, each distinct word once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KNOWN_WORDS = 1 << 19

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# A word with the white space before it, ending early at a comma or full stop.  Tokens never reach over the ends of
# such pieces, so each can be encoded apart.
_PIECES = re.compile(rf"[ \n]?[{_LETTERS}]+(?=[.,\n ])|[ \n]*[^ \n]+|[ \n]+")
_PLAIN = re.compile(rf" [{_LETTERS}]+")
# Most texts have the same pieces when simply split at spaces, after one is set before each of these marks.
_MARKS = (",", ".", "\n")
_UNUSUAL = rf"[^{_LETTERS}0-9][.,]|[ \n][ \n]|[ \n]\z|\A[ \n.,]|\A\z"
# Stands at the start of a text, whose first word has no space before it.
_START = "\x01"
# Other white space and special tokens can tie neighbouring pieces together; such texts are encoded whole.
_TIES = r"<\||[\x01\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _written(piece: str) -> str:
    """A piece as it stands in the text.  Pieces are named without the space before them, unless a mark or the start of
    the text shows that there is none."""
    return piece[1:] if piece[0] == _START else piece if piece[0] in _MARKS else " " + piece


def _named(written: str) -> str:
    return written[1:] if written[0] == " " and written[1:2] not in ("", *_MARKS) else _START + written


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self):
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number


class Encoder:
    """Gives the ids of texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Keeps the ids of at most KNOWN_WORDS words and those of one call.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._number = _Numbers()
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _encoded(self, words: list[str]) -> list[list[int]]:
        """Ids of each word.  Plain words are split in one call, which saves most of the cost of a call for each."""
        part, text = self._tokenizer, "".join(words)
        if part.normalizer:
            text = part.normalizer.normalize_str(text)
        split = part.pre_tokenizer.pre_tokenize_str(text)
        if len(split) != len(words):
            return [x.ids for x in part.encode_batch(words, add_special_tokens=False)]
        return [[token.id for token in part.model.tokenize(piece)] for piece, _ in split]

    def _learn(self) -> None:
        words, self._number.fresh = list(map(_written, self._number.fresh)), []
        plain = [bool(_PLAIN.fullmatch(word)) for word in words]
        apart = iter(self._encoded([w for w, is_plain in zip(words, plain) if is_plain]))
        others = iter(self._tokenizer.encode_batch([w for w, is_plain in zip(words, plain) if not is_plain],
                                                   add_special_tokens=False))
        found = [next(apart) if is_plain else next(others).ids for is_plain in plain]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
        self._ids = np.concatenate([self._ids, flat])

    def _pieces(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Numbers of the pieces of texts without unusual places, each different piece looked up once."""
        texts = pc.binary_join_element_wise(_START, texts, "")
        for mark in _MARKS:
            texts = pc.replace_substring(texts, mark, " " + mark)
        parts = pc.split_pattern(texts, " ")
        found = parts.flatten().dictionary_encode()
        number = np.fromiter(map(self._number.__getitem__, found.dictionary.to_pylist()), np.int64)[np.asarray(found.indices)]
        return np.split(number, np.cumsum(pc.list_value_length(parts))[:-1])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the ids of each text of a column without nulls."""
        if len(self._number) > KNOWN_WORDS:
            self._forget()
        tied, unusual = (np.asarray(pc.match_substring_regex(texts, x)) for x in (_TIES, _UNUSUAL))
        usual = texts.filter(pa.array(~tied & ~unusual))
        simple = iter(self._pieces(usual) if len(usual) else ())
        numbers = [None if is_tied else next(simple) if not is_unusual else
                   np.fromiter(map(self._number.__getitem__, map(_named, _PIECES.findall(text.as_py()))), np.int64)
                   for text, is_tied, is_unusual in zip(texts, tied, unusual)]
        if self._number.fresh:
            self._learn()
        for text, number in zip(texts, numbers):
            if number is None:
                yield np.array(self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.uint32)
                continue
            start, size = self._ends[number], self._ends[number + 1] - self._ends[number]
            ends = np.cumsum(size)
            yield self._ids[np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


@cache
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, kept by a Python worker from task to task."""
    return Encoder(path)

"""Token ids of texts, looked up word by word.

Byte-level tokenizers split texts into words before they merge bytes, and most words of a text have
been seen before.  Remembering the ids of words is several times faster than encoding whole texts.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable

import regex

#: Words per generation; two of them take up to 150 MB.
CACHED_WORDS = 400_000
#: Pieces into which the tokenizer splits texts before merging bytes.
_PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A piece always starts at a blank before a visible character (U+180E counted as white space once).
_BLANK = re.compile(r" (?=[^\s\u180e])")
#: Characters up to here are letters, digits or marks in every version of Unicode.
_LAST_SETTLED = "\u024f"


def byte_letters() -> dict[int, str]:
    """The letters by which byte-level vocabularies write bytes: visible ones stand for themselves,
    the others for code points from 256 on, in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """Ids (as bytes) by word; unknown words are learnt, and words not used for long are forgotten.

    The words in use move to a new generation each time the current one is full.
    """

    def __init__(self, learn: Callable[[str | bytes], bytes], limit: int = CACHED_WORDS):
        super().__init__()
        self._learn, self._limit, self._older = learn, limit, {}

    def forget(self) -> None:
        """Free the memory, as workers live on after their task."""
        self.clear()
        self._older = {}

    def __missing__(self, word: str | bytes) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._learn(word)
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[word] = ids
        return ids


def piece_ids(tokenizer) -> Callable[[str], bytes]:
    """A function that merges the bytes of one piece of text and returns its ids."""
    merge, letters = tokenizer.model.tokenize, str.maketrans(byte_letters())
    blank = byte_letters()[32]

    def ids(piece: str) -> bytes:
        if piece[0] == " " and piece[1:].isalpha() and piece.isascii():  # the most frequent kind
            written = blank + piece[1:]
        else:
            written = piece.encode().decode("latin-1").translate(letters)
        return array("I", [t.id for t in merge(written)]).tobytes()

    return ids


class _NotAlone(Exception):
    """A stretch between blanks that can't be encoded without its neighbours."""


class ByteEncoder:
    """Encodes texts like a byte-level tokenizer without a normaliser does."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._markers = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._piece = piece_ids(self._tokenizer)
        self._pieces = WordIds(self._piece)
        self._words = WordIds(self._word)

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _text(self, text: str) -> bytes:
        if text and max(text) > _LAST_SETTLED:
            return self._whole(text)
        return b"".join([self._pieces[p] for p in _PIECES.findall(text)])

    def _word(self, word: str) -> bytes:
        """The ids of ``word`` with the blank before it."""
        if word.isalpha() and max(word) <= _LAST_SETTLED:  # one piece, remembered as a word
            return self._piece(" " + word)
        if not word or word[0].isspace() or word[0] == "\u180e":
            raise _NotAlone
        letters, last = word[:-1], word[-1]
        if last in ".,;:!?" and letters.isalpha() and max(letters) <= _LAST_SETTLED:
            return self._pieces[" " + letters] + self._pieces[last]
        return self._text(" " + word)

    def forget(self) -> None:
        self._pieces.forget()
        self._words.forget()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as 32-bit integers; a missing text has none."""
        if not text:
            return b""
        if any(marker in text for marker in self._markers):
            return self._whole(text)
        first, *others = text.split(" ")
        try:
            return self._text(first) + b"".join([self._words[w] for w in others])
        except _NotAlone:
            first, *others = _BLANK.split(text)
            return self._text(first) + b"".join([self._words[w] for w in others])

"""Token ids of whole texts, by the ``tokenizers`` library with a memo of frequent chunks.

A byte-level BPE vocabulary never merges across the start of a run of white
space, so a text may be cut there and each piece encoded by itself. Most pieces
are words seen before; their ids come from a bounded memo instead of the
library, which makes long corpora several times faster to encode.
"""

from __future__ import annotations

import codecs
import gc
import os
import re
import struct
from collections.abc import Sequence
from operator import attrgetter

from tradeledger.llm.workers import kept_for_stage

VOCABULARY_FILE = "byte_bpe_50k.json"

_LONGEST_REMEMBERED = 64

# Byte-level vocabularies write a byte that is no visible Latin-1 character as one from U+0100 on.
_HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_HIDDEN_CHARACTERS = {byte: chr(0x100 + i) for i, byte in enumerate(_HIDDEN_BYTES)}
_BYTE_CHARACTERS = "".join(_HIDDEN_CHARACTERS.get(byte, chr(byte)) for byte in range(256))
_SHOWN_SPACE = _BYTE_CHARACTERS[0x20]

_token_id = attrgetter("id")


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the 50k byte-level vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


# Letters end a token wherever another character follows, and so does a single
# line end before a visible character.
_LETTERS = re.compile(r"[^\W\d_]+")
_LINE_END = re.compile(r"[^\w\s]*\n(?=\S)")


class _OpenSpace(Exception):
    """A space is followed by more white space, or by nothing: no safe place to cut."""


class _PieceIds(dict):
    """Ids of ``lead + piece`` as little-endian unsigned 32-bit bytes, for each piece."""

    def __init__(self, library, word, lead: str, after: _PieceIds | None, limit: int):
        super().__init__()
        self._library = library
        self._word = word
        self._lead = lead
        self._after = self if after is None else after
        self._limit = limit

    def __missing__(self, piece: str) -> bytes:
        if self._lead and (not piece or piece[0].isspace()):
            raise _OpenSpace
        if len(piece) > _LONGEST_REMEMBERED:
            return self._library(self._lead + piece)
        if piece.isalpha():
            ids = self._word(self._lead + piece)
        elif (m := _LETTERS.match(piece)) and m[0].isalpha():
            known = m[0] in self
            ids = self[m[0]] + self._after[piece[m.end() :]]
            if not known:
                # Likely a rare word: the word alone is enough to remember.
                return ids
        elif not self._lead and (m := _LINE_END.match(piece)):
            ids = self[m[0]] + self[piece[m.end() :]]
        else:
            ids = self._library(self._lead + piece)
        if len(self) >= self._limit:
            # The pieces met first are the most frequent ones.
            for late in list(self)[self._limit // 2 :]:
                del self[late]
        self[piece] = ids
        return ids


def text_encoder(vocabulary: str) -> TextEncoder:
    """This process's encoder: tasks of a stage that follow one another share what it remembers."""
    return kept_for_stage(TextEncoder, vocabulary)


class TextEncoder:
    """Encodes texts as the library does with ``add_special_tokens=False``.

    Strings of special tokens inside a text are ordinary text. ``remembered``
    bounds the memo: at about 200 bytes an entry, the default takes 80 to 100 MB.
    """

    def __init__(self, vocabulary: str, remembered: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._bare = _PieceIds(self._library, self._single, "", None, remembered // 4)
        self._pieces = _PieceIds(self._library, self._single, " ", self._bare, remembered)

    def _library(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _single(self, word: str) -> bytes:
        """Ids of one word (letters, perhaps after a space), straight from the library's model."""
        if not word.isascii():
            word, _ = codecs.charmap_decode(word.encode(), "strict", _BYTE_CHARACTERS)
        elif word[0] == " ":
            word = _SHOWN_SPACE + word[1:]
        ids = [*map(_token_id, self._model.tokenize(word))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit bytes; null is empty."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        try:
            return self._bare[first] + b"".join(map(self._pieces.__getitem__, rest))
        except _OpenSpace:
            return self._library(text)

    def documents(self, texts: Sequence[str | None], end_id: int = 0) -> list[bytes]:
        """Ids of each text followed by ``end_id``."""
        end = struct.pack("<I", end_id)
        # Nothing here forms cycles, and a collection would walk the whole memo.
        collects = gc.isenabled()
        gc.disable()
        try:
            return [self.encode(t) + end for t in texts]
        finally:
            if collects:
                gc.enable()

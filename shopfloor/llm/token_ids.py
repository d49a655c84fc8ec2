"""Token ids of whole text columns, each distinct piece of text tokenized once.

The tokenizers used here never join text across certain places, such as a space
after a word. Cut there, a text's ids are those of its pieces in a row, and a
task meets few distinct pieces. So it works through any length of text at the
speed of array lookups, and never holds a tokenizer's own records of a long text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KNOWN_PIECES = 1 << 19
LATIN = "\u024f"

# Bytes that come just before the last one of a white-space character beyond ASCII.
_BEFORE_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])

# 1: ASCII letters, 2: other visible ASCII; 0: what contractions and special tokens need whole
_KINDS = np.array([1 if chr(c).isalpha() else 2 if c > 32 and chr(c) not in "'|" else 0 for c in range(127)] + [0] * 129, np.uint8)


def _cuts(data: np.ndarray, bounds: np.ndarray, at_letters: bool) -> np.ndarray:
    """Byte offsets at which pieces begin, and the end: row starts and spaces after anything
    but white space. If asked for, also places between ASCII letters and other visible
    ones, and both sides of a line break that stands alone."""
    cut = np.zeros(len(data) + 1, bool)
    solid = (data != 32) & ((data - np.uint8(9)) >= 5)
    solid[1:] &= (data[1:] < 128) | ~_BEFORE_WIDE_SPACE[data[:-1]]
    cut[1:-1] = (data[1:] == 32) & solid[:-1]
    if at_letters:
        kind = _KINDS[data]
        cut[1:-1] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
        alone = 1 + np.flatnonzero((data[1:-1] == 10) & solid[:-2] & (kind[2:] > 0))
        cut[alone] = cut[alone + 1] = True
    cut[bounds] = True
    return np.flatnonzero(cut)


class PieceTokenizer:
    """Maps a block of texts to token ids; ``encode`` gives those of a list of pieces.

    Keeps the ids of up to ``KNOWN_PIECES`` pieces between blocks.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], at_letters: bool):
        self.encode, self.at_letters = encode, at_letters
        self._forget()

    def _forget(self) -> None:
        self.pieces, self.ids, self.ends = pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _places(self, pieces: pa.StringArray) -> np.ndarray:
        """Where each piece stands among the known ones, once new ones have joined them."""
        if len(self.pieces) > KNOWN_PIECES:
            self._forget()
        place = pc.index_in(pieces, value_set=self.pieces)
        new = place.is_null()
        found = self.encode(pieces.filter(new).to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        place = place.fill_null(-1).to_numpy().copy()
        place[place < 0] = len(self.pieces) + np.arange(len(found))
        self.pieces = pa.concat_arrays([self.pieces, pieces.filter(new)])
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        return place

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block's texts in a row, and how many each text has."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(bounds) - 1, np.int64)
        at = _cuts(data, bounds, self.at_letters)
        pieces = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        place = self._places(pieces.dictionary)[pieces.indices.to_numpy()]
        starts, times = self.ends[place], self.ends[place + 1] - self.ends[place]
        upto = np.concatenate([[0], np.cumsum(times)])
        ids = self.ids[np.repeat(starts - upto[:-1], times) + np.arange(upto[-1])]
        return ids.astype(np.int64), np.diff(upto[np.searchsorted(at, bounds)])


def byte_names() -> dict[int, str]:
    """The visible character that byte-level BPE writes for each byte: the byte's own in
    Latin-1 if that is visible, else the next one from U+0100 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b != 173)]
    return {b: chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)}


def word_tokenizer(definition: bytes, specials_as_text: bool = False, keep_space: bool = False, lower: bool = False) -> PieceTokenizer:
    """A byte-level BPE tokenizer from its JSON definition.

    ``specials_as_text`` reads the strings of special tokens as plain text. Pieces of
    Latin letters go straight to the BPE model, with the space before them if
    ``keep_space``; if ``lower``, only those in lower case, ASCII ones made so. The definition's
    own steps would pass them on in the same form, but take much longer.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = specials_as_text
    split, names = tokenizer.model.tokenize, byte_names()

    def plain(piece: str) -> str | None:
        word = piece[1:] if piece[0] == " " else piece
        if not word.isalpha():
            return None
        if word.isascii():
            word = word.lower() if lower else word
        elif max(word) > LATIN or (lower and not (word.islower() and is_normalized("NFC", word))):
            return None
        else:
            word = word.encode().decode("latin-1").translate(names)
        return names[32] + word if keep_space and piece[0] == " " else word

    def encode(pieces: list[str]) -> list[list[int]]:
        words = [plain(p) for p in pieces]
        others = iter(tokenizer.encode_batch_fast([p for p, w in zip(pieces, words) if w is None], add_special_tokens=False))
        return [next(others).ids if w is None else [t.id for t in split(w)] for w in words]

    return PieceTokenizer(encode, at_letters=True)

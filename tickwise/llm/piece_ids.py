"""Token ids of many texts at once: texts are cut into short pieces, and each distinct piece is encoded once.

Cuts are made only between two characters that the tokenizer never joins, so
the ids of a text's pieces are those of the text. A piece is often a word with
the blank before it; where the rules below are unsure, pieces are longer.
Cutting, looking up and gathering ids work on whole Arrow batches; only
pieces not met before reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Kinds of UTF-8 bytes: ASCII letters, digits, signs, the apostrophe, the blank, other ASCII white
# space, parts of other characters, and bytes that may belong to white space outside ASCII.
LETTER, DIGIT, SIGN, QUOTE, BLANK, SPACE, OTHER, UNSURE = range(8)
PLAIN = (LETTER, DIGIT, SIGN, QUOTE)
TEXT_BYTES = 8 << 20
KNOWN_PIECES = 1 << 21


def _kind(byte: int) -> int:
    if byte >= 128:
        return UNSURE if byte in (0xC2, 0xE1, 0xE2, 0xE3) else OTHER
    if 28 <= byte <= 31:
        return UNSURE
    if chr(byte).isalnum():
        return DIGIT if chr(byte).isdigit() else LETTER
    if 9 <= byte <= 13 or byte == 32:
        return BLANK if byte == 32 else SPACE
    return QUOTE if byte == ord("'") else SIGN


def cuts_byte_level(second: int, before: int, here: int, after: int) -> bool:
    """Whether byte-level BPE never joins ``before`` and ``here``, given the bytes around them.

    A word takes the one blank before it, so a blank leaves earlier white
    space; an apostrophe may start a contraction, so nothing is cut after it.
    """
    starts_word = here == BLANK and after in (*PLAIN, OTHER)
    changes = before in (LETTER, DIGIT, SIGN) and here in (*PLAIN, BLANK, SPACE) and here != before and (before, here) != (SIGN, QUOTE)
    lone_space = before == SPACE and second in PLAIN and here in (*PLAIN, OTHER)
    return starts_word or changes or lone_space or (before == QUOTE and here in (BLANK, SPACE))


def cuts_words(second: int, before: int, here: int, after: int) -> bool:
    """The same for tokenizers that drop white space and take digits one by one.

    Marks outside ASCII may join the character before them, never one after them.
    """
    ends_word = here in (BLANK, SPACE) and before not in (BLANK, SPACE)
    changes = before in (LETTER, SIGN) and here in PLAIN and here != before and (before, here) != (SIGN, QUOTE)
    return ends_word or changes or (before == DIGIT and here in PLAIN)


class PieceEncoder:
    """Encodes texts with ``encode``, which takes new pieces and returns the ids of each.

    ``cuts`` is one of the rules above. Up to ``KNOWN_PIECES`` pieces are
    remembered, as flat arrays; beyond that, the memory starts anew. With
    ``lower_ascii`` pieces differing in the case of A-Z count as one.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], cuts: Callable[[int, int, int, int], bool], lower_ascii: bool = False):
        self.encode_pieces = encode
        self.kinds = np.array([_kind(b) for b in range(256)], np.uint16)
        self.rule = np.array([cuts(i >> 9, i >> 6 & 7, i >> 3 & 7, i & 7) for i in range(8**4)])
        self.lower = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8) if lower_ascii else None
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.binary())
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of consecutive texts end to end and each text's number of ids, some ``TEXT_BYTES`` at a time; nulls count as empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + TEXT_BYTES, side="right")) - 1)
            yield self._encode(content[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
            first = last

    def _encode(self, content: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(content):
            return np.zeros(0, np.uint32), np.zeros(len(ends) - 1, np.int64)
        borders = self._borders(content, ends)
        if self.lower is not None:
            content = self.lower[content]
        pieces = pa.Array.from_buffers(pa.binary(), len(borders) - 1, [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(content))])
        distinct = pieces.dictionary_encode()
        places = self._places(distinct.dictionary)[distinct.indices.to_numpy()]
        sizes = self.sizes[places]
        before = np.cumsum(sizes) - sizes
        ids = self.ids[np.repeat(self.starts[places] - before, sizes) + np.arange(int(sizes.sum()))]
        until = np.append(before, len(ids))[np.searchsorted(borders, ends)]
        return ids, np.diff(until)

    def _borders(self, content: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where pieces start, and the end of the content; every text starts a piece."""
        here = self.kinds[content]
        after = np.append(here[1:], np.uint16(SPACE))
        after[ends[1:][ends[1:] > 0] - 1] = SPACE  # what follows a text's last byte belongs to another text
        before = np.concatenate([[np.uint16(SPACE)] * 2, here])
        cut = self.rule[before[:-2] << 9 | before[1:-1] << 6 | here << 3 | after]
        cut = np.append(cut, True)
        cut[ends] = True
        return np.flatnonzero(cut)

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where each of the distinct ``pieces`` is remembered; new ones are encoded first."""
        if len(self.known) + len(pieces) > KNOWN_PIECES:
            self._forget()
        found = pc.index_in(pieces, value_set=self.known)
        new = pieces.filter(found.is_null())
        places = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        places[places < 0] = len(self.known) + np.arange(len(new))
        if len(new):
            ids = self.encode_pieces(new.to_pylist())
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, np.fromiter((i for part in ids for i in part), np.uint32, int(sizes.sum()))])
            self.known = pa.concat_arrays([self.known, new])
        return places


# A word of letters that are a word part in every tokenizer here, with the blank before it: ASCII and Latin-1 letters.
PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")


def byte_letters() -> dict[int, int]:
    """Code points that byte-level vocabularies write for bytes: visible Latin-1 characters stand for themselves, other bytes follow from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(hidden)}


def library_encoder(model: str, words_only: bool = False) -> Callable[[list[bytes]], list[list[int]]]:
    """Encode pieces with a tokenizers-library model, given as JSON; special tokens in them are ordinary text.

    Plain words need no splitting or normalising, so they go straight to the
    model's merges. ``words_only`` is for models that drop white space and
    take lower case.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    merges, letters = tokenizer.model, byte_letters()
    blank = chr(letters[ord(" ")])

    def spelled(word: bytes) -> str:
        return word.decode().replace(" ", blank) if word.isascii() else word.decode("latin-1").translate(letters)

    def encode(pieces: list[bytes]) -> list[list[int]]:
        plain = [PLAIN_WORD.fullmatch(p) is not None for p in pieces]
        others = [p.decode() for p, is_plain in zip(pieces, plain) if not is_plain]
        rest = iter(tokenizer.encode_batch(others, add_special_tokens=False))
        words = (p.decode().lower().strip().encode() if words_only else p for p in pieces)
        return [[t.id for t in merges.tokenize(spelled(w))] if is_plain else next(rest).ids for w, is_plain in zip(words, plain)]

    return encode

"""Split whole text columns into the pieces that a byte-level BPE vocabulary encodes alone.

The pieces follow the vocabulary's usual pattern: contractions, runs of letters, digits or
other characters with a space before them, and white space. They are found for many texts
at once from each character's class and its neighbours'.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from newsloom.llm.words import mixed, powers, text_chunks

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)


@functools.cache
def _character_classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER, "Z": _SPACE}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    classes[[9, 10, 11, 12, 13, 0x85]] = _SPACE
    # The tokenizers library may know newer characters than Python does: ask it about those.
    unknown = "".join(chr(c) for c in np.flatnonzero(classes == _OTHER).tolist() if unicodedata.category(chr(c)) == "Cn")
    recent = regex.findall(r"[\p{L}\p{N}]", unknown)
    for kind, mark in ((_LETTER, "a"), (_NUMBER, "1")):
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str("".join(f"{mark}{c}\n" for c in recent))
        apart = {start for _, (start, _) in split}
        classes[[ord(c) for i, c in enumerate(recent) if 3 * i + 1 not in apart]] = kind
    return classes


def piece_starts(chars: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Where pieces start, given the code points and the positions where a new text starts."""
    kind = _character_classes()[chars]
    n = len(chars)
    begins = np.zeros(n + 3, bool)
    begins[fresh] = True
    begins[n:] = True
    run = begins[:n].copy()
    run[1:] |= kind[1:] != kind[:-1]
    space = kind == _SPACE
    blank_before = np.zeros(n, bool)
    blank_before[1:] = (chars[:-1] == 32) & ~begins[1:n]
    starts = run & (space | ~blank_before)
    starts[:-1] |= space[:-1] & ~space[1:] & ~begins[1:n]
    quotes = np.flatnonzero((chars == 39) & run & ~blank_before)
    if len(quotes):
        padded = np.concatenate([chars, np.zeros(3, chars.dtype)])
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = ~begins[quotes + 1] & np.isin(one, [115, 116, 109, 100])
        pair = ((one == 114) & (two == 101)) | ((one == 118) & (two == 101)) | ((one == 108) & (two == 108))
        pair &= ~begins[quotes + 1] & ~begins[quotes + 2]
        starts[quotes[short | pair] + 1] = False
        after = np.concatenate([quotes[short] + 2, quotes[pair] + 3])
        starts[after[after < n]] = True
    return np.flatnonzero(starts)


@dataclass
class Pieces:
    """Pieces of a run of texts: the joined text, spans in it and the texts' first pieces."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    heads: np.ndarray
    hashes: np.ndarray


def text_pieces(texts: pa.Array, specials: tuple[str, ...] = ()) -> Iterator[tuple[int, int, Pieces]]:
    """Yield (first row, end row, pieces) for runs of rows.

    A special token in a text is a piece of its own and ends the text before it.
    """
    pattern = re.compile("|".join(map(re.escape, specials))) if specials else None
    for first, end, data, offsets in text_chunks(texts):
        whole = data.tobytes().decode("utf-8")
        chars = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        fresh = heads[heads < len(chars)]
        found = [m.span() for m in pattern.finditer(whole)] if pattern else []
        if found:  # not those that would join the end of a text to the start of the next
            found = [(a, b) for (a, b), h in zip(found, heads[np.searchsorted(heads, [a for a, _ in found], "right")].tolist()) if b <= h]
            fresh = np.concatenate([fresh, np.array([x for span in found for x in span if x < len(chars)], np.int64)])
        starts = piece_starts(chars, fresh) if len(chars) else np.zeros(0, np.int64)
        for a, b in found:
            starts = np.delete(starts, slice(np.searchsorted(starts, a, "right"), np.searchsorted(starts, b)))
        ends = np.append(starts[1:], len(chars))[: len(starts)]
        yield first, end, Pieces(whole, starts, ends, np.searchsorted(starts, heads), _hashes(chars, starts, ends))


def _hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(chars) + 1, np.uint64)
    weights, inverse = powers(len(chars))
    np.cumsum(mixed(chars.astype(np.uint64) + np.uint64(1)) * weights, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


class PieceIds:
    """Token ids of pieces; each distinct piece is encoded once while it is remembered.

    ``encode`` turns new pieces into their ids. At most ``limit`` pieces are remembered;
    then the memory starts anew.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.first, self.count = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.used = 0

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        new = self.encode(pieces)
        counts = np.fromiter(map(len, new), np.int64, len(new))
        at, total = len(self.known), int(counts.sum())
        while at + len(new) > len(self.first):
            self.first, self.count = np.resize(self.first, 2 * len(self.first)), np.resize(self.count, 2 * len(self.count))
        while self.used + total > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.ids[self.used : self.used + total] = np.fromiter((i for ids in new for i in ids), np.uint32, total)
        self.count[at : at + len(new)] = counts
        self.first[at : at + len(new)] = self.used + np.cumsum(counts) - counts
        self.used += total
        self.known.update(zip(hashes, range(at, at + len(new))))

    def __call__(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts end to end, and the texts' offsets in them."""
        distinct, place, back = np.unique(pieces.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > self.limit:
            self._forget()
        names = distinct.tolist()
        new = [i for i, h in enumerate(names) if h not in self.known]
        if new:
            spans = zip(pieces.starts[place[new]].tolist(), pieces.ends[place[new]].tolist())
            self._learn([names[i] for i in new], [pieces.text[a:b] for a, b in spans])
        entry = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[back]
        counts = self.count[entry]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.first[entry] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[pieces.heads]


@functools.cache
def vocabulary(path: str) -> tuple[Tokenizer, tuple[str, ...]]:
    """The tokenizer stored at ``path`` and the special tokens it finds in texts."""
    tokenizer = Tokenizer.from_file(path)
    return tokenizer, tuple(sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True))


@functools.cache
def library_piece_ids(path: str) -> PieceIds:
    """Piece ids from the tokenizers library, remembered for the life of the process."""
    tokenizer, specials = vocabulary(path)
    letters = byte_letters()

    def encode(pieces: list[str]) -> list[list[int]]:
        tokenize = tokenizer.model.tokenize
        return [
            [tokenizer.token_to_id(p)] if p in specials else [t.id for t in tokenize("".join(map(letters.__getitem__, p.encode())))]
            for p in pieces
        ]

    return PieceIds(encode)


@functools.cache
def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]

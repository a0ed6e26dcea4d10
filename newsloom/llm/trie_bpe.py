"""Byte-pair encoding by walking a trie of the distinct words, and its inverse.

The last token of a prefix's encoding settles the rest of it: what stands before that
token is the encoding of a shorter prefix. So the words go into a trie, and a depth-first
walk finds one last token for each node from those of the nodes above it. Words that share
a prefix share its work. A token can end a prefix if it follows the last token before it,
that is, if merging both tokens' bytes in rank order would keep them apart.
"""

from __future__ import annotations

import functools
import hashlib
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsloom.llm.pretokens import PieceIds, byte_letters, text_pieces

_NEVER = 1 << 60


class Vocabulary:
    """Tokens as bytes, with the merge that makes each of them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.tokens = {as_bytes(t): i for t, i in stored["model"]["vocab"].items() if t not in self.special}
        self.text = {i: b for b, i in self.tokens.items()} | {i: t.encode() for t, i in self.special.items()}
        self.longest = max(map(len, self.tokens))
        self.rank, self.parts, self.merges = {}, {}, {}
        for rank, pair in enumerate(stored["model"]["merges"]):
            left, right = (self.tokens[as_bytes(t)] for t in (pair.split(" ") if isinstance(pair, str) else pair))
            made = self.tokens[self.text[left] + self.text[right]]
            self.merges[left, right] = rank
            self.rank.setdefault(made, rank)
            self.parts.setdefault(made, (left, right))
        self.size = {i: len(b) for i, b in self.text.items()}
        self.follows: dict[tuple[int, int], bool] = {}

    def apart(self, left: int, right: int) -> bool:
        """Whether merging in rank order leaves these neighbours as two tokens.

        Undoes the merges that made them, latest first, and looks for a merge across the
        border that would have come before the one just undone.
        """
        known = self.follows.get((left, right))
        if known is not None:
            return known
        x, y, x_taken, y_taken, result = left, right, _NEVER, _NEVER, True
        while True:
            across = self.merges.get((x, y))
            if across is not None and across < x_taken and across <= y_taken:
                result = False
                break
            x_rank, y_rank = self.rank.get(x, -1), self.rank.get(y, -1)
            if x_rank < 0 and y_rank < 0:
                break
            if x_rank > y_rank:
                x_taken, x = x_rank, self.parts[x][1]
            else:
                y_taken, y = y_rank, self.parts[y][0]
        if len(self.follows) > 2_000_000:
            self.follows.clear()
        self.follows[left, right] = result
        return result


class TrieNode(dict):
    """Children by byte; ``word`` is the place of the word that ends here, or -1."""

    __slots__ = ("word",)

    def __init__(self):
        self.word = -1


def encode_words(vocabulary: Vocabulary, words: list[str]) -> list[list[int]]:
    """Token ids of distinct words, from one walk over the trie of their prefixes."""
    out: list[list[int]] = [[] for _ in words]
    root = TrieNode()
    for place, word in enumerate(words):
        if word in vocabulary.special:
            out[place] = [vocabulary.special[word]]
            continue
        node = root
        for byte in word.encode():
            below = node.get(byte)
            if below is None:
                below = node[byte] = TrieNode()
            node = below
        node.word = place
    tokens, size, longest, apart = vocabulary.tokens, vocabulary.size, vocabulary.longest, vocabulary.apart
    last, path = [0], bytearray()
    stack = [(child, byte, 1) for byte, child in root.items()]
    while stack:
        node, byte, depth = stack.pop()
        del path[depth - 1 :], last[depth:]
        path.append(byte)
        recent = bytes(path[-longest:])
        for start in range(len(recent)):
            token = tokens.get(recent[start:])
            if token is not None:
                before = depth - len(recent) + start
                if not before or apart(last[before], token):
                    last.append(token)
                    break
        if node.word >= 0:
            ids, at = [], depth
            while at:
                ids.append(last[at])
                at -= size[last[at]]
            out[node.word] = ids[::-1]
        stack.extend((child, b, depth + 1) for b, child in node.items())
    return out


class ByteStrings:
    """A table of byte strings that many indexes are looked up in and joined at once."""

    def __init__(self, items: list[bytes]):
        self.data = np.frombuffer(b"".join(items), np.uint8)
        self.count = np.array([len(i) for i in items], np.int64)
        self.first = np.cumsum(self.count) - self.count

    def join(self, indexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strings end to end, and where each starts."""
        counts = self.count[indexes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return self.data[np.repeat(self.first[indexes] - ends[:-1], counts) + np.arange(ends[-1])], ends


@functools.cache
def codec(path: str) -> tuple[Vocabulary, PieceIds, ByteStrings]:
    """Vocabulary, encoder and decoding table of a file, kept for the life of the process."""
    vocabulary = Vocabulary(path)
    table = ByteStrings([vocabulary.text.get(i, b"") for i in range(max(vocabulary.text) + 1)])
    return vocabulary, PieceIds(functools.partial(encode_words, vocabulary)), table


def _encoded(texts: pa.Array, path: str):
    """Yield (first row, end row, ids, offsets of the rows in them)."""
    vocabulary, piece_ids, _ = codec(path)
    for first, end, pieces in text_pieces(texts, tuple(vocabulary.special)):
        yield first, end, *piece_ids(pieces)


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, tokens)``: the token ids of every whole text, one row per input row.

    ``vocabulary_path`` names a byte-level BPE vocabulary in the tokenizers library's JSON
    format, at the same place on every machine. No tokens are added around a text; special
    tokens written in it are recognised. A null or empty text has no tokens; other columns
    are ignored.
    """

    def encode(batches):
        for batch in batches:
            for first, end, ids, offsets in _encoded(batch.column(1), vocabulary_path):
                tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), tokens], ["id", "tokens"])

    return docs.select(id_col, text_col).mapInArrow(encode, f"{id_col} {docs.schema[id_col].dataType.simpleString()}, tokens array<int>")


def decode_texts(encoded: DataFrame, vocabulary_path: str, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """``(id, text)``: the text of every list of token ids, special tokens included.

    Null or empty lists give the empty text; bytes that are no UTF-8 give U+FFFD.
    """

    def decode(batches):
        table = codec(vocabulary_path)[2]
        for batch in batches:
            texts = [table.join(np.array(ids or [], np.int64))[0].tobytes().decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return encoded.select(id_col, tokens_col).mapInArrow(decode, f"{id_col} {encoded.schema[id_col].dataType.simpleString()}, text string")


def round_trip_digests(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    ``ids_sha256`` covers the decimal ids joined by commas, ``decoded_sha256`` the decoded
    text in UTF-8. Null texts count as empty.
    """

    def digest(batches):
        table = codec(vocabulary_path)[2]
        decimals = ByteStrings([b"%d," % i for i in range(len(table.count))])
        for batch in batches:
            for first, end, ids, offsets in _encoded(batch.column(1), vocabulary_path):
                listed, text = [], []
                written, at = decimals.join(ids)
                for a, b in zip(at[offsets[:-1]].tolist(), at[offsets[1:]].tolist()):
                    listed.append(hashlib.sha256(written[a : max(a, b - 1)]).hexdigest())
                decoded, at = table.join(ids)
                for a, b in zip(at[offsets[:-1]].tolist(), at[offsets[1:]].tolist()):
                    text.append(hashlib.sha256(decoded[a:b].tobytes().decode("utf-8", "replace").encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.diff(offsets)), pa.array(listed), pa.array(text)],
                    ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(id_col, text_col).mapInArrow(digest, schema)

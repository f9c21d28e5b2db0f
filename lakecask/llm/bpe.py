"""Byte-level BPE: texts to token ids and back, with the merges of a vocabulary file.

Texts are cut at single spaces and line ends, where no token reaches across, and each worker
remembers the ids of the words it met. The new words of a batch are merged together, one merge
in each word at a time.
"""

from __future__ import annotations

import heapq
import json
import re
from bisect import bisect_right
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import ship_package
from .token_ids import by_word, id_lists, joined

PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space that can share a token with more of it. Texts with neither that nor special tokens can be cut at
#: each space and line end.
JOINED_SPACES = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}]([\s\x0B\x1C-\x1F\x{85}\p{Z}]|\z)"

#: Words that a worker remembers at once; it then starts anew. Longer ones aren't remembered.
REMEMBERED, LONGEST_REMEMBERED = 500_000, 64
#: Bytes of text that are encoded together.
AT_ONCE = 2_000_000
#: From this many bytes on, a word's next merge comes from a heap instead of a scan.
LONG_WORD = 128
#: Words that are merged side by side.
MERGED_AT_ONCE = 20_000
NO_MERGE = np.iinfo(np.int32).max


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = (b for b in range(256) if b not in set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes and decodes with the merges and special tokens of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        byte_of = byte_characters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.of_byte = np.zeros(256, dtype=np.int32)
        for char, byte in byte_of.items():
            self.of_byte[byte] = vocab[char]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.pairs = np.array(sorted(ranks), dtype=np.int64)
        self.ranks = np.array([ranks[p] for p in self.pairs.tolist()], dtype=np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int32)
        bytes_of = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in vocab.items():
            bytes_of[i] = bytes(byte_of[c] for c in token) if token not in special else token.encode()
        for token, i in special.items():
            bytes_of[i] = token.encode()
        self.token_bytes = np.array([*bytes_of, None], dtype=object)[:-1]
        self.special = special
        #: Ids, as bytes of little-endian 32-bit numbers, of words after a space, or after the line end they start with.
        self.known: dict[str, bytes] = {}
        self.at_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of ids; ``NO_MERGE`` for pairs that never merge."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NO_MERGE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of up to ``LONG_WORD`` bytes, all merged side by side.

        Each word has a row: its parts, and the rank of the boundary after each part. A step
        finds the lowest rank of every row (the leftmost of equals), merges the two parts
        there, deletes the boundary and renews the ranks of the merged part's neighbours.
        """
        count, width = len(words), max(map(len, words))
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=count)
        filled = np.arange(width) < sizes[:, None]
        parts = np.full((count, width + 1), -1, dtype=np.int32)
        parts[:, :-1][filled] = self.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
        ranks = np.full((count, width + 1), NO_MERGE, dtype=np.int32)
        inner = filled[:, 1:]
        ranks[:, :width - 1][inner] = self.rank_of(parts[:, :width - 1][inner], parts[:, 1:width][inner])
        after = np.tile(np.arange(1, width + 2), (count, 1))
        before = np.tile(np.arange(-1, width), (count, 1))
        rows = np.arange(count)
        while len(rows):
            at = ranks[rows].argmin(axis=1)
            lowest = ranks[rows, at]
            open_ = lowest < NO_MERGE
            rows, at, lowest = rows[open_], at[open_], lowest[open_]
            gone = after[rows, at]
            then = after[rows, gone]
            parts[rows, at], parts[rows, gone] = self.merged[lowest], -1
            ranks[rows, gone] = NO_MERGE
            after[rows, at], before[rows, then] = then, at
            ranks[rows, at] = self.rank_of(parts[rows, at], parts[rows, then])
            some = before[rows, at] >= 0
            r, i = rows[some], at[some]
            ranks[r, before[r, i]] = self.rank_of(parts[r, before[r, i]], parts[r, i])
        left = parts >= 0
        ids, ends = parts[left].tobytes(), 4 * left.sum(axis=1).cumsum()
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    @cached_property
    def rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))

    def merge_long(self, word: bytes) -> bytes:
        """The same merges in the same order, for a word whose scans would add up."""
        ids = self.of_byte[np.frombuffer(word, dtype=np.uint8)].tolist()
        n, rank = len(ids), self.rank_by_pair
        after, before = [*range(1, n), -1], list(range(-1, n - 1))
        waiting = [(r, i, ids[i], ids[i + 1]) for i in range(n - 1)
                   if (r := rank.get(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(waiting)
        while waiting:
            r, i, left, right = heapq.heappop(waiting)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = int(self.merged[r]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := rank.get(ids[a] << 32 | ids[b])) is not None:
                    heapq.heappush(waiting, (r, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], dtype="<i4").tobytes()

    def pieces(self, text: str) -> list[str]:
        """The pieces that are merged on their own, with special tokens whole."""
        if not any(token in text for token in self.special):
            return PIECES.findall(text)
        return [p for part in self.at_special.split(text) for p in ([part] if part in self.special else PIECES.findall(part))]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, as the bytes of little-endian 32-bit numbers."""
        raw = [p.encode() for p in pieces]
        ids = {token.encode(): np.array([i], dtype="<i4").tobytes() for token, i in self.special.items()}
        words = sorted((w for w in raw if w not in ids), key=len)
        at = 0
        for most in (4, 6, 8, 10, 12, 16, 24, 48, LONG_WORD):
            end = bisect_right(words, most, at, key=len)
            for some in (words[i:min(i + MERGED_AT_ONCE, end)] for i in range(at, end, MERGED_AT_ONCE)):
                ids.update(zip(some, self.merge(some)))
            at = end
        ids.update((w, self.merge_long(w)) for w in words[at:])
        return [*map(ids.__getitem__, raw)]

    def encode_cut(self, pieces: list[str], ends: np.ndarray) -> pa.ListArray:
        """Ids of texts from their pieces: each text has those between two of ``ends``."""
        different = pa.array(pieces, pa.string()).dictionary_encode()
        ids = id_lists(self.encode_pieces(different.dictionary.to_pylist()))
        return joined(ids.take(different.indices), pa.array(ends, pa.int32()))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of different words, each after a space or the line end that it starts with."""
        new = [w for w in words if w not in self.known]
        spaced = [w if w[0] == "\n" else " " + w for w in new]
        pieces = self.pieces("".join(spaced))
        ends = np.cumsum([0, *map(len, pieces)]).searchsorted(np.cumsum([0, *map(len, spaced)]))
        lists = self.encode_cut(pieces, ends)
        raw, at = lists.values.to_numpy().tobytes(), (4 * lists.offsets.to_numpy()).tolist()
        learnt = dict(zip(new, [raw[a:b] for a, b in zip(at, at[1:])]))
        ids = [learnt[w] if w in learnt else self.known[w] for w in words]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
        self.known.update((w, i) for w, i in learnt.items() if len(w) <= LONGEST_REMEMBERED)
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text. Those cut into words are read after a line end, whose id is then left out."""
        whole = pc.match_substring_regex(texts, "|".join([JOINED_SPACES, *map(re.escape, self.special)]))
        split = [self.pieces(text) for text in texts.filter(whole).to_pylist()]
        others = self.encode_cut([p for pieces in split for p in pieces], np.cumsum([0, *map(len, split)]))
        lines = pc.replace_substring(texts.filter(pc.invert(whole)), "\n", " \n")
        ids = by_word(pc.split_pattern(pc.binary_join_element_wise("\n", lines, ""), " "), self.encode_words)
        starts = ids.offsets.to_numpy()
        ids = pa.ListArray.from_arrays(pa.array(starts - np.arange(len(starts), dtype=np.int32)),
                                       pa.array(np.delete(ids.values.to_numpy(), starts[:-1])))
        order = np.argsort(np.argsort(whole.to_numpy(False), kind="stable"))
        return pa.concat_arrays([ids, others]).take(pa.array(order))

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """``encode`` over any number of texts, some at a time; null counts as empty."""
        texts = texts.fill_null("")
        part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // AT_ONCE
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        return pa.concat_arrays([self.encode(texts[a:b]) for a, b in zip(starts, starts[1:])])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(self.token_bytes[ids].tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    """The vocabulary at ``path``, read once by each worker."""
    return ByteBpe(path)


def encoded(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column; an empty array for a null or empty text."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return load(vocabulary).encode_all(texts)

    return encode(text)


def decoded(ids: Column, vocabulary: str) -> Column:
    """Text of a column of token ids; null for null. Incomplete characters become U+FFFD."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        bpe = load(vocabulary)
        ids, ends, known = lists.values.to_numpy(False), lists.offsets.to_numpy(), lists.is_valid().to_pylist()
        return pa.array([bpe.decode(ids[a:b]) if k else None for a, b, k in zip(ends, ends[1:], known)], pa.string())

    return decode(ids)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of each text, read with the vocabulary file at ``vocabulary``.

    The file must lie at that path on every worker. Special tokens written out in a text
    become their own ids. Null and empty texts give an empty array. Every row is kept,
    repeated ones too; an existing column named ``into`` is replaced.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(into, encoded(F.col(f"`{text}`"), vocabulary))


def decode_ids(docs: DataFrame, vocabulary: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that each row's token ids stand for; a null array gives null."""
    ship_package(docs.sparkSession)
    return docs.withColumn(into, decoded(F.col(f"`{ids}`"), vocabulary))

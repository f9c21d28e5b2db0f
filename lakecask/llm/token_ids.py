"""Token ids from public tokenizer files, with the words met so far remembered."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words that a worker remembers at once; it then starts anew. Longer ones aren't remembered.
REMEMBERED, LONGEST_REMEMBERED = 340_000, 64


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """An Arrow array with one list of ids for each item."""
    ends = np.cumsum([0, *map(len, encoded)], dtype=np.int64) // 4
    ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(encoded))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)


def joined(lists: pa.ListArray, ends: pa.Array) -> pa.ListArray:
    """Neighbouring lists put together: those between each two of ``ends``."""
    return pa.ListArray.from_arrays(lists.offsets.take(ends), lists.values)


def by_word(texts: pa.ListArray, ids_of_words: Callable[[list[str]], list[bytes]]) -> pa.ListArray:
    """Ids of texts that are cut into words, each different word looked up once."""
    words = texts.flatten().dictionary_encode()
    return joined(id_lists(ids_of_words(words.dictionary.to_pylist())).take(words.indices), texts.offsets)


class WordIds(dict):
    """Ids by word, as bytes of little-endian 32-bit numbers, looked up in the library once.

    Only for tokenizers that drop white space: a text's ids are then those of its words,
    one after the other.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        #: Whether the text's preparation leaves English letters alone but for making them small.
        self.small_letters = bool(tokenizer.normalizer) and tokenizer.normalizer.normalize_str("aZ") == "az"

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        # Marks after other letters than English ones can belong with an accent of theirs.
        bare = word.rstrip(string.punctuation) if word.isascii() else word
        if bare and bare != word and bare.isalpha():
            ids = self[bare] + self[word[len(bare):]]
        elif self.small_letters and word.isascii() and word.isalpha():
            ids = array("I", [t.id for t in self.model.tokenize(word.lower())]).tobytes()
        else:
            ids = ids_of(self.tokenizer, word)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids


def ids_of(tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=4)
def tokenizer_at(path: str):
    """The tokenizer at ``path``, read once by each worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class TextIds:
    """Ids of texts. The words met so far are remembered for as long as this object is kept."""

    def __init__(self, path: str):
        self.tokenizer = tokenizer_at(path)
        apart = [i for word in "ab" for i in self.tokenizer.encode(word, add_special_tokens=False).ids]
        whole = self.tokenizer.encode("a  b", add_special_tokens=False).ids
        self.known = WordIds(self.tokenizer) if whole == apart else None

    def __call__(self, text: str) -> bytes:
        """Ids of one text, as the bytes of little-endian 32-bit numbers."""
        return self.lists(pa.array([text], pa.string())).values.to_numpy().tobytes()

    def lists(self, texts: pa.Array) -> pa.ListArray:
        if self.known is None:
            return id_lists([ids_of(self.tokenizer, text) for text in texts.to_pylist()])
        cut = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        return by_word(cut, lambda words: [*map(self.known.__getitem__, words)])


def load(path: str) -> TextIds:
    """Ids by the tokenizer file at ``path``, with no words remembered yet."""
    return TextIds(path)

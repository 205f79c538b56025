"""Byte-pair encoding of whole texts and decoding of token ids.

The vocabulary is a ``tokenizer.json`` of the ``tokenizers`` library whose
words are lower-cased, split by a fixed pattern, and end in ``</w>``.  A word
starts as a doubly linked list of byte symbols.  A priority queue holds every
adjacent pair that may merge, by merge rank and then position; popping an
entry whose symbols have merged meanwhile skips it.  Words repeat, so each
task keeps the ids of the words it has met, up to ``REMEMBERED`` of them.

Null text encodes as the empty text: no ids, and it decodes to ``""``.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words a task remembers before it starts afresh; bounds memory, not results.
REMEMBERED = 150_000

#: White space as Unicode defines it; other control characters are symbols.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+".replace(r"\s", SPACE))


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairVocabulary:
    """Merge ranks and token strings of one ``tokenizer.json``."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(self.merges)}
        self.inner = [self.ids[x] for x in byte_symbols()]
        self.final = [self.ids[x + suffix] for x in byte_symbols()]
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, tuple[int, ...]] = {}

    def word(self, word: str) -> list[int]:
        """Ids of one word: merge the lowest-ranked, then leftmost, adjacent pair until none is left."""
        data = word.encode()
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.final[data[-1]]
        size, ranks, merges = len(symbols), self.ranks, self.merges
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # An entry is rank * size + position, so that the queue compares plain numbers.
        queue = [ranks[pair] * size + i for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(queue)
        while queue:
            rank, at = divmod(heappop(queue), size)
            left, right, merged = merges[rank]
            following = after[at]
            if symbols[at] != left or following == size or symbols[following] != right:
                continue  # stale: one of the two has merged with another neighbour
            symbols[at], symbols[following] = merged, -1
            after[at] = beyond = after[following]
            if beyond < size:
                before[beyond] = at
                if (pair := (merged, symbols[beyond])) in ranks:
                    heappush(queue, ranks[pair] * size + at)
            if (start := before[at]) >= 0 and (pair := (symbols[start], merged)) in ranks:
                heappush(queue, ranks[pair] * size + start)
        return [s for s in symbols if s >= 0]

    def _words(self, text: str) -> list[tuple[int, ...]]:
        """Ids of each word of a text without special tokens."""
        text = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
        words, known = WORD.findall(text.lower()), self.known
        found = list(map(known.get, words))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    if (ids := known.get(words[i])) is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        ids = known[words[i]] = tuple(self.word(words[i]))
                    found[i] = ids
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; strings of special tokens inside it become those tokens."""
        if self.specials and any(s in text for s in self.special):
            parts = self.specials.split(text)
            runs = [[(self.special[p],)] if i % 2 else self._words(p) for i, p in enumerate(parts)]
            return np.fromiter(chain.from_iterable(chain.from_iterable(runs)), np.int32)
        return np.fromiter(chain.from_iterable(self._words(text)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, joined by one space as the vocabulary declares no decoder."""
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> BytePairVocabulary:
    return BytePairVocabulary(definition)


def read_definition(path: str) -> str:
    """The content of a tokenizer file, a few MB, to hand to :func:`encode` and :func:`decode`."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))


def encode(text: Column, definition: str) -> Column:
    """Array of token ids of each text."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def token_ids(texts: pa.Array) -> pa.Array:
        encoder = vocabulary(definition)
        return _id_lists([encoder.encode(t.as_py() or "") for t in texts])

    return token_ids(text)


def decode(ids: Column, definition: str) -> Column:
    """Text of each array of token ids; null gives null."""

    @F.arrow_udf(T.StringType())
    def texts(arrays: pa.Array) -> pa.Array:
        decoder = vocabulary(definition)
        return pa.array([decoder.decode(a.as_py()) if a.is_valid else None for a in arrays], pa.string())

    return texts(ids)


def round_trip(text: Column, definition: str) -> Column:
    """Struct of each text's token ids as ``ids`` and what these decode to as ``decoded``, in one step."""

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        coder = vocabulary(definition)
        ids = [coder.encode(t.as_py() or "") for t in texts]
        decoded = pa.array((coder.decode(i.tolist()) for i in ids), pa.string(), size=len(ids))
        return pa.StructArray.from_arrays([_id_lists(ids), decoded], ["ids", "decoded"])

    return both(text)

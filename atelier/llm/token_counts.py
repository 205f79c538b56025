"""Token counts of whole texts from a compiled finite-state tokenizer, without building tokens.

The merges of a byte-level vocabulary compile into a deterministic transducer
over bytes.  Its state holds every way the bytes read so far may still grow
into a longer token: where that token would start in the vocabulary's prefix
tree, the token before it, and how many tokens stand there.  A transition
carries the change in the number of tokens emitted, which may be negative
when a byte joins earlier tokens into one.  States are compiled when first
reached and kept for the next text.

A long text is cut into chunks of ``CHUNK`` characters.  The transducer is in
its start state wherever a space begins a new word, whatever came before, so a
chunk's state map reduces to the text before its first such place, the count
up to its last one, and the text after it.  These maps compose associatively
and are combined pairwise, as in a parallel prefix scan.

Null text counts as the empty text: no bytes, no tokens.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.llm.bpe import SPACE, byte_symbols

#: Characters per chunk of a long text.
CHUNK = 1 << 16
#: Words and states a task keeps before it starts afresh; bounds memory, not results.
REMEMBERED_WORDS, REMEMBERED_STATES = 200_000, 250_000

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+".replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]"))
RESET = regex.compile(f" (?=[^{SPACE}])")
LAST_RESET = regex.compile(f"(?r) (?=[^{SPACE}])")

#: The transducer before any byte: at the tree's root, no token before it.
START = ((0, -1, 0),)


class CountingTransducer:
    """Token counts of the words of one byte-level ``tokenizer.json``."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        ids = parts["model"]["vocab"]
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.specials = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        byte_of = {s: b for b, s in enumerate(byte_symbols())}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parts["model"]["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = {ids[a + b]: (ids[a], ids[b], rank) for rank, (a, b) in enumerate(merges)}
        self.tree: list[dict[int, int]] = [{}]
        self.token_at: dict[int, int] = {}
        for string, token in ids.items():
            node = 0
            for character in string:
                node = self.tree[node].setdefault(byte_of[character], len(self.tree))
                if node == len(self.tree):
                    self.tree.append({})
            self.token_at[node] = token
        self.edges: dict[int, list[tuple[int, float]]] = {}
        self.stable: dict[tuple[int, int], bool] = {}
        self.known: dict[str, int] = {}
        self.restart()

    def restart(self) -> None:
        """Forget all compiled states but the start."""
        self.states: dict[tuple, dict] = {START: {}}
        self.contexts: dict[int, tuple] = {id(self.states[START]): START}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols that stand at one edge of a token while it forms, each with the rank of the merge that ends it."""
        key = 2 * token + side
        if key not in self.edges:
            found, ends = [], float("inf")
            while True:
                found.append((token, ends))
                if token not in self.made:
                    break
                parts = self.made[token]
                token, ends = parts[side], parts[2]
            self.edges[key] = found
        return self.edges[key]

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether the two tokens stand side by side in an encoding: no merge across their border comes first.

        Of equal merges the leftmost is first, so a tie counts against the right token only.
        """
        pair = (left, right)
        if pair not in self.stable:
            ranks = self.ranks
            self.stable[pair] = not any(
                (rank := ranks.get((a, b))) is not None and rank < a_ends and rank <= b_ends
                for a, a_ends in self._edge(left, 1)
                for b, b_ends in self._edge(right, 0)
            )
        return self.stable[pair]

    def compile(self, state: dict, byte: int) -> tuple[dict, int]:
        """Build the transition of ``state`` on ``byte``: the next state and the tokens it adds."""
        grown, last, change = [], None, 0
        for node, before, count in self.contexts[id(state)]:
            child = self.tree[node].get(byte)
            if child is None:
                continue
            if last is None and (token := self.token_at.get(child)) is not None and (before < 0 or self.stays_apart(before, token)):
                last, change = token, count + 1
            if self.tree[child]:
                grown.append((child, before, count))
        context = (*((node, before, count - change) for node, before, count in grown), (0, last, 0))
        if context not in self.states:
            self.states[context] = {}
            self.contexts[id(self.states[context])] = context
        state[byte] = found = (self.states[context], change)
        return found

    def word(self, word: str) -> int:
        """Tokens of one word: the sum of what its transitions add."""
        if len(self.states) >= REMEMBERED_STATES:
            self.restart()
        state, total = self.states[START], 0
        for byte in word.encode():
            state, change = state.get(byte) or self.compile(state, byte)
            total += change
        return total

    def words(self, text: str) -> int:
        """Tokens of a text that starts and ends where words do."""
        words, known = WORD.findall(text), self.known
        counts = list(map(known.get, words))
        if None in counts:
            if len(known) >= REMEMBERED_WORDS:
                known.clear()
            for i, count in enumerate(counts):
                if count is None:
                    if (count := known.get(words[i])) is None:
                        count = known[words[i]] = self.word(words[i])
                    counts[i] = count
        return sum(counts)

    def state_map(self, chunk: str) -> tuple[str, int, str | None]:
        """A chunk's map: text before the first reset, tokens up to the last, text after it (none without a reset)."""
        if (first := RESET.search(chunk)) is None:
            return chunk, 0, None
        last = LAST_RESET.search(chunk)
        return chunk[: first.start()], self.words(chunk[first.start() : last.start()]), chunk[last.start() :]

    def compose(self, left: tuple, right: tuple) -> tuple[str, int, str | None]:
        """The map of two neighbouring chunks taken together."""
        if left[2] is None:
            return left[0] + right[0], right[1], right[2]
        if right[2] is None:
            return left[0], left[1], left[2] + right[0]
        return left[0], left[1] + self.words(left[2] + right[0]) + right[1], right[2]

    def count(self, text: str) -> int:
        """Tokens of a whole text; the string of a special token inside it is one token."""
        if self.specials and any(s in text for s in self.special):
            parts = self.specials.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        if len(text) <= CHUNK:
            return self.words(text)
        maps = [self.state_map(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, counted, tail = maps[0]
        return self.words(head) + counted + self.words(tail or "")


@lru_cache(maxsize=2)
def transducer(definition: str) -> CountingTransducer:
    return CountingTransducer(definition)


def token_count(text: Column, definition: str) -> Column:
    """Number of tokens of each text under a byte-level ``tokenizer.json``, given as its content."""

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        counter = transducer(definition)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)

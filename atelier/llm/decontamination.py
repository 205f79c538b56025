"""Finding passages of benchmark items inside documents by Wu-Manber search over words.

Items are cut into windows of ``WINDOW`` consecutive words; an item with fewer
words is one window.  All windows of one length are searched together: a shift
table says, for the pair of words just read, how many words can be skipped
because no window has that pair nearer to its end; a shift of zero selects the
few windows that end in the pair, and comparing words confirms an occurrence.
Most pairs occur in no window, so the scan reads about every ninth word pair.

The benchmark stays on Spark.  Blocks of at most about ``BLOCK_BYTES`` of its text go out to the
tasks one after the other, so a benchmark of any size needs the memory of one block; a single item is never cut.

Words are runs of ASCII letters and digits and of all other characters beyond
ASCII, with A-Z lower-cased.  Null or wordless documents have no words and no
hits; null or wordless items have no windows; items without an id still mark
words but are not listed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.session import checkpoint_root

WINDOW = 10
#: Text bytes of the items that one search holds, on average.
BLOCK_BYTES = 4 << 20

#: Each byte as search sees it: lower case, and a space for whatever parts words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

FOUND = "n_words int, hits array<int>, items array<bigint>"
FOUND_ARROW = pa.struct({"n_words": pa.int32(), "hits": pa.list_(pa.int32()), "items": pa.list_(pa.int64())})


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


class WindowTable:
    """Shift table and suffix buckets of all windows of ``length`` words, each given by its ``starts`` in the words of a block."""

    def __init__(self, length: int, block: Block, starts: np.ndarray, owners: np.ndarray):
        self.length, self.block = length, block
        windows, first, same = np.unique(block.ids[starts[:, None] + np.arange(length)], axis=0, return_index=True, return_inverse=True)
        self.starts = starts[first]
        # Owners of each distinct window, one after the other.
        order = np.argsort(same.ravel(), kind="stable")
        self.owners, self.owned = owners[order], np.searchsorted(same.ravel()[order], np.arange(len(windows) + 1))
        self.steps: dict[int, int] = {}
        keys = windows[:, 0]
        for end in range(min(2, length), length + 1):
            keys = windows[:, end - 1] + (windows[:, end - 2] * len(block.known) if end > 1 else 0)
            # Pairs nearer to the end come later and leave the smaller shift.
            self.steps.update(dict.fromkeys(np.unique(keys).tolist(), length - end))
        self.by_end = np.argsort(keys, kind="stable")
        suffixes, bounds = np.unique(keys[self.by_end], return_index=True)
        self.bounds = np.append(bounds, len(keys))
        # A pair that ends windows has the number of its bucket, as zero or less, in place of a shift.
        self.steps.update(zip(suffixes.tolist(), range(0, -len(suffixes), -1)))

    def occurrences(self, words: list[bytes]):
        """``(start, owners)`` of every window that occurs in ``words``."""
        length, known, steps, size = self.length, self.block.known, self.steps, len(self.block.known)
        end = length
        while end <= len(words):
            # No window reaches over a word that no item has.
            if (last := known.get(words[end - 1])) is None:
                end += length
                continue
            if length > 1:
                if (before := known.get(words[end - 2])) is None:
                    end += length - 1
                    continue
                last += before * size
            if (step := steps.get(last, max(1, length - 1))) > 0:
                end += step
                continue
            for window in self.by_end[self.bounds[-step] : self.bounds[1 - step]]:
                start = self.starts[window]
                if self.block.words[start : start + length] == words[end - length : end]:
                    yield end - length, self.owners[self.owned[window] : self.owned[window + 1]]
            end += 1


class Block:
    """Items that are searched for together.  Their words are stored once; windows are places among them."""

    def __init__(self, items: tuple[tuple[int | None, bytes], ...]):
        self.items = [item for item, _ in items]
        self.known: dict[bytes, int] = {}
        self.words: list[bytes] = []
        starts, owners = defaultdict(list), defaultdict(list)
        spelt: dict[bytes, bytes] = {}
        for owner, (_, text) in enumerate(items):
            words, at = words_of(text), len(self.words)
            self.words += [spelt.setdefault(w, w) for w in words]
            if words:
                count = max(1, len(words) - WINDOW + 1)
                starts[min(WINDOW, len(words))].append(np.arange(at, at + count))
                owners[min(WINDOW, len(words))].append(np.full(count, owner))
        self.known = {w: i for i, w in enumerate(spelt)}
        self.ids = np.fromiter(map(self.known.get, self.words), np.int64, len(self.words))
        self.tables = [WindowTable(length, self, np.concatenate(starts[length]), np.concatenate(owners[length])) for length in starts]
        del self.ids

    def find(self, text: bytes | None) -> dict:
        """Number of words, places of the words inside any occurring window, and the ids of the items these belong to."""
        words, hits, owners = words_of(text), set(), set()
        for table in self.tables:
            for start, of in table.occurrences(words):
                hits.update(range(start, start + table.length))
                owners.update(of.tolist())
        return {"n_words": len(words), "hits": sorted(hits), "items": sorted({self.items[o] for o in owners} - {None})}


@lru_cache(maxsize=1)
def block_of(items: tuple[tuple[int | None, bytes], ...]) -> Block:
    """The tables of the block that this process searches; the next block takes their place."""
    return Block(items)


def search(text: Column, items: tuple[tuple[int | None, bytes], ...]) -> Column:
    """What of each text occurs in one block of items: a struct of ``n_words``, ``hits`` and ``items``."""

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        block = block_of(items)
        return pa.array([block.find(t) for t in texts.cast(pa.binary()).to_pylist()], FOUND_ARROW)

    return found(text)


def unused_name(frame: DataFrame) -> str:
    """A column name that the frame doesn't have."""
    return "_" + max(frame.columns, key=len)


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, into: str, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The documents with what of their text occurs in the benchmark, as a struct in the column ``into``.

    Its ``n_words`` counts words, ``hits`` are the positions of the words inside any occurring window, and
    ``items`` the ids of the items whose windows occur, each once and sorted.
    """
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item_id).cast("bigint").alias("id"), F.col(item_text).alias("text")).distinct()
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / BLOCK_BYTES)

    def searched(number: int) -> Column:
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == number).collect()
        return search(F.col(text), tuple((r.id, r.text.encode()) for r in block))

    result = documents.withColumn(into, searched(0))
    if blocks == 1:
        return result
    # Further blocks add the few texts that hold any of their windows, each text once.
    checkpoint_root(documents.sparkSession)
    name = unused_name(result)
    key = F.sha2(F.coalesce(text, F.lit("")), 256).alias(name)
    more = [
        documents.select(key, searched(number).alias("more")).where(F.size("more.hits") > 0).dropDuplicates([name]).checkpoint()
        for number in range(1, blocks)
    ]
    merged = reduce(DataFrame.unionByName, more).groupBy(name).agg(
        F.struct(*[F.flatten(F.collect_list(f"more.{field}")).alias(field) for field in ("hits", "items")]).alias(name + "_more")
    )
    both = lambda field: F.array_sort(F.array_distinct(F.concat(f"{into}.{field}", F.coalesce(f"{name}_more.{field}", F.array().cast("array<bigint>")))))
    joined = result.withColumn(name, key).join(merged, name, "left")
    found = F.struct(f"{into}.n_words", both("hits").cast("array<int>").alias("hits"), both("items").alias("items"))
    return joined.withColumn(into, found).select(*result.columns)

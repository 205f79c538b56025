r"""Short licence notices in texts, found even when they are misspelt.

A notice may differ from a known phrase by a few edits, one for every ``CHARACTERS_PER_EDIT``
characters of the phrase.  A phrase cut into one part more than it may have edits keeps at
least one part whole, wherever the edits fall.  So plain searches for these seeds find every
candidate, and most texts hold none.  Around a seed, bounded-error matching picks the best
match and counts its edits; the match must begin and end with whole words.

Words are runs of ASCII letters and digits and of all other characters beyond ASCII, with
A-Z lower-cased; whatever parts them counts as one space.  Null and wordless texts have no
words and no notices.  Repeated notices are each reported.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from atelier.llm.decontamination import words_of

CHARACTERS_PER_EDIT = 10

#: Phrases of short notices, in lower-case words, and the licence each one names.
NOTICES = {
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "proprietary",
}

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "n_words bigint, notices array<struct<license string, phrase string, word bigint, start bigint, end bigint, edits int>>"
FOUND_ARROW = pa.struct({
    "n_words": pa.int64(),
    "notices": pa.list_(pa.struct({
        "license": pa.string(), "phrase": pa.string(), "word": pa.int64(), "start": pa.int64(), "end": pa.int64(), "edits": pa.int32(),
    })),
})


@dataclass
class Notice:
    """A phrase to search for, its seeds with their places in it, and the pattern that verifies a candidate."""

    phrase: str
    license: str

    @cached_property
    def edits(self) -> int:
        return len(self.phrase) // CHARACTERS_PER_EDIT

    @cached_property
    def seeds(self) -> list[tuple[int, str]]:
        cuts = [len(self.phrase) * i // (self.edits + 1) for i in range(self.edits + 2)]
        return [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(f" (?:{regex.escape(self.phrase, literal_spaces=True)}){{e<={self.edits}}} ", regex.BESTMATCH)

    def candidates(self, line: str) -> set[int]:
        """Where the phrase would begin, for each occurrence of a seed."""
        places = set()
        for offset, seed in self.seeds:
            at = line.find(seed)
            while at >= 0:
                places.add(at - offset)
                at = line.find(seed, at + 1)
        return places

    def matches(self, line: str) -> list[tuple[int, int, int]]:
        """``(start, end, edits)`` of the notices in a line of words with a space on both sides; of overlapping ones, the best."""
        found = set()
        for at in self.candidates(line):
            match = self.pattern.search(line, max(0, at - self.edits - 1), at + len(self.phrase) + self.edits + 1)
            if match:
                found.add((sum(match.fuzzy_counts), match.start() + 1, match.end() - 1))
        kept: list[tuple[int, int, int]] = []
        end = -1
        for edits, start, stop in sorted(found, key=lambda m: m[1:]):
            if start >= end:
                kept.append((start, stop, edits))
            elif edits < kept[-1][2]:
                kept[-1] = (start, stop, edits)
            else:
                continue
            end = stop
        return kept


def search(text: str | None, notices: list[Notice]) -> dict:
    """Number of words, and each notice with its first word, its span in the text and its edits."""
    words = words_of((text or "").encode())
    line = f" {b' '.join(words).decode()} "
    found = sorted((start, end, n.license, n.phrase, edits) for n in notices for start, end, edits in n.matches(line))
    rows, at, word = [], 0, -1
    if found:
        spans = [m.span() for m in islice(WORD.finditer(text), line.count(" ", 0, max(f[1] for f in found)))]
    for start, end, name, phrase, edits in found:
        word += line.count(" ", at, start)
        at = start
        last = word + line.count(" ", start, end)
        rows.append({"license": name, "phrase": phrase, "word": word, "start": spans[word][0], "end": spans[last][1], "edits": edits})
    return {"n_words": len(words), "notices": rows}


def license_notices(text: Column, phrases: dict[str, str] = NOTICES) -> Column:
    """Struct of ``n_words`` and ``notices`` for each whole text.

    A notice has its ``license`` and ``phrase``, the number of its first ``word`` (from 0), the
    span of characters from ``start`` up to ``end``, and its ``edits``.
    """
    notices = [Notice(phrase, name) for phrase, name in phrases.items()]

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([search(t.as_py(), notices) for t in texts], FOUND_ARROW)

    return found(text)

"""Language of whole texts by the nearest of several centroids per language.

A text becomes a vector of byte n-grams (two and three bytes of its lower-cased
letters, hashed into ``BINS``), weighed by TF-IDF and scaled to length one.
Each language has up to ``CLUSTERS`` centroids, found by clustering its training
vectors by cosine, so that styles within a language keep their own centre.  The
language of the centroid with the highest cosine wins; ties go to the language
first in order.  Texts whose best cosine is under the model's rejection
distance are far from every known language and are marked as rejected.

Null texts and texts without a letter are ``und`` with score 0, and rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.samples import sample_per_value

BINS, CLUSTERS = 4096, 4
#: Labelled documents that the centroids are learned from, shared equally by the languages, and the least share of each.
TRAINING_DOCUMENTS, LEAST_DOCUMENTS = 6000, 50
#: Share of a typical training cosine under which a text is too far from all centroids.
REJECTION = 0.2
UNDETERMINED = "und"

#: Marks belong to letters, but they also stand alone, as after many emoji.
LETTER, NOT_LETTERS = regex.compile(r"\p{L}"), regex.compile(r"[^\p{L}\p{M}]+")


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed n-gram counts of a text's letters; none if it has no letter."""
    if not LETTER.search(text or ""):
        return None
    letters = NOT_LETTERS.sub(" ", text.lower()).strip()
    data = np.frombuffer(f" {letters} ".encode(), np.uint8).astype(np.uint32)
    pairs = data[:-1] * 257 + data[1:]
    triples = pairs[:-1] * 263 + data[2:] + 1_000_003
    grams = np.concatenate([pairs, triples]) * np.uint32(2_654_435_761) >> np.uint32(20)
    return np.bincount(grams, minlength=BINS)


@dataclass
class LanguageModel:
    """Inverse document frequencies, and one centroid per row with its language."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    typical: float

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weighed = np.log1p(counts) * self.idf
        return weighed / max(np.linalg.norm(weighed), 1e-12)

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine between 0 and 1, and whether the text is too far from all languages."""
        counts = ngram_counts(text)
        if counts is None or not len(self.languages):
            return UNDETERMINED, 0.0, True
        cosines = self.centroids @ self.vector(counts)
        best = int(np.argmax(cosines))
        return str(self.languages[best]), float(np.clip(cosines[best], 0, 1)), bool(cosines[best] < REJECTION * self.typical)


def clusters(vectors: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Centroids of unit vectors by k-means on cosine."""
    centres = vectors[rng.choice(len(vectors), min(count, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def fit_languages(labelled: DataFrame, key: str, text: str, language: str, at_most: int = TRAINING_DOCUMENTS, seed: int = 7) -> LanguageModel:
    """Learn centroids from about ``at_most`` documents whose language is known.

    Every language gets an equal share of them, and ``LEAST_DOCUMENTS`` at least; a
    language with fewer is learned from all it has, however large the others are.
    Counting runs in tasks; the driver receives one vector of ``BINS`` small counts per document.
    """

    @F.arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        found = [ngram_counts(t.as_py()) for t in texts]
        return pa.array([None if c is None else np.minimum(c, 65535).astype(np.uint16).tobytes() for c in found], pa.binary())

    rows = sample_per_value(labelled.where(F.col(language).isNotNull()), key, language, at_most, LEAST_DOCUMENTS)
    found = rows.select(key, F.col(language), counted(F.col(text)).alias("grams")).where("grams is not null").collect()
    found = sorted((r[1], r[0], bytes(r[2])) for r in found)
    counts = np.stack([np.frombuffer(g, np.uint16) for *_, g in found]) if found else np.zeros((0, BINS), np.uint16)
    model = LanguageModel(np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1, np.zeros((0, BINS)), np.array([], object), 0.0)
    vectors = np.log1p(counts.astype(np.float32)) * model.idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    names, rng = np.array([name for name, *_ in found], object), np.random.default_rng(seed)
    centres = {name: clusters(vectors[names == name], CLUSTERS, rng) for name in sorted(set(names))}
    if centres:
        model.centroids = np.concatenate(list(centres.values()))
        model.languages = np.array([name for name, c in centres.items() for _ in c], object)
        model.typical = float(np.median((vectors @ model.centroids.T).max(axis=1)))
    return model


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``language``, ``score`` and ``rejected`` for each whole text."""

    @F.arrow_udf("language string, score double, rejected boolean")
    def nearest(texts: pa.Array) -> pa.Array:
        found = [model.nearest(t.as_py()) for t in texts]
        columns = list(zip(*found)) or [(), (), ()]
        kinds = (pa.string(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["language", "score", "rejected"])

    return nearest(text)

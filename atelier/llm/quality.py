"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE`` words.  Every passage becomes a
vector of writing statistics: shares of letters, cases, digits and each
punctuation mark, word lengths and repetition.  An encoder maps it to a hidden
vector; gated attention weighs the passages; a logistic output scores their
weighted mean.  All weights are learned together from document labels alone, so
no passage needs a label of its own.

Scores lie between 0 and 1; higher means that label 1 is likelier.  Null text
counts as the empty text, which is one passage without words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.samples import hashed_sample

#: Words per passage.
PASSAGE = 64
#: Labelled documents that the model is fitted on.
TRAINING_DOCUMENTS = 4000
#: Score from which a document counts as good.
THRESHOLD = 0.3

#: Class of each byte: ASCII marks one by one, then lower case, upper case, digits, spaces, line ends, controls, non-ASCII.
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
LOWER, UPPER, DIGIT, BLANK, LINE, CONTROL, WIDE = range(len(MARKS), len(MARKS) + 7)
CLASSES = len(MARKS) + 7
CLASS_OF = np.array(
    [
        MARKS.index(b) if b in MARKS else LOWER if 97 <= b <= 122 else UPPER if 65 <= b <= 90 else DIGIT if 48 <= b <= 57
        else BLANK if b in b" \t" else LINE if b in b"\n\r" else CONTROL if b < 128 else WIDE
        for b in range(256)
    ]
)
FEATURES = CLASSES + 5


def passages(text: bytes | None) -> np.ndarray:
    """Statistics of each passage of one UTF-8 text, one row per passage."""
    data = np.frombuffer(text or b"", np.uint8)
    kinds = CLASS_OF[data]
    blank = (kinds == BLANK) | (kinds == LINE)
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])) if len(data) else np.empty(0, np.int64)
    if not len(starts):
        return np.zeros((1, FEATURES), np.float32)
    count = -(-len(starts) // PASSAGE)
    bounds = np.append(starts[::PASSAGE], len(data))
    bounds[0] = 0
    passage = np.repeat(np.arange(count), np.diff(bounds))
    shares = np.bincount(passage * CLASSES + kinds, minlength=count * CLASSES).reshape(count, CLASSES)
    # A word's hash adds its bytes, each weighed by a factor of its place.
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else np.maximum(
        np.arange(len(data)) - starts[np.maximum(np.searchsorted(starts, np.arange(len(data)), "right") - 1, 0)], 0
    )
    weighed = np.where(blank, 0, (data.astype(np.int64) + 7) * (place * place + 31 * place + 17))
    words = np.add.reduceat(weighed, starts)
    lengths = np.add.reduceat(~blank, starts, dtype=np.int64)
    of = np.arange(len(words)) // PASSAGE
    sizes = np.bincount(of)
    distinct = np.bincount(np.unique((of << 44) + (words & ((1 << 44) - 1))) >> 44, minlength=count)
    again = np.bincount(of[1:], (words[1:] == words[:-1]), minlength=count)
    short = np.bincount(of, lengths <= 3)
    return np.column_stack(
        [np.sqrt(shares / shares.sum(axis=1, keepdims=True)), distinct / sizes, again / sizes, short / sizes, np.bincount(of, lengths) / sizes / 10, np.log1p(sizes) / 4]
    ).astype(np.float32)


@dataclass
class AttentionModel:
    """Encoder, gated attention and output weights, with the scaling of the features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Score bags whose passages are the rows of ``x`` from each of ``starts`` on."""
        w = self.weights
        x = np.clip((x - self.centre) / self.scale, -8, 8)
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(hidden @ w["view"]), 1 / (1 + np.exp(-(hidden @ w["gate"])))
        raw = (view * gate) @ w["attend"]
        sizes = np.diff(np.append(starts, len(x)))
        share = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        share /= np.repeat(np.add.reduceat(share, starts), sizes)
        bag = np.add.reduceat(share[:, None] * hidden, starts)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["out"] + w["out_bias"], -30, 30)))
        return {"x": x, "hidden": hidden, "view": view, "gate": gate, "share": share, "bag": bag, "score": score, "sizes": sizes}

    def gradients(self, run: dict[str, np.ndarray], starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean cross-entropy for every weight."""
        w, hidden, share = self.weights, run["hidden"], run["share"]
        error = (run["score"] - labels) / len(labels)
        bag = np.repeat(error, run["sizes"])[:, None] * w["out"]
        pull = (bag * hidden).sum(axis=1)
        raw = share * (pull - np.repeat(np.add.reduceat(share * pull, starts), run["sizes"]))
        gated = raw[:, None] * w["attend"]
        view = gated * run["gate"] * (1 - run["view"] ** 2)
        gate = gated * run["view"] * run["gate"] * (1 - run["gate"])
        inner = (share[:, None] * bag + view @ w["view"].T + gate @ w["gate"].T) * (1 - hidden**2)
        return {
            "encode": run["x"].T @ inner, "encode_bias": inner.sum(axis=0), "view": hidden.T @ view, "gate": hidden.T @ gate,
            "attend": (run["view"] * run["gate"]).T @ raw, "out": run["bag"].T @ error, "out_bias": error.sum(keepdims=True),
        }


def train(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 16, steps: int = 300, seed: int = 7) -> AttentionModel:
    """Fit all weights by Adam on whole bags; without rows of both labels the score is the constant label share."""
    rng = np.random.default_rng(seed)
    x = np.concatenate([np.zeros((1, FEATURES), np.float32), *bags])[1 if bags else 0 :]
    shapes = {"encode": (FEATURES, hidden), "encode_bias": (hidden,), "view": (hidden, hidden), "gate": (hidden, hidden), "attend": (hidden,), "out": (hidden,), "out_bias": (1,)}
    weights = {k: rng.normal(0, 0.5 / np.sqrt(s[0]), s) * (not k.endswith("bias")) for k, s in shapes.items()}
    model = AttentionModel(x.mean(axis=0), x.std(axis=0) + 0.02, weights)
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights["out_bias"] = np.array([np.log(share / (1 - share))])
    if not 0 < labels.sum() < len(labels):
        weights["out"] = np.zeros(hidden)
        return model
    starts = np.cumsum([0, *map(len, bags[:-1])])
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, slope in model.gradients(model.forward(x, starts), starts, labels).items():
            slope = slope + 1e-4 * weights[k]
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.01 * (slope**2 - square[k])
            weights[k] = weights[k] - 0.03 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def fit_quality(labelled: DataFrame, key: str, text: str, label: str, at_most: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Learn from about ``at_most`` labelled documents; rows with a null label are left out.

    Passages are described in tasks; only their statistics come to the driver.
    """

    @F.arrow_udf("binary")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array([passages(t).tobytes() for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    rows = hashed_sample(labelled.where(F.col(label).isNotNull()), key, at_most)
    found = sorted((r[0], r[1], bytes(r[2])) for r in rows.select(key, F.col(label).cast("int"), described(F.col(text))).collect())
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for _, _, b in found]
    return train(bags, np.array([y for _, y, _ in found], float))


def quality_score(text: Column, model: AttentionModel) -> Column:
    """Score of each whole text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        bags = [passages(t) for t in texts.cast(pa.binary()).to_pylist()]
        if not bags:
            return pa.array([], pa.float64())
        return pa.array(model.forward(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]))["score"].astype(float))

    return score(text)

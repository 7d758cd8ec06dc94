"""Document quality from a conditional random field over lines.

The field labels every line good or bad from features of the line and of its
neighbours. A document's quality comes from the labels' probabilities, weighted
by line length. Only documents have labels, so lines start with their document's
label; lines of bad documents that look good are then relabelled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Labelled documents that the model learns from, at most.
TRAINING_DOCUMENTS = 2000
THRESHOLD = 0.3
STEPS, RATE, DECAY = 120, 0.1, 1e-3
#: Bytes of text whose features are held at once.
BATCH_BYTES = 1 << 20

# Classes of bytes that features count: upper case, lower case, digits, white
# space, sentence marks, other ASCII signs, parts of non-ASCII characters.
BYTE_CLASS = np.full(256, 5)
BYTE_CLASS[ord("A"):ord("Z") + 1] = 0
BYTE_CLASS[ord("a"):ord("z") + 1] = 1
BYTE_CLASS[ord("0"):ord("9") + 1] = 2
BYTE_CLASS[list(b" \t\n\v\f\r")] = 3
BYTE_CLASS[list(b".,;:?'\"-()")] = 4
BYTE_CLASS[128:] = 6


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths, and the number of lines per text."""
    split = [(t or "").encode("utf-8", "surrogatepass").split(b"\n") for t in texts]
    n_lines = np.fromiter(map(len, split), np.int64, len(split))
    lines = [line for doc in split for line in doc]
    size = np.fromiter(map(len, lines), np.int64, len(lines))
    of_line = np.repeat(np.arange(len(lines)), size)
    classes = BYTE_CLASS[np.frombuffer(b"".join(lines), np.uint8)]
    shares = np.bincount(of_line * 7 + classes, minlength=7 * len(lines)).reshape(-1, 7) / np.maximum(size, 1)[:, None]
    words = [line.split() for line in lines]
    n_words = np.fromiter(map(len, words), np.int64, len(lines))
    kinds = np.fromiter((len(set(w)) for w in words), np.int64, len(lines))
    ended = np.fromiter((line.endswith((b".", b"?", b"!", b'"')) for line in lines), float, len(lines))
    own = np.column_stack([shares, np.log1p(size) / 8, np.log1p(n_words) / 6, size / np.maximum(n_words, 1) / 16,
                           1 - kinds / np.maximum(n_words, 1), ended])
    first = np.cumsum(n_lines) - n_lines
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = after[first + n_lines - 1] = 0
    edge = np.zeros((len(lines), 2))
    edge[first, 0] = edge[first + n_lines - 1, 1] = 1
    return np.column_stack([own, before, after, edge, np.ones(len(lines))]), size + 1.0, n_lines


def marginals(score: np.ndarray, links: np.ndarray, n_lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of every line, and the expected number of each pair of neighbouring labels.

    ``score`` is the log odds of good for each line by itself, ``links`` the log
    weights of label pairs (from, to). All texts advance together, line by line.
    """
    by_length = np.argsort(-n_lines, kind="stable")
    first = (np.cumsum(n_lines) - n_lines)[by_length]
    active = np.searchsorted(-n_lines[by_length], -np.arange(n_lines.max(initial=0)), "left")
    half = np.clip(score, -40, 40)[:, None] / 2
    own = np.exp(np.concatenate((-half, half), axis=1))
    change = np.exp(links)
    ahead, back = np.empty_like(own), np.ones_like(own)
    for t, n in enumerate(active):
        at = first[:n] + t
        reached = own[at] * (ahead[at - 1] @ change if t else 1)
        ahead[at] = reached / reached.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        later = own[at] * back[at]
        joint = ahead[at - 1][:, :, None] * change * later[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        earlier = later @ change.T
        back[at - 1] = earlier / earlier.sum(axis=1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(axis=1), pairs


@dataclass(frozen=True)
class LineModel:
    """Weights of line features and label pairs, and the map from lines to documents."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    links: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def good_lines(self, features: np.ndarray, n_lines: np.ndarray) -> np.ndarray:
        return marginals((features - self.center) / self.scale @ self.weights, self.links, n_lines)[0]

    def evidence(self, features: np.ndarray, size: np.ndarray, n_lines: np.ndarray) -> np.ndarray:
        """Log odds of the length-weighted share of good lines."""
        if not len(n_lines):
            return np.empty(0)
        first = np.cumsum(n_lines) - n_lines
        good = np.add.reduceat(size * self.good_lines(features, n_lines), first)
        share = np.clip(good / np.add.reduceat(size, first), 1e-3, 1 - 1e-3)
        return np.log(share / (1 - share))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * self.evidence(*line_features(texts)) - self.offset))


def climb(start: np.ndarray, gradient, steps: int = STEPS, rate: float = RATE) -> np.ndarray:
    """Adam ascent."""
    at, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, steps + 1):
        g = gradient(at)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        at += rate * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.999 ** i)) + 1e-8)
    return at


def fit_lines(features: np.ndarray, n_lines: np.ndarray, labels: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Feature weights and then the four link weights that make the line labels likeliest."""
    inside = np.ones(len(labels), bool)
    inside[np.cumsum(n_lines) - n_lines] = False
    to = np.flatnonzero(inside)
    seen = np.bincount(2 * labels[to - 1] + labels[to], minlength=4)

    def gradient(w: np.ndarray) -> np.ndarray:
        good, pairs = marginals(features @ w[:-4], w[-4:].reshape(2, 2), n_lines)
        return np.concatenate((features.T @ (labels - good), seen - pairs.ravel())) / len(labels) - DECAY * w

    return climb(start, gradient)


def fit(texts: list[str | None], labels: np.ndarray) -> LineModel:
    """Learn from whole texts labelled 1 (good) or 0 (bad)."""
    features, size, n_lines = line_features(texts)
    center, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    center[-1], scale[-1] = 0, 1
    scaled = (features - center) / scale
    of_text = np.repeat(labels, n_lines)
    weights = fit_lines(scaled, n_lines, of_text, np.zeros(scaled.shape[1] + 4))
    good = marginals(scaled @ weights[:-4], weights[-4:].reshape(2, 2), n_lines)[0]
    weights = fit_lines(scaled, n_lines, np.where((of_text == 0) & (good > 0.5), 1, of_text), weights)
    model = LineModel(center, scale, weights[:-4], weights[-4:].reshape(2, 2))
    evidence = model.evidence(features, size, n_lines)

    def gradient(w: np.ndarray) -> np.ndarray:
        error = labels - 1 / (1 + np.exp(-w[0] * evidence - w[1]))
        return np.array([error @ evidence, error.sum()]) / len(labels) - DECAY * w

    slope, offset = climb(np.array([1.0, 0.0]), gradient, steps=400)
    return LineModel(center, scale, weights[:-4], weights[-4:].reshape(2, 2), float(slope), float(offset))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most: int = TRAINING_DOCUMENTS) -> LineModel | None:
    """Fit on a random sample of at most ``most`` labelled documents.

    Null labels and ids are left out. Returns None unless both labels occur.
    """
    wanted = labels.select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("good"))
    wanted = wanted.where("labelled IS NOT NULL AND good IN (0, 1)")
    wanted = wanted.orderBy(F.xxhash64("labelled"), "labelled", "good").limit(most)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(wanted), F.col("id") == F.col("labelled")).orderBy("id", "text").toArrow()
    good = rows["good"].to_numpy().astype(np.int64)
    return fit(rows["text"].to_pylist(), good) if 0 < good.sum() < len(good) else None


def quality_score(text: Column, model: LineModel | None) -> Column:
    """Probability that a text is good; 0.5 for all texts without a model.

    A null or empty text is one empty line, and gets a score like any other.
    """
    if model is None:
        return F.lit(0.5)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done, waiting, size = [], [], 0
            for text in batch.to_pylist():
                waiting.append(text)
                size += len(text or "")
                if size > BATCH_BYTES:
                    done.append(model.scores(waiting))
                    waiting, size = [], 0
            yield pa.array(np.concatenate([*done, model.scores(waiting)]) if waiting else np.concatenate(done or [np.empty(0)]))

    return score(text)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """The fold of documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0

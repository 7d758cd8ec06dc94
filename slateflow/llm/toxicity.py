"""Toxicity of texts whose writers hide words from filters.

A hidden word is taken as a word sent through a noisy channel: digits and signs
stand for letters, letters are repeated, signs or spaces are put between them. A
Viterbi search over all readings of such a word finds the likeliest one under a
character model of the corpus. A classifier then scores the restored words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from slateflow.llm.line_quality import climb

#: Labelled documents that the classifier learns from, at most.
TRAINING_DOCUMENTS = 4000
THRESHOLD = 0.3
STEPS = 150
#: Hashed features of words.
FEATURES = 1 << 18
#: Words whose features a task remembers.
REMEMBERED = 1 << 18
#: Text whose characters are counted at once.
SLICE = 1 << 20

# Signs that stand for letters.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
# Costs of the channel in nats: a sign for a letter, or such a sign that is none; the first and
# any other repetition of a letter; another sign or a space that was put into a word, or that
# ends a word, between letters or beside all of them.
SIGN, NO_LETTER, REPEAT, MORE, GAP, INNER_BREAK, EDGE_BREAK = 0.5, 7.0, 2.5, 0.2, 0.5, 4.0, 0.5

#: Symbols of the character model: 0 between words, 1 to 26 for a to z, 27 for other letters.
SYMBOLS = 28
BYTE_SYMBOL = np.zeros(256, np.int64)
BYTE_SYMBOL[ord("a"):ord("z") + 1] = BYTE_SYMBOL[ord("A"):ord("Z") + 1] = np.arange(1, 27)
BYTE_SYMBOL[0xC2:] = 27  # continuation bytes are left out

SPACED = re.compile(r"(?<!\S)\S(?:[ \t]\S){2,}(?!\S)")
HIDDEN = re.compile(r"(.)\1|[\W\d_]")
EDGES = ".,;:?'\"()[]{}<>-"


def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each three symbols follow each other in a task's texts."""
    seen = np.zeros(SYMBOLS ** 3, np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            last = np.zeros(1, np.int64)
            for at in range(0, len(text or ""), SLICE):
                data = np.frombuffer(text[at:at + SLICE].encode("utf-8", "replace"), np.uint8)
                symbols = np.concatenate((last, BYTE_SYMBOL[data[(data < 0x80) | (data >= 0xC0)]]))
                symbols = symbols[np.concatenate(([True], (symbols[1:] > 0) | (symbols[:-1] > 0)))]
                last = symbols[-2:]
                triples = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
                seen += np.bincount(triples, minlength=SYMBOLS ** 3)
    found = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["triple", "n"])


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probability of a symbol after two others, from all texts; at most 21,952 numbers."""
    counts = docs.select(docs[text_col]).mapInArrow(count_triples, "triple bigint, n bigint").groupBy("triple").sum("n")
    seen = np.zeros(SYMBOLS ** 3)
    for triple, n in counts.collect():
        seen[triple] = n
    seen = seen.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for counted in (seen.sum(axis=(0, 1)), seen.sum(axis=0), seen):
        chance = (counted + 5 * chance) / (counted.sum(axis=-1, keepdims=True) + 5)
    return np.log(chance)


@cache
def readings(sign: str, repeated: int, inside: bool) -> list[tuple[str, float]]:
    """What a character of a hidden word may stand for, and the cost of each reading.

    ``repeated`` says how often it stands before itself, ``inside`` whether letters surround it.
    """
    if sign.isalpha():
        found = [(sign, 0.0)]
    elif sign in LOOKALIKES:
        found = [(" ", NO_LETTER)] + [(letter, SIGN) for letter in LOOKALIKES[sign]]
    else:
        found = [(" ", INNER_BREAK if inside else EDGE_BREAK), ("", GAP)]
    if repeated:
        found.append(("", REPEAT if repeated == 1 else MORE))
    return found


def restore(hidden: str, model: list[float]) -> str:
    """The likeliest reading of a lower-case word, or of several that run together."""
    places = [i for i, sign in enumerate(hidden) if sign.isalpha()]
    paths = {0: (0.0, "")}  # by the last two symbols
    before, repeated = "", 0
    for i, sign in enumerate(hidden):
        repeated = min(repeated + 1, 2) if sign == before else 0
        options = readings(sign, repeated, places[0] < i < places[-1])
        longer = {}
        for context, (score, text) in paths.items():
            for letter, cost in options:
                after, reached, new = context, score - cost, text
                if letter and (letter != " " or context % SYMBOLS):
                    symbol = 0 if letter == " " else ord(letter) - 96 if "a" <= letter <= "z" else 27
                    triple = context * SYMBOLS + symbol
                    after, reached, new = triple % (SYMBOLS * SYMBOLS), reached + model[triple], text + letter
                if after not in longer or reached > longer[after][0]:
                    longer[after] = (reached, new)
        paths, before = longer, sign
    return max((score + (model[context * SYMBOLS] if context % SYMBOLS else 0.0), text)
               for context, (score, text) in paths.items())[1]


class WordFeatures:
    """Counts of hashed words and beginnings of words, after restoring hidden ones."""

    def __init__(self, model: np.ndarray):
        self.model, self.known = model.ravel().tolist(), {}

    def of_word(self, word: str) -> np.ndarray:
        found = self.known.get(word)
        if found is None:
            plain = word.strip(EDGES).rstrip("!")
            if HIDDEN.search(plain) and any(map(str.isalpha, plain)):
                plain = restore(plain, self.model)
            names = []
            for part in re.findall(r"[^\W\d_]+", plain):
                part = f"<{part}>"
                names += [part, *(part[:n] for n in range(4, min(8, len(part))))]
            found = np.array([crc32(name.encode("utf-8", "replace")) % FEATURES for name in names], np.int64)
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = found
        return found

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Features of a text and their weights, which have length one together."""
        text = (text or "").lower()
        spaced = SPACED.findall(text)
        words = Counter((SPACED.sub(" ", text) if spaced else text).split())
        words.update(spaced)
        features = [self.of_word(word) for word in words]
        if not sum(map(len, features)):
            return np.empty(0, np.int64), np.empty(0)
        times = np.repeat(np.fromiter(words.values(), float, len(words)), [len(f) for f in features])
        found, place = np.unique(np.concatenate(features), return_inverse=True)
        weights = np.log1p(np.bincount(place, times))
        return found, weights / np.sqrt(weights @ weights)


@dataclass(frozen=True)
class ToxicModel:
    characters: np.ndarray
    weights: np.ndarray
    offset: float


def fit(features: list[np.ndarray], weights: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on features weighted by their rarity; those of one document are left out."""
    places = np.concatenate(features)
    documents = np.bincount(places, minlength=FEATURES)
    common = documents[places] > 1
    of_text = np.repeat(np.arange(len(labels)), [len(f) for f in features])[common]
    found, places = np.unique(places[common], return_inverse=True)
    rarity = np.log((1 + len(labels)) / (1 + documents[found]))
    values = np.concatenate(weights)[common] * rarity[places]

    def gradient(w: np.ndarray) -> np.ndarray:
        odds = np.bincount(of_text, values * w[places], len(labels)) + w[-1]
        error = labels - 1 / (1 + np.exp(-odds))
        return np.append(np.bincount(places, values * error[of_text], len(found)), error.sum()) / len(labels) - 1e-4 * w

    best = climb(np.zeros(len(found) + 1), gradient, steps=STEPS)
    all_weights = np.zeros(FEATURES, np.float32)
    all_weights[found] = best[:-1] * rarity
    return all_weights, float(best[-1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", most: int = TRAINING_DOCUMENTS) -> ToxicModel | None:
    """Fit on a random sample of at most ``most`` labelled documents.

    The character model counts all texts. Only hashed features leave the tasks.
    Null labels and ids are left out. Returns None unless both labels occur.
    """
    characters = character_model(docs, text_col)
    wanted = labels.select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("label"))
    wanted = wanted.where("labelled IS NOT NULL AND label IN (0, 1)")
    wanted = wanted.orderBy(F.xxhash64("labelled"), "labelled", "label").limit(most)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = WordFeatures(characters)
        for batch in batches:
            found = [of_text(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["order"], batch["label"], pa.array([f.tobytes() for f, _ in found], pa.binary()),
                 pa.array([w.tobytes() for _, w in found], pa.binary())], ["order", "label", "features", "weights"])

    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    sample = texts.join(F.broadcast(wanted), F.col("id") == F.col("labelled"))
    sample = sample.select(F.xxhash64("id", "text").alias("order"), "label", "text")
    rows = (sample.mapInArrow(features, "order bigint, label int, features binary, weights binary")
            .orderBy("order", "label").limit(most).collect())
    toxic = np.array([row.label for row in rows], float)
    if not 0 < toxic.sum() < len(toxic):
        return None
    return ToxicModel(characters, *fit([np.frombuffer(row.features, np.int64) for row in rows],
                                       [np.frombuffer(row.weights) for row in rows], toxic))


def toxicity(text: Column, model: ToxicModel | None) -> Column:
    """Probability that a text is toxic; 0.5 for all texts without a model.

    A null text or one without words gets the score of no evidence.
    """
    if model is None:
        return F.lit(0.5)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of_text = WordFeatures(model.characters)
        for batch in batches:
            odds = [weights @ model.weights[found] for found, weights in map(of_text, batch.to_pylist())]
            yield pa.array(1 / (1 + np.exp(-np.array(odds, float) - model.offset)))

    return score(text)

"""Restored words against all readings, and labels that the model has not seen."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from slateflow.llm import toxicity as T


def model_of(spark, *texts):
    return T.character_model(spark.createDataFrame([(t,) for t in texts], "text string"))


def test_symbols_are_counted_in_whole_texts(spark, monkeypatch):
    text = "Ab, é--b " * 50
    whole = model_of(spark, text, None, "")
    monkeypatch.setattr(T, "SLICE", 7)
    import pyarrow as pa
    sliced = next(T.count_triples(iter([pa.record_batch({"text": [text]})])))
    counts = {t: n for t, n in zip(*(c.to_pylist() for c in sliced.columns), strict=True)}
    a, b, e = 1, 2, 27
    assert counts == {(x * 28 + y) * 28 + z: n for (x, y, z), n in {
        (0, a, b): 50, (a, b, 0): 50, (b, 0, e): 50, (0, e, 0): 50, (e, 0, b): 50, (0, b, 0): 50, (b, 0, a): 49}.items()}
    assert np.allclose(np.exp(whole).sum(axis=-1), 1)


def test_the_likeliest_reading_is_found(spark):
    characters = model_of(spark, "an idiot said that this is stupid and silly " * 30)
    model, chance = characters.ravel().tolist(), random.Random(1)

    def score(hidden, choice):
        """Log probability of one reading, symbol by symbol."""
        context, total = 0, 0.0
        for letter, cost in choice:
            total -= cost
            if letter and (letter != " " or context % 28):
                symbol = 0 if letter == " " else ord(letter) - 96
                total += model[context * 28 + symbol]
                context = (context * 28 + symbol) % 784
        return total + (model[context * 28] if context % 28 else 0.0)

    for _ in range(60):
        hidden = "".join(chance.choice("idots1050.-$") for _ in range(6)) + "a"
        letters = [i for i, c in enumerate(hidden) if c.isalpha()]
        options, run = [], 0
        for i, sign in enumerate(hidden):
            run = min(run + 1, 2) if i and hidden[i - 1] == sign else 0
            options.append(T.readings(sign, run, letters[0] < i < letters[-1]))
        best = max(score(hidden, choice) for choice in itertools.product(*options))
        found = T.restore(hidden, model)
        assert any(abs(score(hidden, choice) - best) < 1e-9 and
                   " ".join("".join(letter for letter, _ in choice).split()) == " ".join(found.split())
                   for choice in itertools.product(*options))
    for hidden in ("1d10t", "i.d.i.o.t", "i d i o t", "idiooooot", "!d1o7"):
        assert T.restore(hidden, model).strip() == "idiot"


def test_hidden_words_count_like_plain_ones(spark, rows):
    clean, rude = "this is a good and quiet text number{}", "this is an idiot and a stupid text number{}"  # made up
    docs = rows("doc_id bigint, text string",
                *[{"doc_id": i, "text": (rude if i % 2 else clean).format("abcdefghij"[i % 10])} for i in range(100)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    model = T.train(docs, labels)
    odd = ["this is a quiet text", "you 1d10t", "s t u p i d text", "stuuuupid", None, "", "0 1 2", "good " * 300_000]
    tried = rows("doc_id bigint, text string", *[{"doc_id": i, "text": t} for i, t in enumerate(odd)])
    got = [r[0] for r in tried.orderBy("doc_id").select(T.toxicity(F.col("text"), model)).collect()]
    assert got[0] < 0.3 and min(got[1:4]) > 0.5 and got[4] == got[5] == got[6] and got[7] < 0.3
    assert T.train(docs.where("false"), labels) is None
    assert tried.select(T.toxicity(F.col("text"), None)).first()[0] == 0.5


def test_unseen_labels_are_predicted(spark, data_root):
    from slateflow.llm.queries import rate_toxicity
    tables = f"{data_root}/sf0.01"
    unseen = rate_toxicity(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    scores = [(r.score, r.toxic) for r in unseen.collect()]
    pairs = [(a, b) for a, toxic in scores for b, other in scores if toxic and not other]
    assert len(pairs) > 100 and sum(a > b for a, b in pairs) > 0.75 * len(pairs)  # few labels

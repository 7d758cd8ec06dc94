import zlib
from itertools import product

import numpy as np
import pytest

from slateflow.llm.line_quality import THRESHOLD, fit, held_out, marginals, quality_score, train
from slateflow.llm.queries import rate_quality


def test_marginals_match_all_labelings():
    random = np.random.default_rng(0)
    n_lines = np.array([1, 4, 3])
    score, links = random.normal(size=8), random.normal(size=(2, 2))
    good, pairs = marginals(score, links, n_lines)
    expected, expected_pairs, at = np.zeros(8), np.zeros((2, 2)), 0
    for n in n_lines:
        labelings = list(product((0, 1), repeat=n))
        weight = np.exp([sum((y - 0.5) * s for y, s in zip(l, score[at:at + n], strict=True))
                         + sum(links[a, b] for a, b in zip(l, l[1:], strict=False)) for l in labelings])
        weight /= weight.sum()
        for labels, w in zip(labelings, weight, strict=True):
            expected[at:at + n] += w * np.array(labels)
            for pair in zip(labels, labels[1:], strict=False):
                expected_pairs[pair] += w
        at += n
    assert np.allclose(good, expected) and np.allclose(pairs, expected_pairs)


def test_held_out_accuracy(spark, data_root, odd_docs):
    from pyspark.sql import functions as F
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{n}.parquet") for n in ("documents", "labels"))
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.join(labels.where(held_out(F.col("doc_id"))), "doc_id").where("quality IS NOT NULL")
    rows = scored.select("quality", quality_score(F.col("text"), model).alias("score")).collect()
    assert len(rows) > 50
    assert np.mean([(r.score >= THRESHOLD) == r.quality for r in rows]) >= 0.95
    assert all(r.score >= THRESHOLD for r in rows if r.quality)
    odd = [r[0] for r in odd_docs.select(quality_score(F.col("text"), model)).collect()]
    assert all(0 <= s <= 1 for s in odd) and odd[0] == odd[1]


def test_without_both_labels_there_is_no_model(rows, odd_docs):
    from pyspark.sql import functions as F
    labels = rows("doc_id bigint, quality int", {"doc_id": 1, "quality": 1}, {"doc_id": 2}, {"quality": 0})
    assert train(odd_docs, labels) is None
    assert {r[0] for r in odd_docs.select(quality_score(F.col("text"), None)).collect()} == {0.5}
    assert odd_docs.limit(0).select(quality_score(F.col("text"), fit(["a", "$$$ $$$"], np.array([1, 0])))).count() == 0


@pytest.mark.parametrize("text", ["x\n" * 3000, "\n\n\n"])
def test_many_and_empty_lines(text):
    assert np.isfinite(fit([text, "$$$", "plain words."], np.array([1, 0, 1])).scores([text, None, ""])).all()


def test_query_rates_every_document(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    found = rate_quality(spark, f"{data_root}/odd").collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in docs.select("doc_id").collect())
    for r in found:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)

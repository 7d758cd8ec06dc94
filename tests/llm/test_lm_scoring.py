import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from slateflow.llm import lm_scoring
from slateflow.llm.elias_fano import EliasFano
from slateflow.llm.lm_scoring import ADDED, BYTE_STEP, DISCOUNT, score_texts


def brute_force(docs):
    lower = {i: i + 32 for i in range(65, 91)}
    tokens = {d: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), 0] for d, t in docs}
    held = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d in tokens}
    ones, counts = Counter(), Counter()
    contexts = lambda words: [((0, *words)[i:i + 1], (0, *words)[i - 1:i + 1] if i else ()) for i in range(len(words))]
    for d, words in tokens.items():
        if not held[d]:
            ones.update(words)
            counts.update((c, w) for w, both in zip(words, contexts(words), strict=True) for c in both if c)
    uses = Counter()
    for (c, _), n in counts.items():
        uses[c] += n
    seen = {(c, w): (n - DISCOUNT) / uses[c] for (c, w), n in counts.items()}
    taken = Counter()
    for (c, _), p in seen.items():
        taken[c] += p
    total = sum(ones.values())
    out = {}
    for d, words in tokens.items():
        base = [(ones[w] + ADDED) / (total + ADDED * (len(ones) + 1)) for w in words]
        score = base
        for order in (0, 1):
            score = [seen.get((c[order], w), 0) + (1 - taken[c[order]]) * p
                     for w, c, p in zip(words, contexts(words), score, strict=True)]
        out[d] = (held[d], len(words), sum(w in ones for w in words), total,
                  sum(map(math.log10, base)), sum(map(math.log10, score)))
    return out


@pytest.mark.parametrize(("entries", "hot_share"), [(1 << 20, 1e-4), (3000, 1e-3)])
def test_scores_match_brute_force(documents, odd_docs, monkeypatch, entries, hot_share):
    monkeypatch.setattr(lm_scoring, "SHARD_ENTRIES", entries)
    monkeypatch.setattr(lm_scoring, "HOT_SHARE", hot_share)
    docs = documents.select("doc_id", "text").where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    docs = docs.unionAll(odd_docs.selectExpr("doc_id + 1000000", "text")).repartition(4)
    expected = brute_force([tuple(r) for r in docs.collect()])
    found = {r.doc_id: r for r in score_texts(docs).collect()}
    assert found.keys() == expected.keys()
    better = 0
    for d, (held, n, known, total, base, score) in expected.items():
        row = found[d]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held, n, known, total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9, abs_tol=1e-9)
        assert abs(row.score - score) <= BYTE_STEP * n  # probabilities are kept in steps
        better += held * (row.score - row.base_score)
    assert better > 0


def test_pairs_seen_once_raise_the_score(rows):
    held, *training = sorted(range(20), key=lambda d: zlib.crc32(str(d).encode()) % 10)[:3]
    docs = {held: "red fox", training[0]: "red fox", training[1]: "blue owl"}
    df = rows("doc_id bigint, text string", *[{"doc_id": d, "text": t} for d, t in docs.items()])
    found = {r.doc_id: r for r in score_texts(df).collect()}
    assert [found[d].held_out for d in docs] == [True, False, False]
    assert abs(found[held].score - brute_force(docs.items())[held][-1]) <= 3 * BYTE_STEP
    assert found[held].score > found[held].base_score + 0.5


def test_null_ids_and_empty_table(rows):
    df = rows("doc_id bigint, text string", {"text": "a b"}, {"doc_id": 2, "text": "a b"}, {"doc_id": 2})
    assert sorted(((r.doc_id, r.n_tokens) for r in score_texts(df).collect()), key=str) == [(2, 1), (2, 3), (None, 3)]
    assert score_texts(df.limit(0)).count() == 0


def test_sequences_search_like_sorted_arrays():
    random = np.random.default_rng(1)
    for n, top in ((0, 1), (1, 1), (1, 2 ** 63), (1000, 50), (3000, 2 ** 60), (20000, 2 ** 40)):
        values = np.sort(random.integers(0, top, n).astype(np.uint64))
        sequence = EliasFano(EliasFano.encode(values))
        assert np.array_equal(sequence[np.arange(n)], values)
        wanted = np.concatenate((values, random.integers(0, min(2 * top, 2 ** 63), 500).astype(np.uint64)))
        assert np.array_equal(sequence.find(wanted), np.searchsorted(values, wanted))

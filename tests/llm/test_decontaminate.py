import re

import pytest

from slateflow.llm.decontaminate import WINDOW, decontaminate, drop_contaminated

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def brute_force(text, items):
    found = list(WORD.finditer((text or "").translate(LOWER)))
    words, hit, ids = [m.group() for m in found], set(), set()
    for item_id, item in items:
        tokens = WORD.findall((item or "").translate(LOWER))
        size = min(WINDOW, len(tokens))
        windows = {tuple(tokens[i:i + size]) for i in range(len(tokens) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                ids.add(str(item_id))
    return len(words), len(hit), sorted(ids), {(found[i].start(), found[i].end()) for i in hit}


@pytest.mark.parametrize("block_words", [1 << 18, 60])
def test_hits_match_brute_force(spark, data_root, documents, odd_docs, rows, block_words):
    real = spark.read.parquet(f"{data_root}/odd/benchmark.parquet").limit(8)
    made_up = rows("item_id bigint, text string", {"item_id": 70, "text": "Two, three"}, {"item_id": 71},
                   {"item_id": 72, "text": "é ü"}, {"item_id": 70, "text": "two three"})
    benchmark = real.select("item_id", "text").unionAll(made_up)
    items = [tuple(r) for r in benchmark.collect()]
    docs = documents.select("doc_id", "text").where("doc_id IS NOT NULL").unionAll(
        odd_docs.selectExpr("doc_id + 1000000", "text")).dropDuplicates(["doc_id"])
    found = {r.doc_id: r for r in decontaminate(docs, benchmark, block_words=block_words).collect()}
    clean = {r.doc_id for r in drop_contaminated(docs, benchmark, block_words=block_words).collect()}
    texts = dict(docs.collect())
    assert found.keys() == texts.keys() and any(r.contaminated for r in found.values())
    for doc_id, text in texts.items():
        n_words, n_hit, ids, places = brute_force(text, items)
        row = found[doc_id]
        assert (row.n_words, row.n_hit, sorted(row["items"])) == (n_words, n_hit, ids)
        assert all(any(s.start <= a and b <= s.end for s in row.spans) for a, b in places)
        assert (doc_id in clean) == (not (n_hit and 20 * n_hit >= n_words))


@pytest.mark.parametrize("block_words", [1 << 18, 15])
def test_rows_with_equal_or_null_ids_stay_apart(rows, block_words):
    passage = " ".join(f"word{i}" for i in range(40))
    benchmark = rows("item_id bigint, text string", {"item_id": 1, "text": passage}, {"item_id": 2, "text": "short one"})
    docs = rows("doc_id bigint, text string", {"doc_id": 1, "text": "clean"}, {"doc_id": 1, "text": passage},
                {"text": "clean too"}, {"text": "a Short one"}, {"doc_id": 2, "text": "x " * 500_000 + passage})
    found = decontaminate(docs, benchmark, block_words=block_words).select("n_words", "n_hit", "items", "spans").collect()
    assert sorted((r.n_words, r.n_hit, r["items"], len(r.spans)) for r in found) == [
        (1, 0, [], 0), (2, 0, [], 0), (3, 2, ["2"], 1), (40, 40, ["1"], 1), (500_040, 40, ["1"], 1)]
    assert drop_contaminated(docs, benchmark, block_words=block_words).count() == 3


def test_empty_tables(odd_docs, rows):
    none = rows("item_id bigint, text string")
    assert {r.n_hit for r in decontaminate(odd_docs, none).collect()} == {0}
    assert decontaminate(odd_docs.limit(0), none).count() == 0
    assert drop_contaminated(odd_docs, none).columns == odd_docs.columns

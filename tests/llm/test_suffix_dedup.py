import hashlib

import numpy as np

from slateflow.llm import suffix_dedup
from slateflow.llm.bwt import merge_transforms, suffix_places, transform
from slateflow.llm.suffix_dedup import LENGTH, remove_repeats


def brute_force(docs):
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - LENGTH + 1):
            piece = data[i:i + LENGTH]
            if piece in seen:
                gone[i:i + LENGTH] = True
            seen.add(piece)
        spans = int((np.diff(np.concatenate(([0], gone))) == 1).sum())
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        out[doc_id] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def check(df):
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(df).collect()}
    expected = brute_force([tuple(r) for r in df.select("doc_id", "text").collect()])
    assert found == expected
    return expected


def made_up_docs(rows):
    """Random words with a line that most texts share, passages of many lengths, NULs, and periodic text."""
    random = np.random.default_rng(4)
    words = ["".join(map(chr, random.integers(97, 123, n))) for n in random.integers(2, 9, 400)]
    text = lambda n: " ".join(random.choice(words, n))
    line, passage = text(30)[:90], text(200)
    docs = [text(int(random.integers(0, 60))) + line + text(20) for _ in range(40)]
    docs += [text(10) + passage[a:a + n] + text(10) for a, n in random.integers(1, 400, (40, 2))]
    docs += ["ab" * 300, "b" + "ab" * 70, "x" * 99, "x" * 100, "x" * 101, passage, passage[:-1], "é" * 200]
    docs += [text(10) + "\0" * n + passage[a:a + 130] + "\0" + text(10) for a, n in random.integers(1, 400, (20, 2)) % [400, 4]]
    return rows("doc_id bigint, text string", *[{"doc_id": i, "text": t} for i, t in enumerate(docs)])


def test_removed_bytes_match_brute_force(spark, data_root, odd_docs, rows, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 10_000)
    monkeypatch.setattr(suffix_dedup, "SHARD_STRINGS", 50)
    assert sum(n for _, n, _, _ in check(made_up_docs(rows).repartition(3)).values()) > 5000
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").where("doc_id IS NOT NULL")
    check(docs.dropDuplicates(["doc_id"]).limit(300).repartition(3))
    check(odd_docs)


def test_common_anchors_are_looked_up_string_by_string(spark, rows, monkeypatch):
    docs = made_up_docs(rows).repartition(3)
    asked = suffix_dedup.ask_for_surroundings

    def all_common(block, n_shards):  # as if every repeated anchor stood in very many places
        answers = [a.replace(b"\2", b"\3") for a in block["answers"]]
        return asked(block | {"answers": answers}, n_shards)

    monkeypatch.setattr(suffix_dedup, "ask_for_surroundings", all_common)
    check(docs)


def test_merged_classes_are_common_prefixes():
    random = np.random.default_rng(2)
    strings = [random.integers(1, 3, (n, 9)) for n in (4, 1, 6)]
    parts = [transform(s) for s in strings]
    classes, places = merge_transforms(parts, [len(s) for s in strings], 5)
    first = np.cumsum([0, *map(len, parts)])
    found = {}
    for start, part, rows in zip(first, parts, strings, strict=False):
        for row, at in zip(rows, suffix_places(part, len(rows), 9), strict=True):
            for k in range(5):
                found.setdefault(int(classes[start + at[k]]), set()).add(tuple(row[k:k + 5]))
    assert all(len(prefixes) == 1 for prefixes in found.values())
    assert len(found) == len(set.union(*found.values()))
    assert sorted(places.tolist()) == list(range(len(classes)))


def test_null_ids_repeated_rows_and_empty_table(rows):
    text = "".join(map(chr, np.random.default_rng(1).integers(97, 123, 150)))
    df = rows("doc_id bigint, text string", {"text": text}, {"doc_id": 4, "text": text}, {"doc_id": 4, "text": text})
    assert sorted((r.n_removed for r in remove_repeats(df).collect())) == [0, 150, 150]
    assert remove_repeats(df.limit(0)).count() == 0

"""Manifests against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from slateflow.llm.merkle import fold, manifest, proof_hash, row_hash

COLUMNS = ["doc_id", "lang", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_sha(row):
    return sha(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS])


def tree(leaves, fanout):
    """The root, and for every leaf the siblings on its way up."""
    paths, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, at in zip(paths, places, strict=True):
            start = at - at % fanout
            path += [h for i, h in enumerate(level[start:start + fanout], start) if i != at]
        level = [sha(*level[i:i + fanout]) for i in range(0, len(level), fanout)]
        places = [at // fanout for at in places]
    return level[0], paths


def expected(records, fanout):
    groups = {}
    for r in sorted(records, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, row_sha(r))):
        groups.setdefault(r["lang"], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([row_sha(r) for r in groups[g]], fanout) for g in names]
    root, above = tree([t[0] for t in trees], fanout)
    return sorted((row_sha(r), t[0], root, sha(*path, *top))
                  for g, t, top in zip(names, trees, above, strict=True)
                  for r, path in zip(groups[g], t[1], strict=True))


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_equal_plain_trees(rows, fanout):
    records = [{"doc_id": i * 7 % 31, "lang": g, "text": f"text {i}"}
               for g, n in [("en", 13), ("é", 2), (None, 5), ("de", 1), ("", 4)] for i in range(n)]
    records += [{"doc_id": None, "lang": "en", "text": None}, {"doc_id": 3, "lang": "en", "text": ""},
                {"doc_id": 3, "lang": "en", "text": ""}, {"doc_id": 99, "lang": "de", "text": "x" * 100_000}]
    # columns named like those that the manifest uses itself
    docs = rows("doc_id bigint, lang string, text string", *records).withColumns(
        {name: F.lit("clash") for name in ("tree", "hash", "key", "proof", "size", "at", "row")})
    got = manifest(docs, COLUMNS, fanout=fanout)
    hexed = [F.lower(F.hex(c)) for c in ("leaf", "subroot", "root")]
    found = got.select(*hexed, proof_hash(F.col("proof")), (fold(F.col("leaf"), F.col("proof")) == F.col("root"))).collect()
    assert sorted(tuple(r)[:4] for r in found) == expected(records, fanout)
    assert all(r[4] for r in found)


def test_a_changed_row_does_not_lead_to_the_root(rows):
    docs = rows("doc_id bigint, lang string, text string",
                *[{"doc_id": i, "lang": "en", "text": "same"} for i in range(5)])
    changed = docs.withColumn("now", row_hash([F.col("doc_id"), F.col("lang"), F.concat("text", F.lit("!"))]))
    got = manifest(changed, COLUMNS, carry=["now"])
    assert not got.where(fold(F.col("row.now"), F.col("proof")) == F.col("root")).count()


def test_an_empty_table_has_no_proofs(rows):
    assert manifest(rows("doc_id bigint, lang string, text string"), COLUMNS).count() == 0

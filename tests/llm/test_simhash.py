import re

import numpy as np
import xxhash

from slateflow.llm.simhash import drop_near_duplicates, near_duplicates, trie_components


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(keys, limit, agree=0):
    """Smallest reachable index for every key, by comparing all pairs."""
    root = list(range(len(keys)))
    for i, a in enumerate(keys):
        for j, b in enumerate(keys[:i]):
            if (a ^ b).bit_count() <= limit and (a ^ b) >> (64 - agree) == 0 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_documents_match_brute_force(documents, odd_docs):
    docs = documents.select("doc_id", "text").where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    docs = docs.unionAll(odd_docs.selectExpr("doc_id + 1000000", "text"))
    texts = sorted(docs.collect())
    keys = [simhash(t) for _, t in texts]
    roots = components(keys, 4)
    expected = {d: (f"{k:016x}", texts[r][0]) for (d, _), k, r in zip(texts, keys, roots, strict=True)}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == expected
    kept = {r.doc_id for r in drop_near_duplicates(docs).collect()}
    assert kept == {d for d, (_, root) in expected.items() if d == root}


def test_dense_tries_match_brute_force():
    random = np.random.default_rng(3)
    for agree in (0, 7):
        near = random.integers(0, 1 << 63) ^ (random.integers(0, 1 << 20, 200) << np.int64(20))
        keys = np.unique(np.concatenate((near, random.integers(0, 1 << 63, 150))).astype(np.uint64))
        assert trie_components(keys, agree, 4).tolist() == components(keys.tolist(), 4, agree)


def test_null_ids_and_empty_table(rows):
    df = rows("doc_id bigint, text string", {"text": "a b c"}, {"doc_id": 5, "text": "A b  c"}, {"text": "other words here"})
    found = {(r.doc_id, r.component_id) for r in near_duplicates(df).collect()}
    assert found == {(None, 5), (5, 5), (None, None)}
    assert drop_near_duplicates(df).count() == 3
    assert near_duplicates(df.limit(0)).count() == 0

import hashlib
import re
from collections import defaultdict

from slateflow.llm.exact_dedup import exact_duplicates


def expected(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {d: (min(members)[1], len(members), d == min(members)[1], hashlib.sha256(body.encode()).hexdigest())
            for body, members in groups.items() for _, d in members}


def check(df):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(df).collect()}
    assert found == expected([(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()])


def test_groups_match_plain_python(documents, odd_docs):
    check(documents)
    check(odd_docs)


def test_null_ids_repeated_rows_and_empty_table(rows):
    df = rows("doc_id bigint, text string", {"text": "a b"}, {"doc_id": 3, "text": "ab"},
              {"doc_id": 3, "text": "ab"}, {"text": "alone"})
    found = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(df).collect()), key=str)
    assert found == sorted([(3, None, 3, False), (3, None, 3, False), (None, None, 3, True), (None, None, 1, True)], key=str)
    assert exact_duplicates(df.limit(0)).collect() == []

from collections import Counter, defaultdict

import pytest

from slateflow.llm import mixing
from slateflow.llm.mixing import mix_sources


@pytest.fixture
def unequal(rows):
    """Three sources of very different sizes, one of them without a name."""
    docs = [{"doc_id": i, "text": "w " * (1 + i % 7), "source": "large" if i < 900 else "small" if i < 990 else None}
            for i in range(1000)]
    return rows("doc_id bigint, text string, source string, pass string", *docs)


def shares(found):
    tokens = Counter()
    for r in found:
        tokens[r.source] += r.n_tokens
    return tokens


def test_most_even_mix_within_the_repetition_limit(unequal, monkeypatch):
    monkeypatch.setattr(mixing, "SHUFFLE_TOKENS", 256)
    monkeypatch.setattr(mixing, "OUTPUT_TOKENS", 400)
    found = mix_sources(unequal, max_repeats=3.0).collect()
    uses = defaultdict(list)
    for r in found:
        uses[r.doc.doc_id].append(r["pass"])
    assert sorted(uses) == list(range(1000))  # every document is used
    assert all(sorted(p) == list(range(len(p))) for p in uses.values())
    once = {"large": 0, "small": 0, "": 0}
    for r in found:
        once[r.source] += r.n_tokens * (r["pass"] == 0)
    tokens = shares(found)
    assert abs(tokens["large"] - once["large"]) == 0
    assert abs(tokens[""] - 3 * once[""]) <= 7  # the smallest source reaches the limit
    exponent = (tokens["large"] / tokens[""], once["large"] / once[""])
    import math
    power = math.log(exponent[0]) / math.log(exponent[1])
    assert abs(tokens["small"] / tokens["large"] - (once["small"] / once["large"]) ** power) < 0.01
    blocks = defaultdict(Counter)
    for r in found:
        blocks[r.block][r.source] += r.n_tokens
    assert len(blocks) > 5
    for block in blocks.values():
        assert abs(block["large"] / sum(block.values()) - tokens["large"] / sum(tokens.values())) < 0.06


def test_target_entropy_and_budget(unequal):
    import math
    tokens = shares(mix_sources(unequal, ["doc_id"], least_entropy=1.0, budget=20000).collect())
    total = sum(tokens.values())
    assert abs(total - 20000) <= 21
    assert abs(-sum(n / total * math.log2(n / total) for n in tokens.values()) - 1.0) < 0.01


def test_plan_has_no_python(unequal):
    plan = mix_sources(unequal)._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))


def test_odd_rows_and_empty_table(odd_docs):
    found = mix_sources(odd_docs, max_repeats=1.0).collect()
    assert sorted(r.doc.doc_id for r in found) == list(range(odd_docs.count()))
    assert mix_sources(odd_docs).select("doc.*").columns == odd_docs.columns
    assert mix_sources(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1000, 1003, 1237])
def test_one_source_is_used_once(rows, n):
    docs = rows("doc_id bigint, source string, text string", *[
        {"doc_id": i, "source": "a", "text": "one two three"[:3 + 4 * (i % 2)]} for i in range(n)])
    used = [r.doc.doc_id for r in mix_sources(docs).collect()]
    assert sorted(used) == list(range(n))

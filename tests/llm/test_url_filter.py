import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from slateflow.llm.url_filter import (
    CELLS,
    CHARACTERS,
    SHORT_CELLS,
    cells_of,
    contexts,
    filter_urls,
    log_probabilities,
    smoothed,
)

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}


def split(url):
    _, mark, rest = (url or "").partition("://")
    rest = rest.split("#")[0].split("?")[0] if mark else ""
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def rule_of(host, path):
    fits = [r for r in RULES if ("." + host).endswith("." + r.partition("/")[0])
            and path.startswith("/" + r.partition("/")[2])]
    return max(fits, key=len, default=None)


def test_hosts_paths_and_rules(rows):
    urls = [None, "", "no scheme", "HTTP://A.Example.ORG/en/12?x=/es/", "http://example.org/en/2", "http://borg/",
            "http://example.org", "http://notexample.org/es/", "http://example.org/es", "x://y://org/", "http://org/#/?",
            "http://ÄB.org/É", "http://example.org/es/a", "http://h?q://org/", "http://other.net/" + "a" * 5000]
    df = rows("page_id bigint, url string, rule string", *[{"page_id": i, "url": u} for i, u in enumerate(urls)])
    for r in filter_urls(df, RULES).collect():
        host, path = split(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule_of(host, path)), urls[r.page_id]
        assert r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block")
    assert filter_urls(df.limit(0), RULES).count() == 0


def test_models_tell_new_urls_apart(rows):
    random = np.random.default_rng(1)
    name = lambda letters: "".join(random.choice(list(letters), 12))
    made_up = [{"page_id": i, "url": f"http://{site}/{name(letters)}"} for i, (site, letters) in enumerate(
        [("good.org", "aeiorst"), ("example.org/es", "qxzkwv"), ("new.net", "aeiorst"), ("new.net", "qxzkwv")] * 300)]
    found = filter_urls(rows("page_id bigint, url string", *made_up), RULES).collect()
    right = [r.verdict == ("allow", "block")[r.page_id % 2] for r in found]
    assert np.mean(right) > 0.97


def test_one_digit_tells_urls_apart(rows):
    sites = [("good.org", 7), ("example.org/es", 1), ("new.net", 7), ("new.net", 1)]  # made-up URLs
    made_up = [{"page_id": i, "url": f"http://{site}/{'abcdefgh'[i // 4 % 8]}/{digit}{digit}{digit}"}
               for i, (site, digit) in enumerate(sites * 200)]
    found = filter_urls(rows("page_id bigint, url string", *made_up), RULES).collect()
    assert all(r.verdict == ("allow", "block")[r.page_id % 2] for r in found)


def counted(urls):
    counts = np.zeros(CELLS)
    short, long = cells_of(contexts(pa.array(urls, pa.string()))[0])
    np.add.at(counts, short, 1)
    np.add.at(counts, SHORT_CELLS + long, 1)
    return counts


def test_likelihoods_match_brute_force():
    coded = lambda url: ["", "", "", *(url or "").lower(), ""]
    seen = ["http://a.org/en/1?x=2", "http://a.org/en/7", None, "HTTP://b.org/_%20"]
    after = defaultdict(Counter)
    for text in map(coded, seen):
        for i in range(3, len(text)):
            for order in range(4):
                after[tuple(text[i - order:i])][text[i]] += 1

    def probability(context, symbol):
        shorter = probability(context[1:], symbol) if context else 1 / 64
        found = after[context]
        kinds = max(len(found), 1)
        return (found[symbol] + kinds * shorter) / (found.total() + kinds)

    model = smoothed(counted(seen))
    for url in [*seen, "http://a.org/en/1", "http://a.org/en/9", ""]:
        text = coded(url)
        expected = [math.log(probability(tuple(text[i - 3:i]), text[i])) for i in range(3, len(text))]
        assert np.allclose(log_probabilities(contexts(pa.array([url], pa.string()))[0], model), expected, atol=1e-4), url


@pytest.mark.parametrize("urls", [[], ["http://a.org/en/1", "é", None]])
def test_probabilities_add_up(urls):
    model = smoothed(counted(urls))
    every_symbol = np.arange(64)
    for context in (0, 5, 8 << 12 | 20 << 6 | 20):
        assert math.isclose(np.exp(log_probabilities(context << 6 | every_symbol, model)).sum(), 1, rel_tol=1e-4)


def test_every_symbol_has_its_context():
    grams, sizes = contexts(pa.array(["ab", None, "c"]))
    assert sizes.tolist() == [3, 1, 2]
    assert grams.tolist() == [1, 1 << 6 | 2, 1 << 12 | 2 << 6, 0, 3, 3 << 6]
    assert len(set(CHARACTERS)) == len(CHARACTERS) <= 61

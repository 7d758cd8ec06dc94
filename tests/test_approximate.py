"""Approximate queries stay within their stated error of the exact answers."""

import pytest

from slateflow.plans import queries as Q


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_click_position_quantiles_within_rank_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    positions = sorted(r.click_position for r in Q.click_positions(spark, tables).collect())
    n = len(positions)
    got = {r.q: r.position for r in Q.approx_click_position_quantiles(spark, tables).collect()}
    assert sorted(got) == sorted(Q.QUANTILES)
    for q, pos in got.items():
        ranks = [i + 1 for i, p in enumerate(positions) if p == pos]
        assert ranks, f"{pos} is not a click position"
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1

"""What jobs write, resume and return, against plain-Python results."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from slateflow.config import DEFAULT_CONFIG as CFG
from slateflow.operators import scoring as SC
from slateflow.plans import jobs
from slateflow.plans import queries as Q
from slateflow.sources import state
from slateflow.sources.tables import Tables
from tests import bruteforce as B
from tests.compare import assert_same_rows, spark_rows
from tests.test_bruteforce import build_tables


@pytest.fixture(scope="module", params=["built", "odd"])
def tables(request, data_root, tmp_path_factory):
    if request.param == "built":
        return build_tables(tmp_path_factory.mktemp("built"))
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("times", [1, 10, 100, 1000, 10 ** 6])
def test_singular_models_stay_unusable_as_clicks_grow(spark, times):
    """A model that starts as zeros never gets past rank 5: two of its features never change."""
    random = np.random.default_rng(7)
    x = np.column_stack((np.round(random.uniform(0, 1, (40, 4)), 3), np.full(40, 0.317), np.full(40, 0.781)))
    total = np.round(times * x.T @ x, 6)
    models = spark.createDataFrame(
        [("zero", 0.317, 0.781, total.tolist(), [1.0] * 6),
         ("cold", 0.317, 0.781, (total + np.eye(6)).tolist(), [1.0] * 6)],
        "productCode string, norm_global_popularity double, norm_co_occurrence double, "
        "A_I array<array<double>>, b_i array<double>")
    checked = {r.productCode: r for r in SC.model_checks(models, CFG).collect()}
    assert not checked["zero"].model_ok and checked["zero"].theta == [0.0] * 6
    assert checked["cold"].model_ok
    assert np.allclose(checked["cold"].theta, np.linalg.solve(total + np.eye(6), np.ones(6)), rtol=1e-4)


def test_jobs_commit_their_tables(spark, tables, tmp_path):
    for job, name in [(Q.rerank_active_users, "user_product_rankings"), (Q.rerank_all_users, "user_product_rankings"),
                      (Q.learn_from_clicks, "product_matrices"), (Q.learn_from_clicks_last, "product_matrices"),
                      (Q.init_models, "product_matrices")]:
        folder = str(tmp_path / job.__name__)
        returned, _ = spark_rows(job(spark, tables, folder))
        assert state.is_committed(spark, folder)
        written, _ = spark_rows(state.read_table(spark, f"{folder}/{name}"))
        assert_same_rows(written, returned, tol=0.0)


def test_reranking_changed_slates_equals_reranking_all(spark, tables, tmp_path):
    t = Tables.load(spark, tables)
    stored = {r.productCode for r in t.models.collect()}
    for n, changed in enumerate([set(), {min(stored)}, stored]):
        after = t.models.withColumn("b_i", F.when(F.col("productCode").isin(list(changed)), F.expr(
            "transform(b_i, (v, i) -> v + 3 * (i + 1))")).otherwise(F.col("b_i")))
        before = state.publish(spark, str(tmp_path / str(n)),
                               rankings=jobs.rerank(t.rankings, t.users, t.models, CFG).rankings)["rankings"]
        found = jobs.rerank_changed(before, t.users, t.models, after, CFG)
        expected, _ = spark_rows(jobs.rerank(before, t.users, after, CFG).rankings)
        assert_same_rows(spark_rows(found.rankings)[0], expected, tol=0.0)
        holding = {r.customerId for r in before.collect() if changed & set((r.product_rankings or {}).values())}
        rescored = {r.customerId for r in found.updates.collect()}
        assert rescored <= holding and (rescored or n != 2)


def test_changed_slates_are_committed(spark, tables, tmp_path):
    returned = Q.rerank_changed_slates(spark, tables, str(tmp_path))
    t = Tables.load(spark, tables)
    models = state.read_table(spark, f"{tmp_path}/product_matrices")
    ranked = state.read_table(spark, f"{tmp_path}/before/user_product_rankings")
    expected, _ = spark_rows(jobs.rerank(ranked, t.users, models, CFG).rankings)
    assert_same_rows(spark_rows(returned.drop("rescored"))[0], expected, tol=0.0)
    assert_same_rows(spark_rows(state.read_table(spark, f"{tmp_path}/user_product_rankings"))[0], expected, tol=0.0)


def test_run_round_served(spark, tables):
    """Clicks are credited to the stored slates; the new models then order the slates."""
    w = B.World(tables)
    obs = B.observations(w, w.events, w.slates, w.models)
    entries = B.ranked_entries(w, B.apply_observations(w.models, obs), B.active(w))
    moves = B.click_moves(w, entries)
    rewards = sum(r for _, _, _, r in obs)
    want = (100 * rewards / len(obs), B._mean([o for _, o, _ in moves]), B._mean([o - n for _, o, n in moves]),
            len({i for i, o, n in moves if n < o}), B._mean([abs(o - n) for _, o, n, _, _ in entries]),
            len({p for _, p, _, _ in obs}), len(obs), int(rewards), len(w.users), len(w.models),
            len({c for c, *_ in entries}))
    assert_same_rows(spark_rows(Q.run_round_served(spark, tables))[0], [want])


def test_stage_counts(spark, tables):
    w = B.World(tables)
    active = B.active(w)
    entries = B.ranked_entries(w, w.models, active)
    slates = defaultdict(dict)
    for c, _, new, p, _ in entries:
        slates[c][new] = p
    clicks = [e for e in w.events if e["user_id"] is not None and e["item_id"] is not None]
    at = [(slates[e["user_id"]], min(k for k, p in slates[e["user_id"]].items() if p == e["item_id"]))
          for e in clicks if e["item_id"] in slates.get(e["user_id"], {}).values()]
    obs = B.observations(w, w.events, slates, w.models)
    learned = B.apply_observations(w.models, obs)
    want = {"active_candidates": len(entries), "joined": len(entries), "ranked_pairs": len(entries),
            "active_user_features": len(set(active) & set(w.users)), "models": len(w.models),
            "ranked_users": len(slates), "clicks": len(clicks), "matched_clicks": len(at),
            "cascade": sum(p is not None for slate, k in at for q, p in slate.items() if q <= k),
            "cascade_with_features": len(obs),
            "updated_products": sum(learned[p] is not m and (learned[p]["A"] != m["A"] or learned[p]["b"] != m["b"])
                                    for p, m in w.models.items())}
    assert dict(spark_rows(Q.stage_counts(spark, tables))[0]) == want


def seeded(w: B.World, catalog: dict) -> dict:
    cold = {"A": np.eye(6).tolist(), "b": [0.0] * 6}
    return {p: cold | {"feats": f} for p, f in catalog.items()} | w.models


def read_catalog(spark, tables):
    return {r.productCode: [r.norm_global_popularity, r.norm_co_occurrence]
            for r in Tables.load(spark, tables).catalog.collect()}


def test_rerank_with_seeded_models(spark, tables, tmp_path):
    w, stored = B.World(tables), set(B.World(tables).models)
    w.models = seeded(w, read_catalog(spark, tables))
    want = [(c, old, p, new, ucb, p in w.models and p not in stored)
            for c, old, new, p, ucb in B.ranked_entries(w, w.models, list(w.slates))]
    got, _ = spark_rows(Q.rerank_with_seeded_models(spark, tables, str(tmp_path)))
    assert_same_rows(got, want)
    assert state.read_table(spark, f"{tmp_path}/product_matrices").count() == len(w.models)
    new = {r.customerId: r.product_rankings
           for r in state.read_table(spark, f"{tmp_path}/user_product_rankings").collect()}
    assert all(new[c][position] == p for c, _, p, position, _, _ in want)


@pytest.mark.parametrize("block", [7, 8192])
def test_first_slates(spark, tables, tmp_path, monkeypatch, block):
    from slateflow.operators import catalog
    monkeypatch.setattr(catalog.best_products, "__defaults__", (block,))
    w = B.World(tables)
    w.models = seeded(w, read_catalog(spark, tables))
    products = sorted(p for p, m in w.models.items() if None not in m["feats"])
    new = [c for c, x in w.users.items() if None not in x and not w.slates.get(c)]
    want = []
    for c in new[:15]:
        scored = sorted((-round(B.score(w, w.models, c, p)[2], 9), p) for p in products)
        want += [(c, i, p, -s) for i, (s, p) in enumerate(scored[:Q.FIRST_SLATE], start=1)]
    got, _ = spark_rows(Q.first_slates(spark, tables, str(tmp_path)))
    assert {r[0] for r in got} == set(new)
    assert_same_rows([r for r in got if r[0] in new[:15]], want)
    rankings = dict(spark_rows(state.read_table(spark, f"{tmp_path}/user_product_rankings"))[0])
    assert set(rankings) == set(w.slates) | set(new)


def test_product_ucb_percentiles(spark, tables):
    w, scores, entries = B.World(tables), defaultdict(list), defaultdict(int)
    for _, _, _, p, ucb in B.ranked_entries(w, w.models, list(w.slates)):
        if p is not None:
            entries[p] += 1
            if ucb is not None:
                scores[p].append(ucb)
    for r in Q.product_ucb_percentiles(spark, tables).collect():
        values = np.array(sorted(scores[r.productCode]))
        assert (r.entries, r.scored) == (entries.pop(r.productCode), len(values))
        for q, found in zip(Q.SCORE_PERCENTILES, r[3:], strict=True):
            if not len(values):
                assert found is None
                continue
            wanted = int(np.ceil(round(q * len(values), 9)))
            first, last = np.searchsorted(values, found - 1e-9) + 1, np.searchsorted(values, found + 1e-9)
            assert first <= last and first - 0.01 * len(values) <= wanted <= last + 0.01 * len(values)
    assert not entries


def test_refreshed_features_reach_catalog_and_models(spark, tables, tmp_path):
    new = {r.productCode: r for r in Q.refresh_product_features(spark, tables, str(tmp_path)).collect()}
    w = B.World(tables)
    for r in state.read_table(spark, f"{tmp_path}/product_matrices").collect():
        feats = w.models[r.productCode]["feats"] if r.productCode not in new else new[r.productCode][3:]
        assert [r.norm_global_popularity, r.norm_co_occurrence] == list(feats)
    assert state.read_table(spark, f"{tmp_path}/product_features").count() == len(new)


@pytest.fixture
def no_broadcasts(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)

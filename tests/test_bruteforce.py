"""Model queries without reference SQL, checked against plain-Python versions.

Each runs on a tiny table set built here, full of awkward rows, and on the
small and odd fixture folders.
"""

from __future__ import annotations

import datetime as dt
import random
import time
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from slateflow.plans import queries as Q
from tests import bruteforce as B
from tests.compare import assert_same_rows, spark_rows

UTC = dt.timezone.utc
CELL = pa.decimal128(10, 6)


def _pd_matrix(seed: int) -> list[list[Decimal]]:
    rng = np.random.default_rng(seed)
    m = rng.uniform(0, 1, (6, 6))
    a = np.eye(6) + m @ m.T
    return [[Decimal(f"{v:.6f}") for v in row] for row in a]


def _vec(seed: int) -> list[Decimal]:
    rng = np.random.default_rng(seed)
    return [Decimal(f"{v:.6f}") for v in rng.uniform(0, 1, 6)]


def build_tables(folder) -> str:
    """Small tables with every awkward case the jobs must survive."""
    zero = [[Decimal("0")] * 6 for _ in range(6)]
    models = [
        ("P1", 0.5, 0.25, _pd_matrix(1), _vec(1)),
        ("P2", 0.125, 0.75, _pd_matrix(2), _vec(2)),
        ("P3", 0.375, 0.5, zero, [Decimal("0")] * 6),          # singular: scores 0
        ("P4", 0.25, 0.125, _pd_matrix(4)[:5], _vec(4)),        # 5 x 6: never updated
        ("P5", 0.625, 0.375, _pd_matrix(5), _vec(5)[:5] + [None]),  # null b cell
        ("P7", 0.875, 0.625, _pd_matrix(7), _vec(7)),           # in no slate
        ("P8", None, 0.5, _pd_matrix(8), _vec(8)),              # null product feature
    ]
    pq.write_table(pa.table({
        "productCode": [m[0] for m in models],
        "norm_global_popularity": [m[1] for m in models],
        "norm_co_occurrence": [m[2] for m in models],
        "A_I": pa.array([m[3] for m in models], pa.list_(pa.list_(CELL))),
        "b_i": pa.array([m[4] for m in models], pa.list_(CELL)),
    }), folder / "product_matrices.parquet")
    pq.write_table(pa.table({
        "productCode": [m[0] for m in models] + ["P6"],
        "norm_global_popularity": [m[1] for m in models] + [0.1],
        "norm_co_occurrence": [m[2] for m in models] + [0.2],
    }), folder / "product_features.parquet")
    slates = [
        ("C1", [(1, "P1"), (2, "P2"), (3, "P3"), (4, "P2"), (5, None)]),  # P2 twice, a null
        ("C2", [(1, "P3"), (2, "P4"), (3, "P5"), (4, "P1")]),
        ("C3", []),                                   # empty slate
        ("C4", None),                                 # null slate
        ("C5", [(2, "P1"), (7, "P6"), (9, "P8")]),    # gaps; P6 has no model row
        ("C6", [(1, "P2"), (2, "P1")]),               # no feature row
        ("C7", [(1, "P2"), (2, "P1"), (3, "P3")]),
    ]
    pq.write_table(pa.table({
        "customerId": [s[0] for s in slates],
        "product_rankings": pa.array([s[1] for s in slates], pa.map_(pa.int32(), pa.string())),
    }), folder / "user_product_rankings.parquet")
    users = [("C1", 0.1, 0.2, 0.3, 0.4), ("C2", 0.5, 0.6, 0.7, 0.8),
             ("C3", 0.2, 0.2, 0.2, 0.2), ("C4", 0.3, 0.3, 0.3, 0.3),
             ("C5", 0.9, 0.1, 0.5, 0.5), ("C7", 0.4, None, 0.1, 0.2)]
    pq.write_table(pa.table({
        "customerId": [u[0] for u in users],
        **{c: [u[i + 1] for u in users] for i, c in enumerate(B.USER_COLS)},
    }), folder / "user_features.parquet")

    def t(day: int, hour: int = 12):
        return dt.datetime(2026, 3, day, hour, tzinfo=UTC)

    events = [
        (1, "C1", "P3", t(10), t(10)),
        (1, "C1", "P3", t(10), t(10)),      # re-delivery: an exact copy
        (2, "C1", "P2", t(12), t(12)),      # P2 listed twice: first position 2
        (3, "C1", "P9", t(12), t(12)),      # not in the slate
        (4, "C1", None, t(13), t(13)),      # no product
        (5, None, "P1", t(13), t(13)),      # no customer
        (6, "C2", "P1", t(14), t(14)),      # cascade over unusable models
        (7, "C5", "P8", t(15), t(15)),      # cascade with a missing model row
        (8, "C6", "P1", t(16), t(16)),      # customer without features
        (9, "C7", "P3", t(20), t(20)),      # null user feature
        (10, "C1", "P1", t(24), t(24)),     # test week
        (11, "C1", "P2", t(25), t(25)),
        (12, "C2", "P5", t(26), t(26)),
        (13, "C5", "P1", None, t(27)),      # no event time
        (14, "C1", "P3", t(23, 0), t(23, 0)),  # exactly at the test-week start
        (15, "C2", "P1", t(27), t(27)),
    ]
    pq.write_table(pa.table({
        "event_id": pa.array([e[0] for e in events], pa.int64()),
        "user_id": [e[1] for e in events],
        "item_id": [e[2] for e in events],
        "event_time": pa.array([e[3] for e in events], pa.timestamp("us", tz="UTC")),
        "received_time": pa.array([e[4] for e in events], pa.timestamp("us", tz="UTC")),
    }), folder / "add_to_cart_data.parquet")
    return str(folder)


@pytest.fixture(scope="module", params=["built", "sf0.001", "odd"])
def tables(request, data_root, tmp_path_factory):
    if request.param == "built":
        return build_tables(tmp_path_factory.mktemp("built"))
    return f"{data_root}/{request.param}"


def _model_rows(models: dict) -> list[tuple]:
    return [(p, m["feats"][0], m["feats"][1],
             None if m["A"] is None else tuple(
                 None if r is None else tuple(r) for r in m["A"]),
             None if m["b"] is None else tuple(m["b"])) for p, m in models.items()]


def test_learn_from_clicks(spark, tables):
    got, _ = spark_rows(Q.learn_from_clicks(spark, tables))
    assert_same_rows(got, _model_rows(B.learn(B.World(tables))), tol=1e-6)


def test_learn_from_clicks_last(spark, tables):
    got, _ = spark_rows(Q.learn_from_clicks_last(spark, tables))
    assert_same_rows(got, _model_rows(B.learn(B.World(tables), last=True)), tol=1e-6)


def test_learn_then_rerank(spark, tables):
    w = B.World(tables)
    want = B.rerank(w, B.learn(w), B.active(w))
    got, cols = spark_rows(Q.learn_then_rerank(spark, tables))
    assert cols == ["customerId", "position", "productCode", "raw_score", "uncertainty",
                    "ucb_score"]
    assert_same_rows(got, want, tol=1e-6)


def test_theta_drift(spark, tables):
    w = B.World(tables)
    learned = B.learn(w)
    want = []
    for p in B.updated_products(w):
        before, after = B.theta(w.models[p]), B.theta(learned[p])
        want.append((p, tuple(before), tuple(after),
                     float(np.linalg.norm(np.array(before) - np.array(after)))))
    got, _ = spark_rows(Q.theta_drift(spark, tables))
    assert_same_rows(got, want, tol=1e-6)


def test_holdout_click_auc(spark, tables):
    w = B.World(tables)
    got, _ = spark_rows(Q.holdout_click_auc(spark, tables))
    want = B.holdout_auc(w, Q.HOLDOUT_START)
    assert_same_rows(got, [want], tol=1e-9)


def test_catalog_coverage(spark, tables):
    catalog = pq.read_metadata(f"{tables}/product_features.parquet").num_rows
    got, _ = spark_rows(Q.catalog_coverage(spark, tables))
    assert_same_rows(got, [B.catalog_coverage(B.World(tables), catalog)], tol=1e-9)


def test_alpha_sweep(spark, tables):
    got, _ = spark_rows(Q.alpha_sweep(spark, tables))
    assert_same_rows(got, B.alpha_sweep(B.World(tables), Q.ALPHAS), tol=1e-9)


def test_run_round(spark, tables):
    got, _ = spark_rows(Q.run_round(spark, tables))
    assert_same_rows(got, [B.run_round(B.World(tables))], tol=1e-9)

"""Queries on shown products and on the age of feedback, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slateflow.operators import impressions as IM
from slateflow.plans import queries as Q
from slateflow.sources import state
from slateflow.sources.tables import Tables, scan_impressions
from tests import bruteforce as B
from tests.compare import assert_same_rows, spark_rows
from tests.test_bruteforce import build_tables
from tests.test_jobs import read_catalog, seeded

UTC = dt.timezone.utc
DAY = dt.timedelta(days=1)


def add_displays(folder: str) -> str:
    """Displays and categories beside the built tables, made up with awkward rows."""
    at = lambda day, hour=9: dt.datetime(2026, 3, day, hour, tzinfo=UTC)
    shown = [(c, p, n, t) for c, products, t in [
        ("C1", ["P3", "P2", "P1"], at(10)), ("C1", ["P2", "P3", "P2"], at(12, 12)),  # shown as the click comes
        ("C1", ["P1", None, "P2"], at(20)), ("C2", ["P4", "P1"], at(1)),           # clicked on much later days
        ("C5", ["P8", "P1", "P6"], at(15, 13)), ("C6", ["P1"], at(16)), (None, ["P1"], at(16)),
        ("C7", ["P3"], None), ("C7", ["P3", "P2"], at(19)),
    ] + [("C2", ["P3", "P5"], at(d)) for d in range(20, 26)] + [("C1", ["P7", "P1"], at(d, 1)) for d in range(2, 8)]
        for n, p in enumerate(products, start=1)]
    shown.append(("C1", "P2", 1, at(12, 12)))  # one place, logged under two ids
    rows = [(i, *s) for i, s in enumerate(shown)]
    rows += rows[:4]  # re-deliveries
    ids, customers, products, positions, times = zip(*rows, strict=True)
    pq.write_table(pa.table({
        "impression_id": pa.array(ids, pa.int64()), "customerId": customers, "productCode": products,
        "position": pa.array(positions, pa.int32()), "shown_time": pa.array(times, pa.timestamp("us", tz="UTC")),
    }), f"{folder}/impressions.parquet")
    kinds = {"P1": ["a", "b", "c"], "P2": ["a", "b"], "P3": ["a", "x", "c"], "P4": [], "P5": None, "P6": ["z", None]}
    pq.write_table(pa.table({"productCode": list(kinds), "category_path": pa.array(
        kinds.values(), pa.list_(pa.string()))}), f"{folder}/product_categories.parquet")
    return folder


@pytest.fixture(scope="module", params=["built", "sf0.001", "odd"])
def tables(request, data_root, tmp_path_factory):
    if request.param == "built":
        return add_displays(build_tables(tmp_path_factory.mktemp("shown")))
    return f"{data_root}/{request.param}"


def impressions(folder: str) -> list[dict]:
    rows = {r["impression_id"]: r for r in pq.read_table(f"{folder}/impressions.parquet").to_pylist()}
    return [r for r in rows.values() if None not in (r["customerId"], r["productCode"], r["shown_time"])]


def credited(w: B.World, shown: list[dict]) -> list[dict]:
    """The impression that gets each click."""
    by_pair = defaultdict(list)
    for r in shown:
        by_pair[r["customerId"], r["productCode"]].append(r)
    found = []
    for e in w.events:
        if None in (e["user_id"], e["item_id"], e["event_time"]):
            continue
        before = [r for r in by_pair[e["user_id"], e["item_id"]] if r["shown_time"] <= e["event_time"]]
        if before:
            last = max(r["shown_time"] for r in before)
            found.append(min((r for r in before if r["shown_time"] == last),
                             key=lambda r: (r["position"], r["impression_id"])))
    return found


def test_impression_ctr(spark, tables):
    shown = impressions(tables)
    items = lambda r: [("all", "all"), ("day", str(r["shown_time"].date())), ("position", str(r["position"])),
                       ("product", r["productCode"])]
    n = Counter(i for r in shown for i in items(r))
    clicks = Counter(i for r in credited(B.World(tables), shown) for i in items(r))
    assert clicks["all", "all"] > 0
    got, _ = spark_rows(Q.impression_ctr(spark, tables))
    assert_same_rows(got, [(*i, n[i], clicks[i], 100 * clicks[i] / n[i]) for i in n])


def test_learn_from_impressions(spark, tables):
    w, shown = B.World(tables), impressions(tables)
    displays = defaultdict(list)
    for r in shown:
        displays[r["customerId"], r["shown_time"]].append(r)
    for click in credited(w, shown):
        for r in displays[click["customerId"], click["shown_time"]]:
            x, m = B.context(w, r["customerId"], r["productCode"]), w.models.get(r["productCode"])
            if r["position"] <= click["position"] and x is not None and B.matrix_ok(m["A"]) and B.vector_ok(m["b"]):
                m["A"] = np.array(m["A"]) + np.outer(x, x)
                m["b"] = np.array(m["b"]) + (r["productCode"] == click["productCode"]) * x
    plain = lambda v: None if v is None else tuple(plain(x) for x in v) if np.ndim(v) or isinstance(v, list) else float(v)
    want = [(p, *m["feats"], plain(m["A"]), plain(m["b"])) for p, m in w.models.items()]
    got, _ = spark_rows(Q.learn_from_impressions(spark, tables))
    assert_same_rows(got, want, tol=1e-6)


def test_fit_click_model(spark, tables, tmp_path):
    shown = impressions(tables)
    clicked = {r["impression_id"] for r in credited(B.World(tables), shown)}
    k, positions = np.unique([r["position"] for r in shown], return_inverse=True)
    p, products = np.unique([r["productCode"] for r in shown], return_inverse=True)
    hit = np.array([r["impression_id"] in clicked for r in shown])
    look, appeal = np.full(len(k), 0.5), np.full(len(p), 0.5)
    mean = lambda of, values, n: np.bincount(of, values, n) / np.bincount(of, minlength=n)
    for _ in range(50):
        e, a = look[positions], appeal[products]
        rest = np.where(hit, 1, 1 - e * a)
        look = mean(positions, np.where(hit, 1, e * (1 - a) / rest), len(k))
        appeal = mean(products, np.where(hit, 1, a * (1 - e) / rest), len(p))
    want = [(kind, str(item), int((of == i).sum()), int(hit[of == i].sum()), float(values[i]))
            for kind, items, of, values in [("position", k, positions, look), ("product", p, products, appeal)]
            for i, item in enumerate(items)]
    got, _ = spark_rows(Q.fit_click_model(spark, tables, str(tmp_path)))
    assert_same_rows(got, want, tol=1e-8)


def observations(w: B.World):
    """(product, x, reward, time) of every examined entry with a complete context."""
    for e in w.events:
        slate = w.slates.get(e["user_id"]) or {}
        places = [k for k, p in slate.items() if p == e["item_id"] and p is not None]
        for k, p in slate.items():
            if places and k <= min(places) and (x := B.context(w, e["user_id"], p)) is not None:
                yield p, x, p == e["item_id"], e["received_time"]


def test_rebuild_models(spark, tables):
    w = B.World(tables)
    now = max(e["received_time"] for e in w.events)
    a, b = defaultdict(lambda: np.eye(6)), defaultdict(lambda: np.zeros(6))
    for p, x, reward, time in observations(w):
        weight = 0.5 ** ((now - time) / DAY / 14)
        a[p], b[p] = a[p] + weight * np.outer(x, x), b[p] + weight * reward * x
    want = [(p, *m["feats"], tuple(map(tuple, a[p].tolist())), tuple(b[p].tolist())) for p, m in w.models.items()]
    got, _ = spark_rows(Q.rebuild_models(spark, tables))
    assert_same_rows(got, want)


def test_retire_cold_models(spark, tables, tmp_path):
    w, times = B.World(tables), defaultdict(list)
    for p, _, _, time in observations(w):
        if B.matrix_ok(w.models[p]["A"]) and B.vector_ok(w.models[p]["b"]):
            times[p].append(time)
    now = max(e["received_time"] for e in w.events)
    cold = lambda m: m["A"] == np.eye(6).tolist() and m["b"] == [0.0] * 6
    want = [(p, max(times[p]).replace(tzinfo=None) if times[p] else None, len(times[p]), cold(m))
            for p, m in w.models.items() if not times[p] or now - max(times[p]) > 7 * DAY]
    found = Q.retire_cold_models(spark, tables, str(tmp_path))
    got, _ = spark_rows(found.withColumn("last_observed", found.last_observed.cast("timestamp_ntz")))
    assert_same_rows(got, want)
    retired = {r[0] for r in got}
    for r in state.read_table(spark, f"{tmp_path}/product_matrices").collect():
        m = w.models.pop(r.productCode)
        assert [r.norm_global_popularity, r.norm_co_occurrence] == m["feats"]
        assert (r.A_I, r.b_i) == ((np.eye(6).tolist(), [0.0] * 6) if r.productCode in retired else (m["A"], m["b"]))
    assert not w.models


def test_replace_ignored_products(spark, tables, tmp_path):
    w, times = B.World(tables), defaultdict(set)
    for r in impressions(tables):
        times[r["customerId"], r["productCode"]].add(r["shown_time"])
    added = {(e["user_id"], e["item_id"]) for e in w.events}
    ignored = {pair for pair, seen in times.items() if len(seen) >= 5 and pair not in added}
    w.models = seeded(w, read_catalog(spark, tables))
    products = sorted(p for p, m in w.models.items() if None not in m["feats"])
    want = {}
    for c, slate in w.slates.items():
        places = sorted(k for k, p in (slate or {}).items() if (c, p) in ignored)
        if not places or None in w.users.get(c, [None]):
            continue
        if len({c for c, _ in want}) == 40:  # the slow version scores some customers only
            break
        free = [p for p in products if p not in slate.values() and (c, p) not in ignored]
        best = sorted((-round(B.score(w, w.models, c, p)[2], 9), p) for p in free)
        want |= {(c, k): (c, k, slate[k], p, -s) for k, (s, p) in zip(places, best)}
    got, _ = spark_rows(Q.replace_ignored_products(spark, tables, str(tmp_path)))
    compared = {c for c, _ in want}
    assert want
    assert_same_rows([r for r in got if r[0] in compared], list(want.values()), tol=1e-8)
    for c, k, _, new, _ in got:
        w.slates[c][k] = new
    stored = {r.customerId: r.product_rankings
              for r in state.read_table(spark, f"{tmp_path}/user_product_rankings").collect()}
    assert stored == w.slates


def test_crediting_clicks_shuffles_both_logs_once(spark, tmp_path):
    folder = add_displays(build_tables(tmp_path))
    t = Tables.load(spark, folder)
    shown = IM.complete_impressions(scan_impressions(spark, f"{folder}/impressions.parquet"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        credited = IM.credited_clicks(t.clicks, shown)
        assert credited.count() == credited.select("event_id").distinct().count() > 0
        credited.collect()
        final = credited._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert final.count("FileScan parquet") == 2
    assert "ReusedExchange" in final

"""Plain-Python statements of the model queries, for comparison in tests.

Everything is computed row by row from the Parquet files with NumPy, the
slow and obvious way: per-click cascades, per-observation updates, and a
full sort of every slate.
"""

from __future__ import annotations

import bisect
import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

D = 6
USER_COLS = ["norm_offline_transactions", "norm_offline_atv", "norm_online_transactions",
             "norm_online_atv"]
PRODUCT_COLS = ["norm_global_popularity", "norm_co_occurrence"]
SINGULAR = 1e-12


def _rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


class World:
    """The five tables as Python structures."""

    def __init__(self, folder: str):
        self.slates = {r["customerId"]: (dict(r["product_rankings"])
                                         if r["product_rankings"] is not None else None)
                       for r in _rows(folder, "user_product_rankings")}
        self.users = {r["customerId"]: [r[c] for c in USER_COLS]
                      for r in _rows(folder, "user_features")}
        self.models = {}
        for r in _rows(folder, "product_matrices"):
            a = None if r["A_I"] is None else [
                None if row is None else [None if v is None else float(v) for v in row]
                for row in r["A_I"]]
            b = None if r["b_i"] is None else [None if v is None else float(v) for v in r["b_i"]]
            self.models[r["productCode"]] = {
                "feats": [r[c] for c in PRODUCT_COLS], "A": a, "b": b}
        seen = {}
        for r in _rows(folder, "add_to_cart_data"):
            seen.setdefault(r["event_id"], r)
        self.events = list(seen.values())


def matrix_ok(a) -> bool:
    return (a is not None and len(a) == D and
            all(row is not None and len(row) == D and all(v is not None for v in row)
                for row in a))


def vector_ok(b) -> bool:
    return b is not None and len(b) == D and all(v is not None for v in b)


def usable(model) -> bool:
    if not (matrix_ok(model["A"]) and vector_ok(model["b"])):
        return False
    return abs(np.linalg.det(np.array(model["A"]))) > SINGULAR


def theta(model) -> list[float]:
    if not usable(model):
        return [0.0] * D
    return list(np.linalg.solve(np.array(model["A"]), np.array(model["b"])))


def context(w: World, customer, product):
    """x, or None when a row or a value is missing."""
    u = w.users.get(customer)
    m = w.models.get(product) if product is not None else None
    if u is None or m is None:
        return None
    x = u + m["feats"]
    return None if any(v is None for v in x) else np.array(x, dtype=float)


def score(w: World, models: dict, customer, product, alpha: float = 1.0):
    """(raw, uncertainty, ucb) or three Nones."""
    x = context(w, customer, product)
    if x is None or product not in models:
        return None, None, None
    m = models[product]
    if not usable(m):
        return 0.0, 0.0, 0.0
    a_inv = np.linalg.inv(np.array(m["A"]))
    raw = float(a_inv @ np.array(m["b"]) @ x)
    unc = alpha * math.sqrt(float(x @ a_inv @ x))
    return raw, unc, raw + unc


def rerank(w: World, models: dict, customers) -> list[tuple]:
    """(customer, new_position, product, raw, unc, ucb) for each slate entry."""
    out = []
    for c in customers:
        slate = w.slates.get(c)
        if not slate:
            continue
        scored = []
        for pos, p in slate.items():
            s = score(w, models, c, p)
            scored.append((pos, p, s))
        scored.sort(key=lambda t: (t[2][2] is None,
                                   0 if t[2][2] is None else -round(t[2][2], 9), t[0]))
        for i, (_, p, s) in enumerate(scored, start=1):
            out.append((c, i, p) + s)
    return out


def active(w: World) -> list:
    return sorted({e["user_id"] for e in w.events if e["user_id"] is not None})


def observations(w: World, events, slates, models):
    """(event_id, product, x, reward) for every usable cascade entry."""
    out = []
    for e in events:
        u, item = e["user_id"], e["item_id"]
        if u is None or item is None:
            continue
        slate = slates.get(u) or {}
        hits = [pos for pos, p in slate.items() if p == item]
        if not hits:
            continue
        k = min(hits)
        for pos, p in slate.items():
            if p is None or pos > k:
                continue
            x = context(w, u, p)
            m = models.get(p)
            if x is None or m is None or not (matrix_ok(m["A"]) and vector_ok(m["b"])):
                continue
            out.append((e["event_id"], p, x, 1.0 if p == item else 0.0))
    return out


def apply_observations(models: dict, obs, last: bool = False) -> dict:
    """Models after adding the observations (or each product's latest one)."""
    chosen = defaultdict(list)
    for eid, p, x, r in obs:
        chosen[p].append((eid, x, r))
    new = {}
    for p, m in models.items():
        if p not in chosen:
            new[p] = m
            continue
        picks = chosen[p]
        if last:
            top = max(eid for eid, _, _ in picks)
            picks = [next(t for t in picks if t[0] == top)]
        a = np.array(m["A"]) + sum(np.outer(x, x) for _, x, _ in picks)
        b = np.array(m["b"]) + sum(r * x for _, x, r in picks)
        new[p] = {"feats": m["feats"], "A": np.round(a, 6).tolist(),
                  "b": np.round(b, 6).tolist()}
    return new


def learn(w: World, events=None, last: bool = False) -> dict:
    """The model table after the summed (or last-observation) update."""
    events = w.events if events is None else events
    return apply_observations(w.models, observations(w, events, w.slates, w.models), last)


def updated_products(w: World) -> set:
    return {p for _, p, _, _ in observations(w, w.events, w.slates, w.models)}


def replay_mrr(w: World, learned: dict) -> tuple:
    ranked = rerank(w, learned, active(w))
    new_pos = {}
    for c, pos, p, *_ in ranked:
        new_pos.setdefault((c, p), pos)
    old, new = [], []
    for e in w.events:
        u, item = e["user_id"], e["item_id"]
        slate = w.slates.get(u) or {}
        if item is None or item not in slate.values():
            continue
        keys = sorted(slate)
        first = min(k for k, p in slate.items() if p == item)
        old.append(1.0 / (keys.index(first) + 1))
        new.append(1.0 / new_pos[(u, item)])
    if not old:
        return 0, None, None
    return len(old), sum(old) / len(old), sum(new) / len(new)


def holdout_auc(w: World, start: dt.datetime) -> tuple:
    def when(e):
        t = e["event_time"]
        return None if t is None else t.astimezone(dt.timezone.utc)

    train = [e for e in w.events if when(e) is not None and when(e) < start]
    test = [e for e in w.events if when(e) is not None and when(e) >= start]
    trained = learn(w, train)
    scored = []
    for _, p, x, r in observations(w, test, w.slates, w.models):
        m = trained[p]
        s = float(np.array(theta(m)) @ x) if usable(m) else 0.0
        scored.append((round(s, 9), r))
    pos = [s for s, r in scored if r == 1.0]
    neg = [s for s, r in scored if r == 0.0]
    if not pos or not neg:
        return len(scored), len(pos), None
    neg_sorted = sorted(neg)
    wins = 0.0
    for s in pos:
        lo = bisect.bisect_left(neg_sorted, s)
        hi = bisect.bisect_right(neg_sorted, s)
        wins += lo + 0.5 * (hi - lo)
    return len(scored), len(pos), wins / (len(pos) * len(neg))


def ranked_entries(w: World, models: dict, customers, alpha: float = 1.0,
                   slates: dict | None = None) -> list[tuple]:
    """(customer, old_position, new_position, product, ucb) for each entry of the slates."""
    slates = w.slates if slates is None else slates
    out = []
    for c in customers:
        slate = slates.get(c)
        if not slate:
            continue
        scored = [(pos, p, score(w, models, c, p, alpha)[2]) for pos, p in slate.items()]
        scored.sort(key=lambda t: (t[2] is None, 0 if t[2] is None else -round(t[2], 9), t[0]))
        out.extend((c, pos, i, p, u) for i, (pos, p, u) in enumerate(scored, start=1))
    return out


def _mean(values):
    return sum(values) / len(values) if values else None


def click_moves(w: World, entries, events=None, slates=None) -> list[tuple]:
    """(item, old_position, new_position) per distinct click matched in both slates."""
    events = w.events if events is None else events
    slates = w.slates if slates is None else slates
    new_first = {}
    for c, _, new, p, _ in entries:
        if p is not None:
            new_first[(c, p)] = min(new, new_first.get((c, p), new))
    out = []
    for e in events:
        u, item = e["user_id"], e["item_id"]
        slate = slates.get(u) or {}
        if u is None or item is None or (u, item) not in new_first:
            continue
        old = [k for k, p in slate.items() if p == item]
        if old:
            out.append((item, min(old), new_first[(u, item)]))
    return out


def slate_changes(w: World) -> list[tuple]:
    by_customer = defaultdict(list)
    for c, old, new, _, _ in ranked_entries(w, w.models, active(w)):
        by_customer[c].append((old, new))
    out = []
    for c, pairs in by_customer.items():
        pairs.sort()
        n = len(pairs)
        news = [new for _, new in pairs]
        moved = sum(1 for rank, new in enumerate(news, start=1) if rank != new)
        conc = disc = 0
        for i in range(n):
            for j in range(i + 1, n):
                if news[i] < news[j]:
                    conc += 1
                else:
                    disc += 1
        tau = (conc - disc) / (n * (n - 1) / 2) if n >= 2 else None
        out.append((c, n, moved, news[0] != 1, tau))
    return out


def catalog_coverage(w: World, catalog_rows: int, k: int = 5) -> tuple:
    top = [p for _, _, new, p, _ in ranked_entries(w, w.models, list(w.slates)) if new <= k]
    counts = defaultdict(int)
    for p in top:
        if p is not None:
            counts[p] += 1
    shown = len(counts)
    return (catalog_rows, shown, shown / catalog_rows if catalog_rows else None,
            max(counts.values()) / len(top) if counts else None)


def alpha_sweep(w: World, alphas) -> list[tuple]:
    def orders(alpha):
        res = defaultdict(list)
        for c, old, new, p, u in ranked_entries(w, w.models, list(w.slates), alpha):
            res[c].append((new, old, u))
        return {c: sorted(v) for c, v in res.items()}

    base = orders(1.0)
    out = []
    for a in alphas:
        o = orders(a)
        changed = sum(1 for c in o if [x[1] for x in o[c]] != [x[1] for x in base[c]])
        diffs = [abs(old - new) for v in o.values() for new, old, _ in v]
        top_unscored = sum(1 for v in o.values() if v[0][2] is None)
        out.append((float(a), changed, _mean(diffs), top_unscored))
    return out


def round_step(w: World, slates: dict, models: dict, events) -> tuple:
    """One re-rank-then-learn round: (eleven metrics, new slates, new models)."""
    customers = sorted({e["user_id"] for e in events if e["user_id"] is not None})
    entries = ranked_entries(w, models, customers, slates=slates)
    reranked = defaultdict(dict)
    for c, _, new, p, _ in entries:
        reranked[c][new] = p
    obs = observations(w, events, reranked, models)
    positions = []
    for e in events:
        u, item = e["user_id"], e["item_id"]
        hits = [k for k, p in reranked.get(u, {}).items() if item is not None and p == item]
        if u is not None and hits:
            positions.append(min(hits))
    moves = click_moves(w, entries, events, slates)
    rewards = sum(r for _, _, _, r in obs)
    metrics = (100.0 * rewards / len(obs) if obs else None, _mean(positions),
               _mean([o - n for _, o, n in moves]), len({i for i, o, n in moves if n < o}),
               _mean([abs(o - n) for _, o, n, _, _ in entries]),
               len({p for _, p, _, _ in obs}), len(obs), int(rewards),
               len(w.users), len(models), len(reranked))
    return metrics, {**slates, **reranked}, apply_observations(models, obs)


def run_round(w: World) -> tuple:
    """The eleven metrics of one round over all clicks."""
    return round_step(w, w.slates, w.models, w.events)[0]


def rounds_daily(w: World) -> list[tuple]:
    """(round_date, eleven metrics) per UTC arrival day, state carried forward."""
    by_day = defaultdict(list)
    for e in w.events:
        by_day[e["received_time"].astimezone(dt.timezone.utc).date()].append(e)
    slates, models, out = w.slates, w.models, []
    for day in sorted(by_day):
        metrics, slates, models = round_step(w, slates, models, by_day[day])
        out.append((day,) + metrics)
    return out

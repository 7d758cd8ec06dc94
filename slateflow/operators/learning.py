"""Folding cascade observations into the per-product models.

``A = A + sum x x'`` and ``b = b + sum reward * x`` are plain sums, so a
learning pass is one grouped aggregation per product: 21 upper-triangle
cells of ``sum x x'`` and 6 cells of ``sum reward x`` (for d = 6), weighted by
how many clicks examined each entry. Partial aggregation makes a popular
product cost one row per task in the shuffle, and no matrix is ever attached
to an observation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateflow.config import BanditConfig
from slateflow.functions import linalg as L
from slateflow.operators import scoring


def learnable_models(models: DataFrame, cfg: BanditConfig) -> DataFrame:
    """The product side of learning: features and whether A and b can be updated."""
    return models.select(
        "productCode", *cfg.product_features,
        F.expr(f"{L.matrix_ok('A_I', cfg.d)} AND {L.vector_ok('b_i', cfg.d)}").alias("updatable"))


def usable_observations(entries: DataFrame, users: DataFrame, models: DataFrame,
                        cfg: BanditConfig) -> DataFrame:
    """Examined entries with a complete context and an updatable model row."""
    with_x = scoring.attach_context(entries, users, learnable_models(models, cfg), cfg)
    return with_x.where(F.col("complete") & F.coalesce(F.col("updatable"), F.lit(False)))


def sufficient_stats(observations: DataFrame, cfg: BanditConfig,
                     weight: str = "examined", reward: str = "clicked") -> DataFrame:
    """Per product: observation count, reward sum, ``sum w x x'`` and ``sum r x``.

    Statistics of disjoint batches add up to those of their union, so they
    can be stored and applied to models later.
    """
    d = cfg.d
    w = f"CAST({weight} AS DOUBLE)"
    r = f"CAST({reward} AS DOUBLE)"
    aggs: list[Column] = [F.sum(weight).cast("bigint").alias("observations"),
                          F.sum(reward).cast("bigint").alias("rewards")]
    for i, j in L.upper_pairs(d):
        aggs.append(F.expr(f"sum({w} * get(features, {i}) * get(features, {j}))")
                    .alias(f"xx_{i}_{j}"))
    for i in range(d):
        aggs.append(F.expr(f"sum({r} * get(features, {i}))").alias(f"rx_{i}"))
    g = observations.groupBy("productCode").agg(*aggs)
    xx = L.symmetric_from_upper({(i, j): f"xx_{i}_{j}" for i, j in L.upper_pairs(d)}, d)
    rx = "array(" + ", ".join(f"rx_{i}" for i in range(d)) + ")"
    return g.select("productCode", "observations", "rewards",
                    F.expr(xx).alias("xx"), F.expr(rx).alias("rx"))


def add_stats(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sum two sufficient-statistics tables product by product."""
    j = a.alias("a").join(b.alias("b"), "productCode", "full_outer")

    def plus(name: str, adder):
        ca, cb = f"a.{name}", f"b.{name}"
        return F.expr(f"CASE WHEN {ca} IS NULL THEN {cb} WHEN {cb} IS NULL THEN {ca} "
                      f"ELSE {adder(ca, cb)} END").alias(name)

    return j.select("productCode",
                    plus("observations", lambda x, y: f"{x} + {y}"),
                    plus("rewards", lambda x, y: f"{x} + {y}"),
                    plus("xx", L.add_matrices), plus("rx", L.add_vectors))


def apply_stats(models: DataFrame, stats: DataFrame, cfg: BanditConfig,
                only_updated: bool = False) -> DataFrame:
    """Merge statistics into the models: matched, updatable rows only.

    Other rows keep their values, or are left out with ``only_updated``, and
    no product is inserted. Cells are rounded to ``cfg.model_decimals``,
    which removes summation-order noise from inputs with at most three
    decimals per feature.
    """
    dec = cfg.model_decimals
    s = stats.select("productCode", "xx", "rx")
    j = models.join(s, "productCode", "inner" if only_updated else "left")
    upd = f"{L.matrix_ok('A_I', cfg.d)} AND {L.vector_ok('b_i', cfg.d)} AND xx IS NOT NULL"
    a_new = f"CASE WHEN {upd} THEN {L.add_matrices('A_I', 'xx')} ELSE A_I END"
    b_new = f"CASE WHEN {upd} THEN {L.add_vectors('b_i', 'rx')} ELSE b_i END"
    return j.select("productCode", *cfg.product_features,
                    F.expr(L.round_matrix(a_new, dec)).alias("A_I"),
                    F.expr(L.round_vector(b_new, dec)).alias("b_i"))


def changed_models(before: DataFrame, after: DataFrame) -> DataFrame:
    """``productCode`` of every model that differs, is new or is gone; nulls equal nulls."""
    def whole(models: DataFrame, name: str) -> DataFrame:
        return models.select("productCode", F.struct([c for c in before.columns if c != "productCode"]).alias(name))

    both = whole(before, "_before").join(whole(after, "_after"), "productCode", "full_outer")
    return both.where(~F.col("_before").eqNullSafe(F.col("_after"))).select("productCode")


def last_observation_models(models: DataFrame, observations: DataFrame,
                            cfg: BanditConfig) -> DataFrame:
    """Each product keeps only the update of its latest observation.

    ``observations`` carry ``last_event`` and ``last_reward`` per examined
    entry; the latest across customers is picked with ``max_by``, a plain
    aggregate, and applied once to the stored model.
    """
    dec = cfg.model_decimals
    latest = observations.groupBy("productCode").agg(
        F.max_by(F.struct("features", "last_reward"), "last_event").alias("_o"))
    j = models.join(latest, "productCode", "left")
    upd = f"{L.matrix_ok('A_I', cfg.d)} AND {L.vector_ok('b_i', cfg.d)} AND _o IS NOT NULL"
    x = "_o.features"
    r = "CAST(_o.last_reward AS DOUBLE)"
    a_new = f"CASE WHEN {upd} THEN {L.add_matrices('A_I', L.outer(x))} ELSE A_I END"
    b_new = f"CASE WHEN {upd} THEN {L.add_vectors('b_i', L.scale(x, r))} ELSE b_i END"
    return j.select("productCode", *cfg.product_features,
                    F.expr(L.round_matrix(a_new, dec)).alias("A_I"),
                    F.expr(L.round_vector(b_new, dec)).alias("b_i"))

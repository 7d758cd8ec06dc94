"""LinUCB scoring: theta = A^-1 b, ucb = theta.x + alpha * sqrt(x' A^-1 x).

The inverse is computed once per product model, before any join, so each
candidate costs only a dot product and a quadratic form in plain arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateflow.config import BanditConfig
from slateflow.functions import linalg as L


def model_checks(models: DataFrame, cfg: BanditConfig) -> DataFrame:
    """Add shape and invertibility flags plus the inverse and theta.

    ``a_ok``/``b_ok``: the stored shapes are d x d and d with no null cell;
    ``updatable``: both, so observations can be added; ``model_ok``: also
    invertible (|det| above the tolerance, and not just by rounding), so the model can score.
    ``theta`` is six zeros for an unusable model, as the scoring falls back.
    """
    d = cfg.d
    with_flags = models.withColumns({
        "a_ok": F.expr(L.matrix_ok("A_I", d)),
        "b_ok": F.expr(L.vector_ok("b_i", d)),
    })
    solved = with_flags.withColumn(
        "_gj", F.when(F.col("a_ok"), F.expr(L.inverse_and_det("A_I", d))))
    ok = F.coalesce(F.abs(F.col("_gj.det")) > cfg.singular_tolerance, F.lit(False))
    # A model that started from zeros never gets full rank, since its product's features
    # are the same in every observation. Only the rounding of its cells makes it look so.
    noise = F.expr(f"{L.is_symmetric('A_I', d)} AND {L.least_pivot('A_I', d)} <= {cfg.rounding_noise}D")
    out = solved.withColumns({
        "invertible": F.when(F.col("a_ok") & ok, ~noise).otherwise(F.lit(False)),
        "updatable": F.col("a_ok") & F.col("b_ok"),
    }).withColumn("model_ok", F.col("invertible") & F.col("b_ok"))
    out = out.withColumn(
        "A_inv", F.when(F.col("invertible"), F.col("_gj.inv")))
    out = out.withColumn(
        "theta",
        F.when(F.col("model_ok"), F.expr(L.mat_vec("A_inv", "b_i")))
        .otherwise(F.expr(L.zeros(d))))
    return out.drop("_gj")


def prepare_models(models: DataFrame, cfg: BanditConfig) -> DataFrame:
    """The per-product side of scoring: features, usability, theta and spread weights."""
    return model_checks(models, cfg).select(
        "productCode", *cfg.product_features, "model_ok", "theta",
        F.expr(L.quad_form_weights("A_inv", cfg.d)).alias("spread_weights"))


def context_vector(cfg: BanditConfig) -> Column:
    """``x``: the user features, then the product features."""
    return F.expr("array(" + ", ".join(f"CAST({c} AS DOUBLE)" for c in cfg.features) + ")")


def complete(x: str) -> Column:
    return F.expr(f"forall({x}, v -> v IS NOT NULL)")


def with_context(joined: DataFrame, cfg: BanditConfig) -> DataFrame:
    """Add ``features`` and ``complete`` to rows that hold the feature columns of both sides."""
    return joined.withColumn("features", context_vector(cfg)).withColumn("complete", complete("features"))


def attach_context(candidates: DataFrame, users: DataFrame, models: DataFrame,
                   cfg: BanditConfig) -> DataFrame:
    """Left-join user features and a product table; add ``features``, ``complete``.

    ``models`` must carry ``productCode`` and the product feature columns;
    any extra columns (such as theta) come along. Unmatched rows survive with
    null features. The join with the products comes last, so that an
    aggregation by product needs no further shuffle.
    """
    users = users.select("customerId", *cfg.user_features)
    return with_context(candidates.join(users, "customerId", "left").join(models, "productCode", "left"), cfg)


def spread(cfg: BanditConfig) -> Column:
    """``sqrt(x' A^-1 x)``, the exploration width before scaling by alpha."""
    return F.expr(f"sqrt({L.quad_form_unrolled('features', 'spread_weights', cfg.d)})")


def score(df: DataFrame, cfg: BanditConfig, alpha: float | None = None) -> DataFrame:
    """Add ``raw_score``, ``uncertainty``, ``ucb_score`` and per-row ``model_ok``.

    Null when the model row is missing or x is incomplete; 0 for a model that
    cannot score (singular or misshapen), the neutral fallback score.
    """
    alpha = cfg.alpha if alpha is None else alpha
    present = F.col("model_ok").isNotNull() & F.col("complete")
    usable = present & F.col("model_ok")
    raw = F.expr(L.dot_unrolled("theta", "features", cfg.d))
    unc = F.lit(float(alpha)) * spread(cfg)
    out = df.withColumns({
        "raw_score": F.when(usable, raw).when(present, F.lit(0.0)),
        "uncertainty": F.when(usable, unc).when(present, F.lit(0.0)),
    })
    return out.withColumns({
        "ucb_score": F.col("raw_score") + F.col("uncertainty"),
        "model_ok": F.when(present, F.col("model_ok")),
    })


def scored_candidates(slates: DataFrame, users: DataFrame, models: DataFrame,
                      cfg: BanditConfig, alpha: float | None = None) -> DataFrame:
    """Every entry of ``slates`` with its three scores.

    Customers are joined while a slate is still one row, products last. So an entry
    is scored where it meets its model, and only scores travel on, not matrices.
    """
    entries = slates.join(users.select("customerId", *cfg.user_features), "customerId", "left").select(
        "customerId", *cfg.user_features, F.explode("product_rankings").alias("position", "productCode"))
    return score(with_context(entries.join(prepare_models(models, cfg), "productCode", "left"), cfg), cfg, alpha).select(
        "customerId", "position", "productCode", "raw_score", "uncertainty", "ucb_score", "model_ok")

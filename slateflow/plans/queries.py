"""Named queries over a folder of tables.

Each function takes a session and the folder holding the five tables
(``<name>.parquet`` each) and returns a DataFrame: the published output of
one job of the ranking system. Jobs that change tables write the new ones and
a commit marker to ``state_dir`` and return what they committed. Pass the
folder of an earlier run to resume it, or to read it again if it ended. By
default each run gets a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slateflow.config import DEFAULT_CONFIG as CFG
from slateflow.functions import linalg as L
from slateflow.operators import catalog as C
from slateflow.operators import feedback as FB
from slateflow.operators import click_model
from slateflow.operators import impressions as IM
from slateflow.operators import learning as LR
from slateflow.operators import scoring as SC
from slateflow.operators import slates as S
from slateflow.plans import jobs
from slateflow.session import new_state_dir
from slateflow.sources import state
from slateflow.sources.tables import Tables, scan_categories, scan_impressions, table_path

SLICE_START, SLICE_END = 1, 5          # the list segment of slate_slice
TOP_K = 5                              # display slots of top_k_recommendations
ALPHAS = (0.0, 0.5, 1.0, 2.0)          # exploration weights compared by alpha_sweep
HOLDOUT_START = dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc)  # first test-week instant
TOP_CLICKED = 20                       # rows of approx_top_clicked_products
IGNORED_AFTER = 5                      # displays without a click, for replace_ignored_products
RETIRED_AFTER_DAYS = 7                 # without an observation, for retire_cold_models
HALF_LIFE_DAYS = 14                    # of an observation's weight in rebuild_models
QUANTILES = (0.5, 0.9, 0.99)           # of approx_click_position_quantiles
SCORE_PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9)  # of product_ucb_percentiles
FIRST_SLATE = 20                       # products in a customer's first slate


def _load(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables.load(spark, tables_dir)


def _events(t: Tables, *columns: str) -> DataFrame:
    return FB.distinct_events(t.clicks, *(columns or ("user_id", "item_id")))


def _publish(spark: SparkSession, job: str, state_dir: str | None, **tables: DataFrame
             ) -> dict[str, DataFrame]:
    return state.publish(spark, state_dir or new_state_dir(spark, job), **tables)


def _stored_positions(t: Tables) -> DataFrame:
    return S.first_positions(S.explode_rankings(t.rankings))


def _all_ranked(t: Tables, alpha: float | None = None) -> DataFrame:
    return jobs.rerank(t.rankings, t.users, t.models, CFG, alpha=alpha).ranked


def _active_ranked(t: Tables) -> DataFrame:
    return jobs.rerank(t.rankings, t.users, t.models, CFG,
                       active=S.active_users(t.clicks)).ranked


def _complete_users(t: Tables) -> DataFrame:
    return t.users.dropna(subset=list(CFG.user_features))


def _scorable_catalog(t: Tables) -> DataFrame:
    """Every product with complete features, prepared for scoring; cold where it has no model."""
    return SC.prepare_models(jobs.seed_models(t.models, t.catalog, CFG), CFG).dropna(
        subset=list(CFG.product_features))


def _shown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IM.valid_impressions(scan_impressions(spark, table_path(tables_dir, "impressions")))


def _credited(t: Tables, shown: DataFrame) -> DataFrame:
    return IM.credited_clicks(t.clicks, shown)


def _stored_learning(t: Tables) -> jobs.Learned:
    return jobs.learn(t.clicks, t.rankings, t.users, t.models, CFG)


# ---------------------------------------------------------------- slates

def explode_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored slate entry as a row: customerId, position, productCode."""
    return S.explode_rankings(_load(spark, tables_dir).rankings)


def active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with at least one add-to-cart event."""
    return S.active_users(_load(spark, tables_dir).clicks)


def active_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slate entries of the customers who clicked, as the re-ranker loads them."""
    t = _load(spark, tables_dir)
    return S.explode_rankings(S.restrict_to_active(t.rankings, S.active_users(t.clicks)))


def slate_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries at stored positions 1..5 of every slate."""
    t = _load(spark, tables_dir)
    return S.slate_slice(S.explode_rankings(t.rankings), SLICE_START, SLICE_END)


def product_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each product sits across all stored slates."""
    e = S.explode_rankings(_load(spark, tables_dir).rankings).where(
        F.col("productCode").isNotNull())
    return e.groupBy("productCode").agg(
        F.count_distinct("customerId").cast("bigint").alias("slates"),
        F.count("*").cast("bigint").alias("entries"),
        F.avg("position").cast("double").alias("avg_position"),
        F.min("position").cast("int").alias("best_position"))


def ranking_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and mean slate size over the whole rankings table."""
    r = _load(spark, tables_dir).rankings
    m = F.col("product_rankings")
    return r.agg(F.count_distinct("customerId").cast("bigint").alias("total_customers"),
                 F.avg(F.when(m.isNotNull(), F.size(m))).cast("double")
                 .alias("avg_products_per_customer"))


# ---------------------------------------------------------------- scoring

def context_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-value context vector of every slate entry."""
    t = _load(spark, tables_dir)
    products = t.models.select("productCode", *CFG.product_features)
    x = SC.attach_context(S.explode_rankings(t.rankings), t.users, products, CFG)
    return x.select("customerId", "position", "productCode", "features", "complete")


def product_theta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """theta = A^-1 b per product model; six zeros when the model is unusable."""
    c = SC.model_checks(_load(spark, tables_dir).models, CFG)
    return c.select("productCode", "model_ok", "theta")


def model_inverse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inverse of every invertible model as flat (i, j, value) cells."""
    c = SC.model_checks(_load(spark, tables_dir).models, CFG).where(F.col("invertible"))
    return c.select("productCode", F.explode(F.expr(L.flatten_cells("A_inv"))).alias("c")
                    ).select("productCode", "c.i", "c.j", "c.value")


def candidate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected reward, exploration bonus and UCB of every slate entry."""
    t = _load(spark, tables_dir)
    s = SC.scored_candidates(t.rankings, t.users, t.models, CFG)
    return s.select("customerId", "position", "productCode", "raw_score", "uncertainty",
                    "ucb_score", "model_ok")


def rank_by_ucb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each slate entry's new position from its upper-confidence score."""
    r = _all_ranked(_load(spark, tables_dir))
    return r.select("customerId", "productCode", F.col("position").alias("old_position"),
                    "new_position")


def top_k_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best five products per customer after re-ranking every slate."""
    r = _all_ranked(_load(spark, tables_dir)).where(F.col("new_position") <= TOP_K)
    return r.select("customerId", F.col("new_position").alias("rank"), "productCode",
                    "ucb_score")


def exploit_only_rerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-rank every slate by expected reward alone (alpha = 0)."""
    r = _all_ranked(_load(spark, tables_dir), alpha=0.0)
    return r.select("customerId", F.col("position").alias("old_position"), "productCode",
                    "new_position", "raw_score")


def cold_start_rerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-rank every slate as if every catalog product had a new model."""
    t = _load(spark, tables_dir)
    cold = jobs.cold_models(t.catalog, CFG)
    r = jobs.rerank(t.rankings, t.users, cold, CFG).ranked
    return r.select("customerId", F.col("position").alias("old_position"), "productCode",
                    "new_position", "ucb_score")


def rerank_active_users(spark: SparkSession, tables_dir: str,
                        state_dir: str | None = None) -> DataFrame:
    """Re-rank every customer who clicked and commit the new rankings table."""
    t = _load(spark, tables_dir)
    new = jobs.rerank(t.rankings, t.users, t.models, CFG, active=S.active_users(t.clicks)).rankings
    return _publish(spark, "rerank_active", state_dir, user_product_rankings=new)["user_product_rankings"]


def rerank_all_users(spark: SparkSession, tables_dir: str,
                     state_dir: str | None = None) -> DataFrame:
    """Re-rank every stored slate and commit the new rankings table."""
    t = _load(spark, tables_dir)
    new = jobs.rerank(t.rankings, t.users, t.models, CFG).rankings
    return _publish(spark, "rerank_all", state_dir, user_product_rankings=new)["user_product_rankings"]


def rerank_changed_slates(spark: SparkSession, tables_dir: str,
                          state_dir: str | None = None) -> DataFrame:
    """Rank every slate, learn from the clicks, and re-rank only slates whose models changed.

    Returns every customer's slate and whether it was ``rescored``. Commits the
    models and the new rankings table.
    """
    t = _load(spark, tables_dir)
    folder = state_dir or new_state_dir(spark, "rerank_changed")
    first = state.publish(spark, f"{folder}/before", product_matrices=_stored_learning(t).models,
                          user_product_rankings=jobs.rerank(t.rankings, t.users, t.models, CFG).rankings)
    ranked, models = first["user_product_rankings"], first["product_matrices"]
    updates = state.publish(spark, f"{folder}/rescored", slates=jobs.rerank_changed(
        ranked, t.users, t.models, models, CFG).updates)["slates"]
    new = state.publish(spark, folder, product_matrices=models,
                        user_product_rankings=S.upsert_rankings(ranked, updates))["user_product_rankings"]
    rescored = updates.select("customerId", F.lit(True).alias("rescored"))
    return new.join(rescored, "customerId", "left").withColumn("rescored", F.coalesce("rescored", F.lit(False)))


def rerank_with_seeded_models(spark: SparkSession, tables_dir: str,
                              state_dir: str | None = None) -> DataFrame:
    """Re-rank every slate after giving products without a model a cold one.

    Commits the model table with the new rows, the new rankings table and the
    order by entry, which is returned.
    """
    t = _load(spark, tables_dir)
    models = jobs.seed_models(t.models, t.catalog, CFG)
    seeded = models.join(t.models.select("productCode"), "productCode", "left_anti").select(
        "productCode", F.lit(True).alias("seeded"))
    ranked = jobs.rerank(t.rankings, t.users, models, CFG).ranked.join(seeded, "productCode", "left")
    folder = state_dir or new_state_dir(spark, "rerank_seeded")
    order = state.publish(spark, f"{folder}/order", entries=ranked.select(
        "customerId", F.col("position").alias("old_position"), "productCode", "new_position",
        "ucb_score", F.coalesce("seeded", F.lit(False)).alias("seeded")))["entries"]
    state.publish(spark, folder, product_matrices=models,
             user_product_rankings=S.upsert_rankings(t.rankings, S.pack_rankings(order)))
    return order


def product_ucb_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: how its upper-confidence scores spread over all slates, to tune alpha."""
    t = _load(spark, tables_dir)
    scored = SC.scored_candidates(t.rankings, t.users, t.models, CFG)
    at = F.percentile_approx("ucb_score", list(SCORE_PERCENTILES), 1000)
    g = scored.where(F.col("productCode").isNotNull()).groupBy("productCode").agg(
        F.count("*").alias("entries"), F.count("ucb_score").alias("scored"), at.alias("at"))
    return g.select("productCode", "entries", "scored", *[
        F.get("at", F.lit(i)).alias(f"p{round(100 * q)}") for i, q in enumerate(SCORE_PERCENTILES)])


def first_slates(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The best products of the whole catalog for every customer without a slate.

    Commits the rankings table with the new slates, and returns their entries.
    """
    t = _load(spark, tables_dir)
    served = t.rankings.where(F.size("product_rankings") > 0)
    users = _complete_users(t).join(served, "customerId", "left_anti").withColumns(
        {"wanted": F.lit(FIRST_SLATE), "excluded": F.array().cast("array<string>")})
    folder = state_dir or new_state_dir(spark, "first_slates")
    new = state.publish(spark, f"{folder}/new", entries=C.best_products(
        users, _scorable_catalog(t), CFG, f"{folder}/products"))["entries"]
    state.publish(spark, folder, user_product_rankings=S.upsert_rankings(
        t.rankings, S.pack_rankings(new, "position")))
    return new


def replace_ignored_products(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """New products in place of those that a customer was shown again and again but never added.

    The best products of the whole catalog that are neither in the slate nor ignored
    take the places of the ignored ones, best product first. Commits the rankings
    table with the changed slates, and returns the replaced entries.
    """
    t = _load(spark, tables_dir)
    ignored = IM.ignored_products(_shown(spark, tables_dir), t.clicks, IGNORED_AFTER)
    folder = state_dir or new_state_dir(spark, "replace_ignored")
    ignored = state.publish(spark, f"{folder}/ignored", products=ignored)["products"]
    places = S.explode_rankings(t.rankings).join(ignored, ["customerId", "productCode"]).groupBy("customerId").agg(
        F.array_sort(F.collect_list(F.struct("position", "productCode"))).alias("places"))
    never = ignored.groupBy("customerId").agg(F.collect_list("productCode").alias("ignored"))
    users = (_complete_users(t).join(places, "customerId").join(never, "customerId").join(t.rankings, "customerId")
             .withColumns({"wanted": F.size("places"),
                           "excluded": F.array_union("ignored", F.map_values("product_rankings"))}))
    best = C.best_products(users, _scorable_catalog(t), CFG, f"{folder}/products")
    old = places.select("customerId", F.posexplode("places").alias("nth", "old"))
    replaced = best.withColumn("nth", F.col("position") - 1).drop("position").join(old, ["customerId", "nth"]).select(
        "customerId", "old.position", F.col("old.productCode").alias("old_product"),
        F.col("productCode").alias("new_product"), "ucb_score")
    replaced = state.publish(spark, f"{folder}/replaced", entries=replaced)["entries"]
    changes = replaced.groupBy("customerId").agg(
        F.map_from_entries(F.collect_list(F.struct("position", "new_product"))).alias("changes"))
    state.publish(spark, folder, user_product_rankings=t.rankings.join(changes, "customerId", "left").select(
        "customerId", F.when(F.col("changes").isNull(), F.col("product_rankings")).otherwise(F.transform_values(
            "product_rankings", lambda position, product: F.coalesce(F.col("changes")[position], product)))
        .alias("product_rankings")))
    return replaced


def learn_then_rerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from every click on the stored slates, then re-rank the active customers.

    One row per entry of each re-ranked slate with its new position and the
    scores under the learned models. The click log is read once: the counted
    clicks that are learned from also name the active customers.
    """
    t = _load(spark, tables_dir)
    pairs = _publish(spark, "learn_then_rerank", None, pairs=jobs.click_pairs(_events(t)))["pairs"]
    stats = jobs.learn_from_pairs(pairs, t.rankings, t.users, t.models, CFG)[3]
    r = jobs.rerank(t.rankings, t.users, LR.apply_stats(t.models, stats, CFG), CFG,
                    active=pairs.select(F.col("user_id").alias("customerId")).distinct())
    return r.ranked.select(
        "customerId", F.col("new_position").alias("position"), "productCode",
        "raw_score", "uncertainty", "ucb_score")


# ---------------------------------------------------------------- feedback


def click_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event located at its product's first position in the stored slate."""
    t = _load(spark, tables_dir)
    m = FB.locate_events(FB.creditable(_events(t)), _stored_positions(t))
    return m.select("event_id", F.col("user_id").alias("customerId"),
                    F.col("item_id").alias("productCode"), "click_position")


def find_click_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event's position in the customer's slate, or -1 when it is absent."""
    t = _load(spark, tables_dir)
    m = FB.locate_events(_events(t), _stored_positions(t), how="left")
    return m.select("event_id", F.col("user_id").alias("customerId"),
                    F.col("item_id").alias("productCode"),
                    F.coalesce(F.col("click_position"), F.lit(-1)).cast("int").alias("position"))


def cascade_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (matched event, examined entry) with its reward."""
    t = _load(spark, tables_dir)
    m = FB.locate_events(FB.creditable(_events(t)), _stored_positions(t))
    return FB.cascade_rows(m, S.explode_rankings(t.rankings))


def product_feedback_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: how often it was examined, skipped and clicked."""
    e = _stored_learning(_load(spark, tables_dir)).entries
    g = e.groupBy("productCode").agg(F.sum("examined").cast("bigint").alias("examined"),
                                     F.sum("clicked").cast("bigint").alias("clicked"))
    return g.select("productCode", "examined", "clicked",
                    (F.col("examined") - F.col("clicked")).alias("skipped"),
                    (F.col("clicked") / F.col("examined")).alias("cascade_ctr"))


def position_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examination and click rates by slate position."""
    e = _stored_learning(_load(spark, tables_dir)).entries
    g = e.groupBy("position").agg(F.sum("examined").cast("bigint").alias("examined"),
                                  F.sum("clicked").cast("bigint").alias("clicked"))
    return g.select(F.col("position").cast("int"), "examined", "clicked",
                    (F.col("clicked") / F.col("examined")).alias("ctr"))


# ---------------------------------------------------------------- learning

def learn_from_clicks(spark: SparkSession, tables_dir: str,
                      state_dir: str | None = None) -> DataFrame:
    """Fold every click's cascade on the stored slates into the models and commit them."""
    new = _stored_learning(_load(spark, tables_dir)).models
    return _publish(spark, "learn", state_dir, product_matrices=new)["product_matrices"]


def learn_from_clicks_last(spark: SparkSession, tables_dir: str,
                           state_dir: str | None = None) -> DataFrame:
    """Commit the models when each product applies only its latest observation."""
    t = _load(spark, tables_dir)
    new = jobs.learn_last(t.clicks, t.rankings, t.users, t.models, CFG)
    return _publish(spark, "learn_last", state_dir, product_matrices=new)["product_matrices"]


def _updated_models(t: Tables) -> DataFrame:
    return LR.apply_stats(t.models, _stored_learning(t).stats, CFG, only_updated=True)


def gram_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the accumulated A of every product with an observation."""
    m = _updated_models(_load(spark, tables_dir))
    return m.select("productCode", F.explode(F.expr(L.flatten_cells("A_I"))).alias("c")
                    ).select("productCode", "c.i", "c.j", "c.value")


def reward_vector_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements of the accumulated b of every product with an observation."""
    m = _updated_models(_load(spark, tables_dir))
    return m.select("productCode", F.posexplode("b_i").alias("p", "value")).select(
        "productCode", (F.col("p") + 1).cast("int").alias("i"), "value")


def model_sufficient_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product sums of the click batch, without the stored prior."""
    s = _stored_learning(_load(spark, tables_dir)).stats
    dec = CFG.model_decimals
    return s.select("productCode", "observations", "rewards",
                    F.expr(L.round_matrix("xx", dec)).alias("xx"),
                    F.expr(L.round_vector("rx", dec)).alias("rx"))


def observation_model_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observation, the stored model plus that single observation."""
    t = _load(spark, tables_dir)
    m = FB.locate_events(FB.creditable(_events(t)), _stored_positions(t))
    rows = FB.cascade_rows(m, S.explode_rankings(t.rankings))
    models = t.models.select("productCode", *CFG.product_features, "A_I", "b_i",
                             F.expr(f"{L.matrix_ok('A_I', CFG.d)} AND "
                                    f"{L.vector_ok('b_i', CFG.d)}").alias("updatable"))
    obs = SC.attach_context(rows, t.users, models, CFG).where(
        F.col("complete") & F.coalesce(F.col("updatable"), F.lit(False)))
    dec = CFG.model_decimals
    # The lambdas of b_new keep this projection out of whole-stage code, so Spark splits the
    # long A_new into methods that the JVM compiles. As one method it runs over four times slower.
    return obs.select(
        "event_id", "position", "productCode",
        F.expr(L.add_outer_rounded("A_I", "features", CFG.d, dec)).alias("A_new"),
        F.expr(L.round_vector(L.add_vectors(
            "b_i", L.scale("features", "CAST(reward AS DOUBLE)")), dec)).alias("b_new"))


def theta_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each updated product's theta moved when learning from the clicks."""
    t = _load(spark, tables_dir)
    before = SC.model_checks(t.models, CFG).select(
        "productCode", F.col("theta").alias("theta_before"))
    after = SC.model_checks(_updated_models(t), CFG).select(
        "productCode", F.col("theta").alias("theta_after"))
    j = before.join(after, "productCode")
    return j.withColumn("drift", F.expr(L.euclidean_distance("theta_before", "theta_after")))


def learn_from_impressions(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Fold every click's cascade into the models, on the display that the customer saw before it.

    Unlike ``learn_from_clicks`` this needs no guess that customers saw the slate stored now.
    """
    t = _load(spark, tables_dir)
    shown = IM.complete_impressions(scan_impressions(spark, table_path(tables_dir, "impressions")))
    entries = IM.examined_impressions(shown, _credited(t, shown))
    stats = LR.sufficient_stats(LR.usable_observations(entries, t.users, t.models, CFG), CFG)
    return _publish(spark, "learn_from_impressions", state_dir,
                    product_matrices=LR.apply_stats(t.models, stats, CFG))["product_matrices"]


def rebuild_models(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every model anew from the click log, in which an observation loses half its weight in 14 days.

    Stored matrices play no part, so models that broke recover. Commits the models.
    """
    t = _load(spark, tables_dir)
    new = jobs.rebuild_models(t.clicks, t.rankings, t.users, t.models, HALF_LIFE_DAYS, CFG)
    return _publish(spark, "rebuild_models", state_dir, product_matrices=new)["product_matrices"]


def retire_cold_models(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Products whose models had no observation for a week.

    Commits the models with these reset to cold ones, so that the products are explored again.
    """
    t = _load(spark, tables_dir)
    folder = state_dir or new_state_dir(spark, "retire_models")
    retired = state.publish(spark, f"{folder}/retired", products=jobs.unobserved_models(
        t.clicks, t.rankings, t.users, t.models, RETIRED_AFTER_DAYS, CFG))["products"]
    state.publish(spark, folder, product_matrices=t.models.join(retired, "productCode", "left_anti").unionByName(
        jobs.cold_models(t.models.join(retired, "productCode", "left_semi"), CFG)))
    return retired


def fit_click_model(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each product's appeal and each position's chance of being looked at, told apart by their clicks."""
    t, shown = _load(spark, tables_dir), _shown(spark, tables_dir)
    return click_model.fit(click_model.counts_by_place(shown, _credited(t, shown)),
                           state_dir or new_state_dir(spark, "click_model"))


def init_models(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Seed a cold model for every catalog product lacking one and commit the table."""
    t = _load(spark, tables_dir)
    new = jobs.seed_models(t.models, t.catalog, CFG)
    return _publish(spark, "init_models", state_dir, product_matrices=new)["product_matrices"]


def refresh_product_features(spark: SparkSession, tables_dir: str,
                             state_dir: str | None = None) -> DataFrame:
    """Popularity and co-occurrence of every catalog product, counted from the clicks.

    Commits the catalog and the models with the new features, and returns them
    with their counts.
    """
    t = _load(spark, tables_dir)
    folder = state_dir or new_state_dir(spark, "refresh_features")
    new = state.publish(spark, f"{folder}/activity", products=C.product_activity(
        _events(t, "user_id", "item_id", "event_time"), t.catalog))["products"]
    state.publish(spark, folder, product_features=new.select("productCode", *CFG.product_features),
             product_matrices=C.with_features(t.models, new, CFG))
    return new


# ---------------------------------------------------------------- metrics


def impression_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per product really shown, in percent: overall, by day, by position and by product."""
    t, shown = _load(spark, tables_dir), _shown(spark, tables_dir)
    return IM.click_through_rates(shown, _credited(t, shown))


def daily_click_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event day: events, matched clicks, mean position and cascade CTR."""
    t = _load(spark, tables_dir)
    events = _events(t, "user_id", "item_id", "event_time")
    return jobs.daily_metrics_of(jobs.daily_click_sums(events, _stored_positions(t)))


def user_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: events, distinct products, matched clicks and time span."""
    t = _load(spark, tables_dir)
    e = _events(t, "user_id", "item_id", "event_time").where(F.col("user_id").isNotNull())
    pairs = e.groupBy("user_id", "item_id").agg(
        F.count("*").alias("clicks"), F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"))
    located = FB.locate_events(pairs, _stored_positions(t), how="left")
    matched = F.when(F.col("click_position").isNotNull(), F.col("clicks"))
    return located.groupBy(F.col("user_id").alias("customerId")).agg(
        F.sum("clicks").cast("bigint").alias("events"),
        F.count("item_id").cast("bigint").alias("distinct_products"),
        F.coalesce(F.sum(matched), F.lit(0)).cast("bigint").alias("matched"),
        F.try_divide(F.sum(matched * F.col("click_position")).cast("double"),
                     F.sum(matched).cast("double")).alias("avg_click_position"),
        F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"))


# ---------------------------------------------------------------- evaluation

def alpha_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-rankings under several exploration weights, compared with alpha = 1."""
    t = _load(spark, tables_dir)
    return jobs.alpha_sweep(t.rankings, t.users, t.models, CFG, ALPHAS)


def holdout_click_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the first three weeks, rank the last week's observations by raw score."""
    t = _load(spark, tables_dir)
    return jobs.holdout_auc(t, CFG, HOLDOUT_START)


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the catalog the re-ranked top five slots expose."""
    t = _load(spark, tables_dir)
    top = _all_ranked(t).where(F.col("new_position") <= TOP_K)
    shown = F.col("productCode").isNotNull()
    per_product = top.groupBy("productCode").agg(F.count("*").alias("slots"))
    found = per_product.agg(
        F.count("productCode").alias("shown"), F.max(F.when(shown, F.col("slots"))).alias("most"),
        F.sum("slots").alias("slots")).withColumn("catalog", F.lit(t.catalog.count()))
    share = lambda n, of: F.try_divide(F.col(n).cast("double"), F.col(of).cast("double"))
    return found.select("catalog", "shown", share("shown", "catalog").alias("coverage"),
                        share("most", "slots").alias("top_share"))


# ---------------------------------------------------------------- validation and ingest


def repair_slates(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Leave each position of a slate one product of the catalog.

    Commits the repaired rankings table and a quarantine table of the removed
    entries with their reasons. Returns the slates with the number removed.
    """
    t = _load(spark, tables_dir)
    folder = state_dir or new_state_dir(spark, "repair_slates")
    entries = state.publish(spark, f"{folder}/checked", entries=C.checked_entries(
        t.rankings, t.catalog))["entries"]
    repaired = C.repaired_slates(t.rankings, entries)
    state.publish(spark, folder, user_product_rankings=repaired.drop("removed"),
             quarantine=entries.where("reason IS NOT NULL"))
    return repaired


# ---------------------------------------------------------------- approximate


def approx_click_position_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of stored-slate click positions, from a per-position histogram."""
    t = _load(spark, tables_dir)
    located = FB.locate_events(FB.pair_click_counts(_events(t)), _stored_positions(t))
    return jobs.histogram_quantiles(located, "click_position", "clicks", QUANTILES)


def approx_top_clicked_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most added-to-cart products with their event counts."""
    e = _events(_load(spark, tables_dir)).where(F.col("item_id").isNotNull())
    counts = e.groupBy(F.col("item_id").alias("productCode")).agg(
        F.count("*").cast("bigint").alias("events"))
    return counts.orderBy(F.col("events").desc(), F.col("productCode")).limit(TOP_CLICKED)


# ---------------------------------------------------------------- rounds

def run_round(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """One committed round: re-rank active customers, then learn; returns its metrics."""
    t = _load(spark, tables_dir)
    out = jobs.run_round(spark, state_dir or new_state_dir(spark, "run_round"), t.rankings, t.users,
                         t.models, _events(t), CFG, attribution="reranked")
    return out["metrics"]


def run_round_served(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """One committed round crediting clicks to the served slates; returns its metrics."""
    t = _load(spark, tables_dir)
    out = jobs.run_round(spark, state_dir or new_state_dir(spark, "run_round_served"), t.rankings,
                         t.users, t.models, _events(t), CFG, attribution="served")
    return out["metrics"]


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at the logged stages of one re-rank-then-learn round."""
    t = _load(spark, tables_dir)
    return jobs.stage_counts(spark, new_state_dir(spark, "stage_counts"), t, CFG)


# ---------------------------------------------------------------- streams

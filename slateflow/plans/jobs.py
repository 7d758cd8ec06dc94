"""The ranking system's jobs, composed from the operators.

* ``rerank``: score and re-order slates (all customers or the active ones),
  then upsert the rankings table.
* ``learn``: turn clicks into cascade observations on given slates and fold
  them into the product models.
* ``run_round``: re-rank, learn and report one round's metrics.

Each returns lazy DataFrames; writing and committing state is in
``slateflow.sources.state``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from slateflow.config import BanditConfig, DEFAULT_CONFIG
from slateflow.functions import linalg as L
from slateflow.functions.dates import MICROS_PER_DAY, utc_date
from slateflow.operators import feedback as FB
from slateflow.operators import learning as LR
from slateflow.operators import metrics as M
from slateflow.operators import scoring as SC
from slateflow.operators import slates as S
from slateflow.sources import state


@dataclass
class Reranked:
    ranked: DataFrame     # one row per re-ranked entry, with scores and both positions
    updates: DataFrame    # customerId, product_rankings for re-ranked customers
    rankings: DataFrame   # the whole rankings table after the upsert


def rerank(rankings: DataFrame, users: DataFrame, models: DataFrame,
           cfg: BanditConfig = DEFAULT_CONFIG, alpha: float | None = None,
           active: DataFrame | None = None) -> Reranked:
    """Re-order slates by upper-confidence score and upsert them.

    With ``active`` (a ``customerId`` table) only those customers are
    re-ranked; everyone else keeps the stored map. Scored entries are brought
    together by customer once, before the ranking, so that a filter on the new
    positions does not sort them twice.
    """
    slates = rankings if active is None else S.restrict_to_active(rankings, active)
    scored = SC.scored_candidates(slates, users, models, cfg, alpha).repartition("customerId")
    ranked = S.rank_within_slates(scored, "ucb_score", cfg.score_decimals)
    updates = S.pack_rankings(ranked)
    return Reranked(ranked=ranked, updates=updates,
                    rankings=S.upsert_rankings(rankings, updates))


def rerank_changed(ranked: DataFrame, users: DataFrame, before: DataFrame, after: DataFrame,
                   cfg: BanditConfig = DEFAULT_CONFIG) -> Reranked:
    """Re-rank only slates with a product whose model changed.

    ``ranked`` must be in the order that the models ``before`` give with the same
    ``users``. Then the result equals a re-ranking of all slates with the models
    ``after``: equal scores keep their stored order, so other slates would not move.
    """
    affected = S.slates_holding(ranked, LR.changed_models(before, after))
    return rerank(ranked, users, after, cfg, active=affected)


@dataclass
class Learned:
    events: DataFrame        # distinct events
    positions: DataFrame     # first position per (customer, product) on the slates used
    entries: DataFrame       # examined entries with examined / clicked counts
    observations: DataFrame  # usable observations: entries with context and model
    stats: DataFrame         # sufficient statistics per product
    models: DataFrame        # the whole model table after the merge


def learn(clicks: DataFrame, rankings: DataFrame, users: DataFrame, models: DataFrame,
          cfg: BanditConfig = DEFAULT_CONFIG, events: DataFrame | None = None) -> Learned:
    """Fold the cascade feedback of ``clicks`` on ``rankings`` into ``models``.

    Click order does not matter: the update is a sum. ``events`` may pass
    already de-duplicated events to avoid de-duplicating twice.
    """
    events = FB.distinct_events(clicks, "user_id", "item_id") if events is None else events
    positions = S.first_positions(S.explode_rankings(rankings))
    by_position = FB.clicks_by_position(FB.pair_click_counts(events), positions)
    entries = FB.examined_entries(rankings, by_position)
    obs = LR.usable_observations(entries, users, models, cfg)
    stats = LR.sufficient_stats(obs, cfg)
    return Learned(events=events, positions=positions, entries=entries,
                   observations=obs, stats=stats, models=LR.apply_stats(models, stats, cfg))


def learn_last(clicks: DataFrame, rankings: DataFrame, users: DataFrame,
               models: DataFrame, cfg: BanditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The last-update-wins rule: each product applies only its latest observation."""
    events = FB.distinct_events(clicks, "user_id", "item_id")
    positions = S.first_positions(S.explode_rankings(rankings))
    by_position = FB.clicks_by_position(FB.pair_click_counts(events, with_last=True), positions)
    entries = FB.examined_entries(rankings, by_position)
    obs = LR.usable_observations(entries, users, models, cfg)
    return LR.last_observation_models(models, obs, cfg)


def click_pairs(events: DataFrame) -> DataFrame:
    """Distinct events counted per (user_id, item_id), with the latest event id.

    Rows with a null ``user_id`` are dropped; a null ``item_id`` is kept as
    its own pair so the customer still counts as active.
    """
    return (events.where(F.col("user_id").isNotNull())
            .groupBy("user_id", "item_id")
            .agg(F.count("*").alias("clicks"), F.max("event_id").alias("last_event")))


def learn_from_pairs(pairs: DataFrame, rankings: DataFrame, users: DataFrame,
                     models: DataFrame, cfg: BanditConfig = DEFAULT_CONFIG,
                     positions: DataFrame | None = None):
    """Positions, examined entries, usable observations and statistics of ``pairs``.

    ``positions`` may pass the slates' first positions if they are stored.
    """
    if positions is None:
        positions = S.first_positions(S.explode_rankings(rankings))
    creditable = pairs.where(F.col("item_id").isNotNull()).select("user_id", "item_id", "clicks")
    by_position = FB.clicks_by_position(creditable, positions)
    entries = FB.examined_entries(rankings, by_position)
    obs = LR.usable_observations(entries, users, models, cfg)
    return positions, entries, obs, LR.sufficient_stats(obs, cfg)


def stats_metrics() -> list[Column]:
    """Learning-pass metrics as aggregates over the per-product statistics."""
    return [(F.lit(100.0) * F.try_divide(F.sum("rewards").cast("double"),
                                         F.sum("observations").cast("double"))).alias("ctr"),
            F.count("*").alias("products_updated"),
            F.coalesce(F.sum("observations"), F.lit(0)).alias("total_interactions"),
            F.coalesce(F.sum("rewards"), F.lit(0)).alias("positive_rewards")]


ROUND_METRICS = ("ctr double, avg_click_position double, avg_improvement double, "
                 "improved_products bigint, avg_rank_change double, products_updated bigint, "
                 "total_interactions bigint, positive_rewards bigint, users bigint, "
                 "products bigint, reranked_users bigint")


def run_round(spark, folder: str, rankings: DataFrame, users: DataFrame,
              models: DataFrame, events: DataFrame, cfg: BanditConfig = DEFAULT_CONFIG,
              attribution: str = "reranked", whole: bool = True) -> dict[str, DataFrame]:
    """One round, written to ``folder`` and committed; returns the committed tables.

    ``attribution="reranked"`` re-ranks the active customers, then learns
    from the clicks against the new slates.
    ``"served"`` credits clicks to the stored slates the customers saw,
    learns, and then re-ranks with the new models. ``events`` must already
    be de-duplicated. Every intermediate that is used twice is written to
    the round's folder once and read back. Counts and sums for the metrics are
    observed while the tables are written, so they cost no further pass.

    ``updates`` holds the re-ranked slates. With ``whole`` the round also writes
    the whole rankings table; without, ``slates_after`` puts it together.
    """
    if attribution not in ("reranked", "served"):
        raise ValueError(f"unknown attribution {attribution!r}")
    if state.is_committed(spark, folder):
        out = {n: state.read_table(spark, f"{folder}/{n}")
               for n in ("pairs", "ranked", "updates", "stats", "models", "metrics")}
        return out | {"rankings": slates_after(spark, [folder], rankings)}

    found = {}

    def write(name: str, table: DataFrame, *measures: Column) -> DataFrame:
        if not measures:
            return state.write_table(table, f"{folder}/{name}")
        seen = Observation()
        written = state.write_table(table.observe(seen, *measures), f"{folder}/{name}")
        found.update(seen.get)
        return written

    def rerank_with(these_models: DataFrame) -> tuple[DataFrame, DataFrame]:
        ranked = rerank(rankings, users, these_models, cfg, active=active).ranked
        ranked = write("ranked", ranked.select("customerId", "position", "new_position", "productCode"),
                       F.avg(F.abs(F.col("position") - F.col("new_position"))).alias("avg_rank_change"))
        return ranked, write("updates", S.pack_rankings(ranked), F.count("*").alias("reranked_users"))

    pairs = write("pairs", click_pairs(events))
    active = pairs.select(F.col("user_id").alias("customerId")).distinct()
    slates = rankings.join(active, "customerId", "left_semi")
    if attribution == "reranked":
        ranked, updates = rerank_with(models)
        slates = updates
    stats = write("stats", learn_from_pairs(pairs, slates, users, models, cfg)[3], *stats_metrics())
    new_models = write("models", LR.apply_stats(models, stats, cfg), F.count("*").alias("products"))
    if attribution == "served":
        ranked, updates = rerank_with(new_models)

    creditable = pairs.where(F.col("item_id").isNotNull())
    found |= M.click_moves(M.clicked_moves(creditable, ranked)).first().asDict()
    found["users"] = users.count()
    if attribution == "served":  # clicks were credited to where the customers saw the product
        found["avg_click_position"] = M.avg_click_position(
            FB.locate_events(creditable, S.first_positions(S.explode_rankings(slates)))).first()[0]
    names = [field.split()[0] for field in ROUND_METRICS.split(", ")]
    metrics = spark.createDataFrame([tuple(found[n] for n in names)], ROUND_METRICS)
    metrics = write("metrics", metrics)
    new_rankings = S.upsert_rankings(rankings, updates)
    if whole:
        new_rankings = write("rankings", new_rankings)
    state.commit(spark, folder)
    return {"pairs": pairs, "ranked": ranked, "updates": updates, "rankings": new_rankings,
            "stats": stats, "models": new_models, "metrics": metrics}


#: Of successive rounds, every so many write the whole rankings table.
WHOLE_EVERY = 7


def slates_after(spark, folders: list[str], rankings: DataFrame) -> DataFrame:
    """The rankings table after the committed rounds in ``folders``, oldest first.

    Starts from the latest whole table, or else from ``rankings``, and merges
    each customer's last later update into it: one scan and one join, however
    many rounds are pending. The folders' names must ascend like their rounds.
    """
    later = []
    for folder in reversed(folders):
        if state.exists(spark, f"{folder}/rankings"):
            rankings = state.read_table(spark, f"{folder}/rankings")
            break
        later.append(folder)
    if not later:
        return rankings
    updates = state.read_across(spark, later, "updates", "customerId string, product_rankings map<int,string>")
    if len(later) > 1:
        updates = updates.groupBy("customerId").agg(F.max_by("product_rankings", "folder").alias("product_rankings"))
    return S.upsert_rankings(rankings, updates)


# ---------------------------------------------------------------- model seeding

def cold_models(catalog: DataFrame, cfg: BanditConfig = DEFAULT_CONFIG) -> DataFrame:
    """A new model (identity A, zero b) for every catalog product."""
    return catalog.select("productCode", *cfg.product_features,
                          F.expr(L.identity(cfg.d)).alias("A_I"),
                          F.expr(L.zeros(cfg.d)).alias("b_i"))


def seed_models(models: DataFrame, catalog: DataFrame,
                cfg: BanditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Existing models unchanged plus a cold model for each catalog product without one.

    An anti join finds the new products, so re-running changes nothing.
    """
    new = catalog.join(models.select("productCode"), "productCode", "left_anti")
    return models.unionByName(cold_models(new, cfg))


def age_days(clicks: DataFrame) -> Column:
    """Days from ``received_time`` to the latest one of the whole log."""
    latest = clicks.agg(F.max(F.unix_micros("received_time"))).first()[0]
    return (F.lit(latest) - F.unix_micros("received_time")) / MICROS_PER_DAY


def rebuild_models(clicks: DataFrame, rankings: DataFrame, users: DataFrame, models: DataFrame,
                   half_life: float, cfg: BanditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Models from nothing but clicks that lose half their weight every ``half_life`` days.

    Weights take the place of click counts, so this is one pass of learning.
    """
    events = FB.creditable(FB.distinct_events(clicks, "user_id", "item_id", "received_time"))
    pairs = events.groupBy("user_id", "item_id").agg(
        F.sum(F.pow(F.lit(0.5), age_days(clicks) / half_life)).alias("clicks"))
    positions = S.first_positions(S.explode_rankings(rankings))
    entries = FB.examined_entries(rankings, FB.clicks_by_position(pairs, positions))
    features = models.select("productCode", *cfg.product_features)
    stats = LR.sufficient_stats(SC.attach_context(entries, users, features, cfg).where("complete"), cfg)
    return features.join(stats, "productCode", "left").select(
        *features.columns,
        F.expr(f"coalesce({L.add_matrices(L.identity(cfg.d), 'xx')}, {L.identity(cfg.d)})").alias("A_I"),
        F.expr(f"coalesce(rx, {L.zeros(cfg.d)})").alias("b_i"))


def unobserved_models(clicks: DataFrame, rankings: DataFrame, users: DataFrame, models: DataFrame,
                      days: float, cfg: BanditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Models without an observation in the last ``days`` days of the log, or ever."""
    events = FB.creditable(FB.distinct_events(clicks, "user_id", "item_id", "received_time"))
    # the last click of a pair is told by its time here, not by its id
    pairs = events.groupBy("user_id", "item_id").agg(
        F.count("*").alias("clicks"), F.max("received_time").alias("last_event"))
    positions = S.first_positions(S.explode_rankings(rankings))
    entries = FB.examined_entries(rankings, FB.clicks_by_position(pairs, positions))
    seen = LR.usable_observations(entries, users, models, cfg).groupBy("productCode").agg(
        F.max("last_event").alias("received_time"), F.sum("examined").alias("observations"))
    cold = F.expr(f"coalesce(A_I = {L.identity(cfg.d)} AND b_i = {L.zeros(cfg.d)}, false)")
    return (models.join(seen, "productCode", "left")
            .where(F.col("received_time").isNull() | (age_days(clicks) > days))
            .select("productCode", F.col("received_time").alias("last_observed"),
                    F.coalesce("observations", F.lit(0)).cast("bigint").alias("observations"), cold.alias("was_cold")))


# ---------------------------------------------------------------- reports

def daily_click_sums(events: DataFrame, positions: DataFrame) -> DataFrame:
    """Per UTC event day: sums over events that those of other batches add to.

    Events are counted per (day, customer, product) before the slate join.
    """
    e = events.where(F.col("event_time").isNotNull())
    per = e.groupBy(utc_date("event_time").alias("event_date"), "user_id", "item_id").agg(
        F.count("*").alias("clicks"))
    located = FB.locate_events(per, positions, how="left")
    matched = F.when(F.col("click_position").isNotNull(), F.col("clicks")).otherwise(0)
    return located.groupBy("event_date").agg(
        F.sum("clicks").alias("events"), F.sum(matched).alias("matched"),
        F.coalesce(F.sum(matched * F.col("click_position")), F.lit(0)).alias("position_sum"),
        F.coalesce(F.sum(matched * F.col("cascade_len")), F.lit(0)).alias("observations"))


def daily_metrics_of(sums: DataFrame) -> DataFrame:
    """Events, matched clicks, mean click position and cascade CTR from daily sums."""
    matched = F.col("matched").cast("double")
    return sums.select(
        "event_date", "events", "matched",
        F.try_divide(F.col("position_sum").cast("double"), matched).alias("avg_click_position"),
        (F.lit(100.0) * F.try_divide(matched, F.col("observations").cast("double"))).alias("ctr"))


def histogram_quantiles(df: DataFrame, value_col: str, weight_col: str,
                        qs: tuple[float, ...]) -> DataFrame:
    """Exact weighted quantiles of a small-domain integer column.

    Values are first counted per distinct value (positions are bounded by
    the slate length), then the cumulative histogram answers every ``q``:
    the smallest value whose cumulative weight reaches ``q * n``.
    """
    h = df.groupBy(F.col(value_col).alias("v")).agg(F.sum(weight_col).alias("w"))
    cum = h.withColumn("cw", F.sum("w").over(
        Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    cum = cum.withColumn("n", F.sum("w").over(Window.partitionBy()))
    qdf = cum.select("v", "cw", "n", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    return (qdf.where(F.col("cw") >= F.col("q") * F.col("n"))
            .groupBy("q").agg(F.min("v").cast("int").alias("position")))


def alpha_sweep(rankings: DataFrame, users: DataFrame, models: DataFrame,
                cfg: BanditConfig, alphas: tuple[float, ...]) -> DataFrame:
    """Per alpha: customers whose order differs from alpha 1, mean move, unscored tops.

    Scores are computed once; each alpha is one more window over the same
    customer partitioning.
    """
    scored = SC.scored_candidates(rankings, users, models, cfg, alpha=1.0)
    spread = F.col("uncertainty")  # alpha 1, so this is sqrt(x' A^-1 x)
    base = scored.select("customerId", "position", "productCode", "raw_score",
                         spread.alias("spread"))
    ranked = base
    for i, a in enumerate(alphas):
        ranked = ranked.withColumn(f"_s{i}", F.col("raw_score") + F.lit(float(a)) * F.col("spread"))
        ranked = S.rank_within_slates(ranked, f"_s{i}", cfg.score_decimals, out_col=f"_p{i}")
    ref = alphas.index(1.0)
    rows = ranked.select("customerId", "position", F.explode(F.array(*[
        F.struct(F.lit(float(a)).alias("alpha"), F.col(f"_p{i}").alias("new_position"),
                 F.col(f"_p{ref}").alias("ref_position"), F.col(f"_s{i}").alias("score"))
        for i, a in enumerate(alphas)])).alias("r")).select("customerId", "position", "r.*")
    per_customer = rows.groupBy("alpha", "customerId").agg(
        F.max((F.col("new_position") != F.col("ref_position")).cast("int")).alias("changed"),
        F.sum(F.abs(F.col("position") - F.col("new_position"))).alias("moves"),
        F.count("*").alias("entries"),
        F.max(F.when((F.col("new_position") == 1) & F.col("score").isNull(), 1)
              .otherwise(0)).alias("top_unscored"))
    return per_customer.groupBy("alpha").agg(
        F.sum("changed").cast("bigint").alias("changed_users"),
        F.try_divide(F.sum("moves").cast("double"), F.sum("entries").cast("double"))
        .alias("avg_rank_change"),
        F.sum("top_unscored").cast("bigint").alias("top_unscored"))


def holdout_auc(t, cfg: BanditConfig, holdout_start) -> DataFrame:
    """Train on events before ``holdout_start``; AUC of raw scores on later events.

    Test observations are the examined entries of the later events on the
    stored slates, weighted (``clicked`` positives, ``examined - clicked``
    negatives), scored with the trained models.
    """
    from slateflow.operators import evaluation as EV
    events = FB.distinct_events(t.clicks)
    cut = F.lit(holdout_start).cast("timestamp")
    train = events.where(F.col("event_time") < cut)
    test = events.where(F.col("event_time") >= cut)
    trained = learn(train, t.rankings, t.users, t.models, cfg, events=train).models
    _, _, test_obs, _ = learn_from_pairs(click_pairs(test), t.rankings, t.users, t.models, cfg)
    prepared = SC.prepare_models(trained, cfg).drop(*cfg.product_features)
    scored = SC.score(test_obs.drop("updatable").join(prepared, "productCode", "left"), cfg)
    scored = scored.withColumn("negatives", F.col("examined") - F.col("clicked"))
    return EV.weighted_auc(scored, "raw_score", "clicked", "negatives")


def stage_counts(spark, folder: str, t, cfg: BanditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Row counts at the stages of one re-rank-then-learn round.

    The round is run and committed in ``folder``; the counts are taken from the
    tables that it wrote, so the click log is read once.
    """
    out = run_round(spark, folder, t.rankings, t.users, t.models,
                    FB.distinct_events(t.clicks, "user_id", "item_id"), cfg)
    pairs, ranked = out["pairs"], out["ranked"]
    active = pairs.select(F.col("user_id").alias("customerId")).distinct()
    positions = S.first_positions(ranked.select(
        "customerId", F.col("new_position").alias("position"), "productCode"))
    creditable = pairs.where(F.col("item_id").isNotNull())
    matched = FB.locate_events(creditable, positions)
    old, new = t.models.alias("o"), out["models"].alias("n")
    changed = new.join(old, "productCode").where("n.A_I != o.A_I OR n.b_i != o.b_i")
    counts = {}
    for part in (
        ranked.agg(F.count("*").alias("entries"), F.count_distinct("customerId").alias("ranked_users")),
        S.restrict_to_active(t.users, active).agg(F.count("*").alias("active_user_features")),
        t.models.agg(F.count("*").alias("models")),
        creditable.agg(F.sum("clicks").alias("clicks")),
        # a click examines every entry down to its own
        matched.agg(F.sum("clicks").alias("matched_clicks"),
                    F.sum(F.col("clicks") * F.col("cascade_len")).alias("cascade")),
        out["stats"].agg(F.sum("observations").alias("cascade_with_features")),
        changed.agg(F.count("*").alias("updated_products")),
    ):
        counts |= part.first().asDict()
    entries = counts.pop("entries")
    counts |= dict.fromkeys(("active_candidates", "joined", "ranked_pairs"), entries)
    return spark.createDataFrame([(k, v or 0) for k, v in counts.items()], "stage string, rows bigint")

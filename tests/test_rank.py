"""Models that only look invertible because their stored cells are rounded."""

import random

from pyspark.sql import functions as F

from slateflow.config import DEFAULT_CONFIG as CFG
from slateflow.operators import catalog, feedback, scoring
from slateflow.plans import jobs
from slateflow.sources.tables import Tables


def gram(chance, start, observations):
    """A rounded sum of ``x x'``; the last two features belong to the product and never change."""
    product = [chance.random(), chance.random()]
    cells = [[start * (i == j) for j in range(6)] for i in range(6)]
    for _ in range(observations):
        x = [chance.random() for _ in range(4)] + product
        cells = [[cells[i][j] + x[i] * x[j] for j in range(6)] for i in range(6)]
    return [[round(c, 6) for c in row] for row in cells]


def test_only_models_with_a_start_are_invertible(spark):
    chance = random.Random(4)
    made = [(f"{start}-{n}-{i}", gram(chance, start, n), [1.0] * 6)
            for start in (0.0, 1.0) for n in (1, 3, 6, 40, 5000) for i in range(12)]
    models = spark.createDataFrame(made, "productCode string, A_I array<array<double>>, b_i array<double>")
    for code, invertible in scoring.model_checks(models, CFG).select("productCode", "invertible").collect():
        assert invertible == code.startswith("1"), code


def test_zero_models_stay_neutral_after_new_features_and_learning(spark, data_root):
    t = Tables.load(spark, f"{data_root}/sf0.01")
    models = t.models
    zero = models.where(F.expr("forall(flatten(A_I), x -> x = 0)")).select("productCode")
    zero = [r.productCode for r in zero.collect()]
    events = feedback.distinct_events(t.clicks, "user_id", "item_id", "event_time")
    models = catalog.with_features(models, catalog.product_activity(events, t.catalog), CFG)
    learned = jobs.learn(t.clicks, t.rankings, t.users, models).models
    ranked = jobs.rerank(t.rankings, t.users, learned).ranked.where(F.col("productCode").isin(zero))
    scores = ranked.select("ucb_score").dropna().collect()
    assert zero and scores and {r.ucb_score for r in scores} == {0.0}

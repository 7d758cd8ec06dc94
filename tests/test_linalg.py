"""Arithmetic written out for many rows gives the same bits as the functions it stands for."""

import random

from pyspark.sql import functions as F

from slateflow.functions import linalg as L
from slateflow.plans import queries as Q


def test_rounding_in_plain_arithmetic_equals_round(spark):
    chance = random.Random(5)
    values = [n * 5e-7 for n in range(-2000, 2000)]  # every other one is a tie
    values += [round(chance.uniform(-9, 9), 7) for _ in range(2000)]
    values += [chance.uniform(-1, 1) * 10 ** chance.randint(-9, 18) for _ in range(2000)]
    values += [None, float("nan"), float("inf"), -float("inf"), -0.0, -1e-9, 999999.9999995, 1e300]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert rows.where(~F.expr(L.rounded("v", 6)).eqNullSafe(F.round("v", 6))).collect() == []


def test_updated_matrices_equal_the_general_form_and_need_no_lambdas(spark, data_root):
    chance = random.Random(6)
    made = [([[chance.uniform(-9, 9000) for _ in range(6)] for _ in range(6)],
             [round(chance.random(), 3) for _ in range(6)]) for _ in range(300)]
    rows = spark.createDataFrame(made, "m array<array<double>>, x array<double>")
    general = F.expr(L.round_matrix(L.add_matrices("m", L.outer("x")), 6))
    assert rows.where(F.expr(L.add_outer_rounded("m", "x", 6, 6)) != general).collect() == []
    updates = Q.observation_model_updates(spark, f"{data_root}/sf0.001").select("A_new")
    plan = updates._jdf.queryExecution().optimizedPlan()
    assert "zip_with" not in plan.expressions().mkString()

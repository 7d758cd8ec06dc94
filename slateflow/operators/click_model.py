"""A click model that separates a product's appeal from the position it was shown at.

A product with appeal ``a`` at a position that is looked at with probability
``e`` is clicked with probability ``e * a``. Both are fitted by expectation
maximisation over counts per product and position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slateflow.sources import state

#: Rounds between two writes of the appeals. In between they are computed from the last ones written.
ROUNDS_PER_WRITE = 10


def counts_by_place(shown: DataFrame, credited: DataFrame) -> DataFrame:
    """Impressions, and how many of them were clicked, per product and position."""
    clicked = lambda rows, n: rows.select("impression_id", "position", "productCode", F.lit(n).alias("clicked"))
    return (clicked(shown, 0).unionByName(clicked(credited, 1))
            .groupBy("impression_id", "position", "productCode").agg(F.max("clicked").alias("clicked"))
            .groupBy("position", "productCode")
            .agg(F.count("*").alias("impressions"), F.sum("clicked").alias("clicked")))


def _appeal(history: list[list[float]]) -> str:
    """SQL for the appeal after one round for each list of looks in ``history``."""
    if not history:
        return "appeal"
    looks = "array(" + ", ".join("array(" + ", ".join(f"{e!r}D" for e in round_) + ")" for round_ in history) + ")"
    missed = "m.n * a * (1 - get(e, m.at)) / (1 - get(e, m.at) * a)"
    return (f"aggregate({looks}, appeal, (a, e) -> "
            f"(clicked + aggregate(missed, 0D, (s, m) -> s + {missed})) / impressions)")


def fit(counts: DataFrame, folder: str, rounds: int = 50, start: float = 0.5) -> DataFrame:
    """The chance of being looked at per position, and the appeal per product.

    ``counts`` is ``counts_by_place``. Every round computes all values anew from
    those of the round before. Only the values of positions pass through the
    driver, as many as the longest display has places. Appeals stay
    distributed, and are written to ``folder`` every few rounds.
    """
    spark = counts.sparkSession
    counts = state.write_table(counts, f"{folder}/counts")
    places = counts.groupBy("position").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicked").alias("clicked")).orderBy("position").collect()
    schema = "kind string, item string, impressions bigint, clicked bigint, value double"
    if not places:
        return spark.createDataFrame([], schema)
    at = F.array_position(F.array(*[F.lit(p.position) for p in places]), F.col("position")) - 1
    missed = F.col("impressions") - F.col("clicked")
    products = counts.groupBy("productCode").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicked").alias("clicked"),
        F.collect_list(F.when(missed > 0, F.struct(at.cast("int").alias("at"), missed.alias("n")))).alias("missed"),
        F.lit(start).alias("appeal"))
    products = state.write_table(products, f"{folder}/appeal-0")

    looks, history = [start] * len(places), []
    for done in range(1, rounds + 1):
        now = products.select(F.expr(_appeal(history)).alias("a"), F.explode("missed").alias("m"))
        look = f"get(array({', '.join(f'{e!r}D' for e in looks)}), m.at)"
        unseen = dict(now.groupBy("m.at").agg(
            F.expr(f"sum(m.n * {look} * (1 - a) / (1 - {look} * a))")).collect())
        history.append(looks)
        looks = [(p.clicked + unseen.get(i, 0.0)) / p.impressions for i, p in enumerate(places)]
        if len(history) == ROUNDS_PER_WRITE or done == rounds:
            products = state.write_table(products.withColumn("appeal", F.expr(_appeal(history))),
                                         f"{folder}/appeal-{done}")
            history = []
    positions = spark.createDataFrame(
        [("position", str(p.position), p.impressions, p.clicked, e) for p, e in zip(places, looks, strict=True)], schema)
    return positions.unionAll(products.select(
        F.lit("product"), "productCode", "impressions", "clicked", "appeal"))

"""Slates: one customer's ordered product list, stored as ``map<int,string>``.

Operators work on long-form *candidates* (customerId, position, productCode)
and use the map only at the table boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def explode_rankings(rankings: DataFrame) -> DataFrame:
    """One row per map entry; null and empty maps give no rows."""
    return rankings.select(
        "customerId",
        F.explode("product_rankings").alias("position", "productCode"),
    )


def active_users(clicks: DataFrame) -> DataFrame:
    """Distinct non-null ``user_id`` values, renamed ``customerId``."""
    return (clicks.where(F.col("user_id").isNotNull())
            .select(F.col("user_id").alias("customerId")).distinct())


def restrict_to_active(df: DataFrame, active: DataFrame) -> DataFrame:
    """Rows of customers present in ``active`` (a semi join: never duplicates rows)."""
    return df.join(active, "customerId", "left_semi")


def slates_holding(rankings: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct ``customerId`` of the slates that hold any of ``products(productCode)``."""
    held = explode_rankings(rankings).join(products, "productCode", "left_semi")
    return held.select("customerId").distinct()


def slate_slice(candidates: DataFrame, start: int, end: int) -> DataFrame:
    """Entries whose stored position lies in ``[start, end]``."""
    return candidates.where(F.col("position").between(start, end))


def first_positions(candidates: DataFrame) -> DataFrame:
    """Per (customer, product): the smallest position and the cascade length there.

    ``cascade_len`` is the number of entries with a non-null product at or
    above that position, i.e. how many observations a click there yields.
    The window runs within one customer's slate, whose size is bounded by the
    stored map row.
    """
    w = (Window.partitionBy("customerId").orderBy("position")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = candidates.withColumn(
        "cascade_len", F.count("productCode").over(w))
    return (ranked.where(F.col("productCode").isNotNull())
            .groupBy("customerId", "productCode")
            .agg(F.min(F.struct("position", "cascade_len")).alias("first"))
            .select("customerId", "productCode",
                    F.col("first.position").alias("position"),
                    F.col("first.cascade_len").alias("cascade_len")))


def rank_within_slates(scored: DataFrame, score_col: str, decimals: int,
                       out_col: str = "new_position") -> DataFrame:
    """Number each customer's entries 1..n by score, best first.

    Scores are compared after rounding to ``decimals``; equal scores keep
    their stored order, and unscored entries go last in stored order.
    """
    w = Window.partitionBy("customerId").orderBy(
        F.round(F.col(score_col), decimals).desc_nulls_last(), F.col("position").asc())
    return scored.withColumn(out_col, F.row_number().over(w).cast("int"))


def pack_rankings(ranked: DataFrame, position_col: str = "new_position") -> DataFrame:
    """Collect each customer's (position, product) entries back into a map.

    Collecting structs keeps a null product paired with its position.
    """
    return ranked.groupBy("customerId").agg(
        F.map_from_entries(F.array_sort(F.collect_list(
            F.struct(F.col(position_col).cast("int"), F.col("productCode"))))
        ).alias("product_rankings"))


def upsert_rankings(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge by customer: an update replaces the whole map, others stay as stored.

    Customers only in ``updates`` are inserted.
    """
    u = updates.select("customerId", F.col("product_rankings").alias("_new"))
    return (stored.join(u, "customerId", "full_outer")
            .select("customerId",
                    F.when(F.col("_new").isNotNull(), F.col("_new"))
                    .otherwise(F.col("product_rankings")).alias("product_rankings")))


def renumbered(candidates: DataFrame, out_col: str = "stored_rank") -> DataFrame:
    """Stored order renumbered 1..n, so gaps in the keys do not count as rank."""
    w = Window.partitionBy("customerId").orderBy("position")
    return candidates.withColumn(out_col, F.row_number().over(w).cast("int"))

"""Product features from the click log, repaired slates and first slates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slateflow.config import BanditConfig
from slateflow.functions.dates import utc_date
from slateflow.functions.linalg import upper_pairs
from slateflow.operators import slates as S


def product_activity(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog product: how often it was added, and with how many others.

    A basket is what one customer added on one UTC day. A product's pairings are
    the other products in its baskets, so each basket needs only its size: no
    pair of products is ever built. A customer's day is counted per product
    first, so a hot customer costs one row per product and day.

    Both features are shares of the largest value, 0 where that is 0.
    """
    known = events.withColumnRenamed("item_id", "productCode").join(
        catalog.select("productCode"), "productCode", "left_semi")
    day = utc_date("event_time").alias("day")
    per_day = known.groupBy("productCode", "user_id", day).agg(F.count("*").alias("adds"))
    adds = per_day.groupBy("productCode").agg(F.sum("adds").alias("adds"))
    baskets = per_day.where("user_id IS NOT NULL AND day IS NOT NULL")
    sizes = baskets.groupBy("user_id", "day").agg((F.count("*") - 1).alias("others"))
    pairings = (baskets.join(sizes, ["user_id", "day"])
                .groupBy("productCode").agg(F.sum("others").alias("pairings")))
    rows = (catalog.select("productCode").join(adds, "productCode", "left")
            .join(pairings, "productCode", "left").na.fill(0))
    largest = rows.agg(F.max("adds").alias("most_adds"), F.max("pairings").alias("most_pairings"))
    share = lambda n, most: F.coalesce(F.try_divide(F.col(n).cast("double"), F.col(most).cast("double")), F.lit(0.0))
    # one row beside every product, not a join of two tables that grow
    return rows.join(F.broadcast(largest)).select(
        "productCode", "adds", "pairings", share("adds", "most_adds").alias("norm_global_popularity"),
        share("pairings", "most_pairings").alias("norm_co_occurrence"))


def with_features(models: DataFrame, features: DataFrame, cfg: BanditConfig) -> DataFrame:
    """Models with new product features; A and b, and products without features, stay."""
    new = features.select("productCode", F.struct(*cfg.product_features).alias("new"))
    return models.join(new, "productCode", "left").select("productCode", *[
        F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c)
        for c in cfg.product_features], "A_I", "b_i")


def checked_entries(rankings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Slate entries with the ``reason`` to remove them, or null."""
    known = catalog.select("productCode", F.lit(True).alias("known"))
    first = Window.partitionBy("customerId", "productCode").orderBy("position")
    return (S.explode_rankings(rankings).join(known, "productCode", "left")
            .withColumn("nth", F.row_number().over(first))
            .select("customerId", "position", "productCode",
                    F.when(F.col("productCode").isNull(), "null_product")
                    .when(F.col("known").isNull(), "unknown_product")
                    .when(F.col("nth") > 1, "repeated_product").alias("reason")))


def repaired_slates(rankings: DataFrame, entries: DataFrame) -> DataFrame:
    """Every slate without its removed entries, renumbered from 1; null maps stay null."""
    kept = F.when(F.col("reason").isNull(), F.struct("position", "productCode"))
    slates = entries.groupBy("customerId").agg(
        F.array_sort(F.collect_list(kept)).alias("kept"), F.count("reason").cast("int").alias("removed"))
    renumbered = F.map_from_entries(F.transform(
        "kept", lambda e, i: F.struct((i + 1).cast("int"), e["productCode"])))
    return rankings.join(slates, "customerId", "left").select(
        "customerId", F.when(F.col("kept").isNull(), F.col("product_rankings")).otherwise(renumbered)
        .alias("product_rankings"), F.coalesce("removed", F.lit(0)).alias("removed"))


#: Products in one stored file. A task holds one file's scores for 256 users at a time.
PRODUCT_BLOCK = 8192


def _stored_products(prepared: DataFrame, cfg: BanditConfig, folder: str, block: int) -> list[str]:
    """Write the products as files of ``block`` rows, and return their paths by product code."""
    empty = lambda n: F.array(*[F.lit(0.0)] * n)
    rows = prepared.select(
        "productCode", F.array(*cfg.product_features).alias("features"), "model_ok",
        F.when(F.col("model_ok"), F.col("theta")).otherwise(empty(cfg.d)).alias("theta"),
        F.when(F.col("model_ok"), F.col("spread_weights")).otherwise(empty(len(upper_pairs(cfg.d)))).alias("weights"))
    rows.orderBy("productCode").write.mode("overwrite").option("maxRecordsPerFile", block).parquet(folder)
    files = prepared.sparkSession.read.parquet(folder).groupBy(F.col("_metadata.file_path").alias("path"))
    return [r.path for r in files.agg(F.min("productCode").alias("first")).orderBy("first").collect()]


def _best_of(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's ``k`` highest scores, best first; the first column wins a tie."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    above, ties = scores > least, scores == least
    kept = above | (ties & (np.cumsum(ties, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    columns = np.nonzero(kept)[1].reshape(len(scores), k)
    order = np.argsort(-np.take_along_axis(scores, columns, axis=1), axis=1, kind="stable")
    return np.take_along_axis(columns, order, axis=1)


def best_products(users: DataFrame, prepared: DataFrame, cfg: BanditConfig, folder: str,
                  block: int = PRODUCT_BLOCK) -> DataFrame:
    """The products with the highest upper-confidence score for each user, from the whole catalog.

    ``users`` have complete features, how many products are ``wanted`` and an array
    of ``excluded`` product codes. Ties go by product code. Products are written
    to ``folder``, which must be shared: a task reads them file by file and keeps
    the best so far, so neither the driver nor a task ever holds the catalog.
    """
    files, pairs, n_users = _stored_products(prepared, cfg, folder, block), upper_pairs(cfg.d), len(cfg.user_features)

    def scores_of(own: np.ndarray, products: pa.Table) -> np.ndarray:
        matrix = lambda name: products[name].combine_chunks().flatten().to_numpy().reshape(len(products), -1)
        features, theta, weights = matrix("features"), matrix("theta"), matrix("weights")
        x = [own[:, i, None] if i < n_users else features[None, :, i - n_users] for i in range(cfg.d)]
        raw = sum(x[i] * theta[:, i] for i in range(cfg.d))
        spread = sum(weights[:, n] * (x[i] * x[j]) for n, (i, j) in enumerate(pairs))
        return raw + cfg.alpha * np.sqrt(np.maximum(spread, 0))  # an unusable model has zeros only

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, k = batch[list(cfg.user_features)].to_numpy(float), int(batch["wanted"].max())
            best, codes = np.empty((len(batch), 0)), np.empty((len(batch), 0), object)
            for path in files:
                store, local = fs.FileSystem.from_uri(path)
                products = parquet.read_table(local, filesystem=store)
                names = products["productCode"].to_numpy()
                column = {name: i for i, name in enumerate(names)}
                parts = []
                for first in range(0, len(batch), 256):
                    ucb = scores_of(own[first:first + 256], products)
                    for row, excluded in enumerate(batch["excluded"].iloc[first:first + 256]):
                        ucb[row, [column[code] for code in excluded if code in column]] = -np.inf
                    top = _best_of(np.round(ucb, cfg.score_decimals), k)
                    parts.append((np.take_along_axis(ucb, top, axis=1), names[top]))
                # products seen before come first by code, so they win ties here too
                best = np.hstack([best, np.vstack([p[0] for p in parts])])
                codes = np.hstack([codes, np.vstack([p[1] for p in parts])])
                top = _best_of(np.round(best, cfg.score_decimals), k)
                best, codes = np.take_along_axis(best, top, axis=1), np.take_along_axis(codes, top, axis=1)
            found = (np.arange(best.shape[1]) < batch["wanted"].to_numpy()[:, None]) & (best > -np.inf)
            user, place = np.nonzero(found)
            yield pd.DataFrame({"customerId": batch["customerId"].to_numpy()[user], "position": place + 1,
                                "productCode": codes[found], "ucb_score": best[found]})

    return users.select("customerId", *cfg.user_features, "wanted", "excluded").mapInPandas(
        score, "customerId string, position int, productCode string, ucb_score double")

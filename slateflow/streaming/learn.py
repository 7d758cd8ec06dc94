"""Streaming model learning: product models kept current as clicks arrive.

Slates and user features are held fixed. Each micro-batch turns its new
events into per-product sufficient statistics, adds them to the previous
batch's running statistics and writes both the statistics and the models
into the batch's folder. Because the update is a sum, the final models do
not depend on batch boundaries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slateflow.config import BanditConfig
from slateflow.operators import learning as LR
from slateflow.operators import slates as S
from slateflow.plans import jobs
from slateflow.sources import state
from slateflow.streaming import common


def start(spark: SparkSession, source: str, rankings: DataFrame, users: DataFrame,
          models: DataFrame, folder: str, cfg: BanditConfig,
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    out = f"{folder}/versions"
    positions = state.publish(spark, f"{folder}/slates", positions=S.first_positions(
        S.explode_rankings(rankings)))["positions"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = common.batch_folder(out, batch_id)
        events = common.new_events(spark, batch, target)
        if events is None:
            return
        _, _, _, stats = jobs.learn_from_pairs(jobs.click_pairs(events), rankings, users,
                                               models, cfg, positions)
        prev = common.latest_before(batch_id)
        if prev is not None:
            stats = LR.add_stats(
                state.read_table(spark, f"{common.batch_folder(out, prev)}/stats"), stats)
        stats = state.write_table(stats, f"{target}/stats")
        state.write_table(LR.apply_stats(models, stats, cfg), f"{target}/models")
        state.commit(spark, target)

    return (common.click_stream(spark, source, max_files_per_trigger).writeStream
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True).start())


def current_models(spark: SparkSession, folder: str, models: DataFrame) -> DataFrame:
    """The models of the latest committed batch (the stored models before any)."""
    out = f"{folder}/versions"
    done = common.committed_batches(spark, out)
    if not done:
        return models
    return state.read_table(spark, f"{common.batch_folder(out, done[-1])}/models")

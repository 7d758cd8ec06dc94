"""Continuous rounds: rankings and models kept current as clicks stream in.

Each micro-batch of newly delivered events is one round: the round starts
from the rankings and models committed by the previous micro-batch (the
stored tables for the first), re-ranks the customers who clicked, learns
from their clicks and commits rankings, models and metrics into the batch's
folder. A restarted stream replays an uncommitted batch from its checkpoint
and skips committed ones, so no click is credited twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slateflow.config import BanditConfig
from slateflow.plans import jobs
from slateflow.sources import state
from slateflow.streaming import common


def _state_after(spark: SparkSession, out: str, batches: range, rankings: DataFrame,
                 models: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rankings and models after the committed ``batches`` (the stored ones before any).

    Only the last few matter, since one of them wrote the whole rankings table.
    """
    folders = [common.batch_folder(out, b) for b in batches[-jobs.WHOLE_EVERY:]]
    if folders:
        models = state.read_table(spark, f"{folders[-1]}/models")
    return jobs.slates_after(spark, folders, rankings), models


def start(spark: SparkSession, source: str, rankings: DataFrame, users: DataFrame,
          models: DataFrame, folder: str, cfg: BanditConfig, attribution: str = "reranked",
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the rounds stream (``availableNow``) with its checkpoint under ``folder``."""
    out = f"{folder}/rounds"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = common.batch_folder(out, batch_id)
        events = common.new_events(spark, batch, target)
        if events is None:
            return
        r, m = _state_after(spark, out, range(batch_id), rankings, models)
        jobs.run_round(spark, target, r, users, m, events, cfg, attribution=attribution,
                       whole=(batch_id + 1) % jobs.WHOLE_EVERY == 0)

    return (common.click_stream(spark, source, max_files_per_trigger).writeStream
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True).start())


def current_state(spark: SparkSession, folder: str, rankings: DataFrame,
                  models: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rankings and models of the latest committed round (the stored ones before any)."""
    out = f"{folder}/rounds"
    return _state_after(spark, out, common.committed_batches(spark, out), rankings, models)


def round_metrics(spark: SparkSession, folder: str) -> DataFrame | None:
    """One metrics row per committed round, with its micro-batch id."""
    out = f"{folder}/rounds"
    folders = [common.batch_folder(out, b) for b in common.committed_batches(spark, out)]
    if not folders:
        return None
    found = state.read_across(spark, folders, "metrics", jobs.ROUND_METRICS)
    batch_id = F.regexp_extract("folder", r"\d+$", 0).cast("bigint").alias("batch_id")
    return found.select(batch_id, "*").drop("folder")

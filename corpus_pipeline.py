"""From crawled documents to token files, in five stages.

Every stage works on all that the one before kept, and returns whole documents,
except the last, which reports where each document's tokens are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slateflow.llm.decontaminate import drop_contaminated
from slateflow.llm.line_quality import THRESHOLD, held_out, quality_score, train
from slateflow.llm.mixing import mix_sources
from slateflow.llm.queries import default_tokenizer
from slateflow.llm.simhash import drop_near_duplicates
from slateflow.llm.storage import read_table, stored
from slateflow.llm.token_planes import tokenize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines read like tables, noise or repetition."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return docs.where(quality_score(F.col("text"), train(docs, labels)) >= THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that give away benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, so that large ones weigh less.

    ``order`` is each copy's place in the mix.
    """
    return mix_sources(docs).select("doc.*", F.struct("block", "place").alias("order"))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the order of the mix and report what they hold."""
    return tokenize(docs, default_tokenizer(), order_col="order")


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", balance_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)

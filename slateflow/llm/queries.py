"""The text operators applied to whole tables, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slateflow.llm import decontaminate as D
from slateflow.llm import toxicity as T
from slateflow.llm.exact_dedup import exact_duplicates
from slateflow.llm.line_quality import THRESHOLD, held_out, quality_score, train
from slateflow.llm.lm_scoring import score_texts
from slateflow.llm.mixing import mix_sources
from slateflow.llm.simhash import near_duplicates
from slateflow.llm.storage import read_table
from slateflow.llm.suffix_dedup import remove_repeats
from slateflow.llm.token_planes import tokenize
from slateflow.llm.url_filter import filter_urls
from slateflow.llm.warc_zip import archive_pages, read_archives
from slateflow.session import new_state_dir

#: Sites and sections that an editor has accepted or rejected.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}
#: The pages carry no crawl time, so their records get this one.
ARCHIVE_DATE = "1970-01-01T00:00:00Z"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def deduplicate_exactly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    found = D.decontaminate(read_table(spark, tables_dir, "documents"),
                            read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("items").cast("bigint").alias("n_items"),
                        D.items_digest(F.col("items")).alias("items_sha256"),
                        "contaminated", "spans")


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl every page's URL."""
    return filter_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def archive_and_read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in the web archives written from the pages."""
    archives = archive_pages(read_table(spark, tables_dir, "pages"),
                             new_state_dir(spark, "archives"), ARCHIVE_DATE)
    return read_archives(archives)


def write_and_read_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's token ids lie in the files written from the documents."""
    return tokenize(read_table(spark, tables_dir, "documents"), default_tokenizer())


def mix_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document goes in a mix that repeats no source more than twice."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return mixed.select("doc.doc_id", "source", "n_tokens", "pass", "block", "place")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    return score_texts(read_table(spark, tables_dir, "documents"))


def rate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels.

    A document without an id is not held out.
    """
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    fold = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    scored = docs.select("doc_id", fold.alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def rate_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    scored = docs.select("doc_id", fold.alias("held_out"),
                         T.toxicity(F.col("text"), T.train(docs, labels.where(~fold))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= T.THRESHOLD).cast("int"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occurred before."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))

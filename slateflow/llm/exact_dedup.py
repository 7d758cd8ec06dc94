"""Exact duplicates of texts, ignoring ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per input row, naming the row that stays for its text.

    Texts are equal when they are identical once ASCII white space is
    deleted. Rows are grouped by the 128-bit MD5 of that text and, inside a
    group, by the text itself, so two texts that share a hash stay apart. Of
    equal texts the longest original stays, then the smallest id.

    The text crosses the network once, after each task has already merged its
    own copies, so a text that fills a third of the table costs one row per
    task. Members are then matched to their group by digests alone.

    A null text counts as empty. Rows that repeat the id that stays are all
    kept. A row with a null id stays only if no row with an id has its text
    at its length. An empty table gives an empty result; other columns are
    never read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("raw"))
    rows = rows.select("id", F.length(F.coalesce("raw", F.lit(""))).alias("chars"),
                       without_space(F.col("raw")).alias("body"))
    rows = rows.withColumns({"hash": F.unhex(F.md5("body")), "sha": F.sha2("body", 256)})
    groups = (
        rows.groupBy("hash", "body")
        .agg(F.max(F.struct("chars", (-F.col("id")).alias("minus_id"))).alias("best"),
             F.count("*").alias("group_size"), F.first("sha").alias("sha"))
        .select("hash", "sha", "group_size", (-F.col("best.minus_id")).alias("keep_id"))
    )
    return (
        rows.select("id", "hash", "sha").join(groups, ["hash", "sha"])
        .select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                F.col("sha").alias("text_sha256"))
    )

"""Mix sources to tempered target weights.

A source with ``n`` tokens gets a weight proportional to ``n ** exponent``. An
exponent of 1 keeps the natural mix; smaller ones raise small sources and so
repeat them more often. The exponent is found by bisection, and the weights are
then realised document by document: each source is cut into random blocks, and
every pass over a source takes its blocks in another order, until the source's
share of the token budget is used up.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slateflow.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Tokens in one shuffled block of a source with all tokens; smaller sources have smaller blocks.
SHUFFLE_TOKENS = 1 << 20
#: Tokens in one block of the mixed output.
OUTPUT_TOKENS = 1 << 20
#: Each job halves the bracket of the exponent this often; so many jobs run.
HALVINGS, JOBS = 5, 6


@dataclass(frozen=True)
class Mix:
    """Weights ``n ** exponent / norm`` that share out ``budget`` tokens."""

    exponent: float
    norm: float
    budget: float

    def quota(self, tokens: Column) -> Column:
        """Tokens that a source of this size contributes."""
        return F.lit(self.budget / self.norm) * F.pow(tokens.cast("double"), F.lit(self.exponent))


def word_count(text: Column) -> Column:
    """Words of a text; a text without any counts as one token."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)), F.lit(1)).cast("bigint")


def temper(sizes: DataFrame, max_repeats: float | None, least_entropy: float | None,
           budget: float | None) -> Mix:
    """Bisect the exponent for ``sizes(tokens)``, one row per source.

    With ``max_repeats`` it is the smallest exponent, so the most even mix, at
    which no source is repeated more often. With ``least_entropy`` (in bits) it
    is the largest one, so the most natural mix, that is at least so even.
    Without a budget, the mix is as long as it must be to use every document once.
    """
    n = F.col("tokens").cast("double")
    low, high = 0.0, 1.0

    def measure(exponents: list[float]) -> list[tuple[Mix, bool]]:
        sums = [c for e in exponents for c in (F.sum(F.pow(n, F.lit(e))), F.sum(F.pow(n, F.lit(e)) * F.log2(n)))]
        least, most, *found = sizes.agg(F.min(n), F.max(n), *sums).first()
        out = []
        for e, norm, weighted in zip(exponents, found[::2], found[1::2], strict=True):
            tokens = budget or norm * most ** (1 - e)
            mix = Mix(e, norm, tokens)
            even = log2(norm) - e * weighted / norm
            fits = (tokens / norm * least ** (e - 1) <= max_repeats if least_entropy is None
                    else even < least_entropy)
            out.append((mix, fits))
        return out

    for _ in range(JOBS):
        step = (high - low) / 2 ** HALVINGS
        tried = measure([low + i * step for i in range(1, 2 ** HALVINGS)])
        high = min([m.exponent for m, fits in tried if fits], default=high)
        low = max([m.exponent for m, fits in tried if not fits and m.exponent < high], default=low)
    return measure([high if least_entropy is None else low])[0][0]


def mix_sources(docs: DataFrame, carry: list[str] | None = None, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", max_repeats: float = 2.0,
                least_entropy: float | None = None, budget: float | None = None,
                seed: int = 7) -> DataFrame:
    """One row for each time that a document is used.

    Returns ``doc`` (a struct of the ``carry`` columns, by default all),
    ``source``, ``n_tokens``, ``pass`` (0 for the first use), ``block`` of the
    output and ``place``, a random number to order a block's documents by. Every
    block holds the sources by their weights. Without a ``budget`` every
    document is used at least once.

    The documents are shuffled once, by source and random block, so a source
    with most of the rows is spread over many tasks. Only built-in functions run.

    A null source counts as the source named "". A text without words counts as
    one token. Equal rows are used separately. An empty table gives an empty result.
    """
    rows = docs.select(F.struct(*[docs[c] for c in carry or docs.columns]).alias("doc"),
                       F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                       word_count(F.col(text_col)).alias("n_tokens"),
                       F.xxhash64(F.col(id_col), F.lit(seed)).alias("random"))
    total = rows.agg(F.sum("n_tokens")).first()[0] or 1
    bucket = F.pmod("random", F.lit(ceil(total / SHUFFLE_TOKENS))).alias("bucket")
    buckets = stored(rows.groupBy("source", bucket).agg(F.sum("n_tokens").alias("size")), "mix-buckets")
    sizes = buckets.groupBy("source").agg(F.sum("size").alias("tokens"))
    if not buckets.isEmpty():
        mix = temper(sizes, max_repeats, least_entropy, budget)
    else:
        mix = Mix(1.0, 1.0, 1.0)

    # where each pass over a source reaches each of its blocks
    turns = F.explode(F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("tokens")).cast("int") - 1)).alias("pass")
    passes = (buckets.join(sizes.withColumn("quota", F.round(mix.quota(F.col("tokens")))), "source")
              .select("*", turns))
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64("bucket", "pass"), "bucket")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    passes = passes.withColumn("start", F.col("pass") * F.col("tokens") + before)
    starts = passes.groupBy("source", "bucket").agg(
        F.first("quota").alias("quota"), F.collect_list(F.struct("pass", "start")).alias("passes"))

    inside = Window.partitionBy("source", "bucket").orderBy("random").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.withColumn("bucket", bucket)
              .withColumn("before", F.sum("n_tokens").over(inside) - F.col("n_tokens"))
              .join(starts, ["source", "bucket"])
              .withColumn("use", F.explode("passes"))
              .withColumn("at", F.col("use.start") + F.col("before"))
              .where("at < quota"))
    blocks = F.lit(ceil(mix.budget / OUTPUT_TOKENS))
    return placed.select("doc", "source", "n_tokens", F.col("use.pass").alias("pass"),
                         F.floor(F.col("at") / F.col("quota") * blocks).alias("block"),
                         F.xxhash64("random", "use.pass").alias("place"))

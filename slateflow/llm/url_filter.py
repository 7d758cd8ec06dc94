"""Accept or reject URLs by host and path rules, else by character models.

URLs that a rule decides train two variable-order Markov models, one for
accepted and one for rejected URLs. Any other URL goes to the class under which
it is likelier per character, beyond a threshold set on labelled URLs that the
models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: A symbol is predicted from up to this many symbols before it.
ORDER = 3
#: Characters that URLs may hold; 0 is the start and the end, the last two codes are other ASCII and the rest.
CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789/.-_~?=&%:#+@,;!$'()*[]|"
SYMBOL_BITS = 6
SYMBOLS = np.full(256, 63, np.int64)
SYMBOLS[:128] = 62
SYMBOLS[0] = 0
SYMBOLS[list(CHARACTERS.encode())] = np.arange(1, len(CHARACTERS) + 1)
SYMBOLS[ord("A"):ord("Z") + 1] = np.arange(1, 27)
#: Contexts shorter than ``ORDER`` have their own cells, one for each next symbol.
SHORT_CELLS = 1 << SYMBOL_BITS * ORDER
#: The longest contexts share this many places by their hash, which bounds the model.
PLACE_BITS = 14
CELLS = SHORT_CELLS + (1 << PLACE_BITS + SYMBOL_BITS)

#: One labelled URL in this many calibrates the threshold instead of training.
CALIBRATION_SHARE = 5
#: The threshold is set on a grid of this width, within this distance of zero.
STEP, REACH = 0.01, 5.0

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that covers the URL, or null."""
    def covers(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(covers(r), F.lit(r)) for r in longest_first], F.lit(None).cast("string"))


def contexts(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol behind the ``ORDER`` symbols before it, and the number of symbols per URL.

    The end of a URL counts as a symbol, so no URL is empty.
    """
    texts = [(u or "").encode("utf-8", "surrogatepass").replace(b"\0", b" ") for u in urls.to_pylist()]
    gap = b"\0" * ORDER
    symbols = SYMBOLS[np.frombuffer(gap + gap.join(texts) + gap, np.uint8)]
    cells = np.zeros(len(symbols) - ORDER, np.int64)
    for k in range(ORDER + 1):
        cells = (cells << SYMBOL_BITS) | symbols[k:len(symbols) - ORDER + k]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    starts = np.cumsum(sizes + ORDER - 1) - (sizes + ORDER - 1)
    inside = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return cells[inside], sizes


def cells_of(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the symbols after their shorter and after their longest context."""
    place = (grams >> SYMBOL_BITS) * 0x9E3779B1 % (1 << 32) >> 32 - PLACE_BITS
    return grams % SHORT_CELLS, place << SYMBOL_BITS | grams % (1 << SYMBOL_BITS)


def count_cells(urls: DataFrame) -> np.ndarray:
    """Counts of all cells for ``urls(url, accepted)``, one row per class.

    Each task adds up its own URLs. What reaches the driver is bounded by the
    number of cells, whatever the number of URLs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * CELLS, np.int64)
        for batch in batches:
            grams, sizes = contexts(batch["url"])
            short, long = cells_of(grams)
            accepted = batch["accepted"].to_numpy(zero_copy_only=False).astype(np.int64)
            start = CELLS * np.repeat(accepted, sizes)
            np.add.at(total, start + short, 1)
            np.add.at(total, start + SHORT_CELLS + long, 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": seen, "n": total[seen]})

    counts = np.zeros(2 * CELLS)
    found = urls.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    table = found.toArrow()
    counts[table["cell"].to_numpy()] = table["n"].to_numpy()
    return counts.reshape(2, CELLS)


def smoothed(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A model: probabilities after the shorter contexts, then what the longest add and keep of them.

    Witten-Bell smoothing: a context gives way to the next shorter one by as
    much as it has shown new symbols. The shortest falls back to equal chances.
    """
    size = 1 << SYMBOL_BITS
    model = np.full(size, 1 / size)

    def parts(seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kinds = np.maximum((seen > 0).sum(axis=1, keepdims=True), 1)
        uses = seen.sum(axis=1, keepdims=True) + kinds
        return seen / uses, kinds / uses

    for order in range(ORDER):
        seen, rest = parts(counts[:SHORT_CELLS].reshape(-1, size ** order, size).sum(axis=0))
        model = seen + rest * np.tile(model.reshape(-1, size), (size if order else 1, 1))
    seen, rest = parts(counts[SHORT_CELLS:].reshape(-1, size))
    return tuple(part.astype(np.float32).ravel() for part in (model, seen, rest))


def log_probabilities(grams: np.ndarray, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Natural log of each symbol's probability after its context."""
    short, long = cells_of(grams)
    shorter, seen, rest = model
    return np.log(seen[long] + rest[long >> SYMBOL_BITS] * shorter[short])


def likelihood_difference(url: Column, accepted: tuple, rejected: tuple) -> Column:
    """Mean difference of both models over the URL's symbols: positive if acceptance is likelier."""
    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for urls in batches:
            grams, sizes = contexts(urls)
            gain = (log_probabilities(grams, accepted) - log_probabilities(grams, rejected)).astype(np.float64)
            total = np.add.reduceat(gain, np.cumsum(sizes) - sizes) if len(sizes) else sizes
            yield pa.array(total / sizes, pa.float64())

    return score(url)


def calibrate(scored: DataFrame) -> float:
    """Threshold with the smallest mean error rate of both classes in ``scored(score, accepted)``."""
    n = round(2 * REACH / STEP)
    place = F.least(F.greatest(F.floor((F.col("score") + REACH) / STEP), F.lit(0)), F.lit(n - 1))
    rows = scored.groupBy(place.cast("int").alias("place"), "accepted").count().toArrow().to_pylist()
    counts = np.zeros((2, n))
    for row in rows:
        counts[int(row["accepted"]), row["place"]] = row["count"]
    if not counts.any(axis=1).all():
        return 0.0
    share = np.concatenate((np.zeros((2, 1)), np.cumsum(counts, axis=1)), axis=1)
    share /= share[:, -1:]
    error = share[1] + 1 - share[0]
    best = np.flatnonzero(np.isclose(error, error.min()))
    return float(best[len(best) // 2] * STEP - REACH)


def filter_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, score, verdict)`` for every page.

    ``rules`` maps ``host/path-start`` to ``allow`` or ``block``. A rule also
    covers subdomains; the longest one wins. A null URL, or one without
    ``://``, has an empty host and path, so no rule covers it. If the rules
    accept no URL or reject none, there is nothing to compare and URLs without a
    rule are allowed. Equal URLs get equal verdicts. An empty table gives an
    empty result; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    urls = urls.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = [F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()]
    urls = urls.withColumn("decided", F.coalesce(*by_rule, F.lit(None).cast("string")))
    labelled = urls.where("decided IS NOT NULL").select("url", (F.col("decided") == "allow").alias("accepted"))
    unseen = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_SHARE)) == 0
    counts = count_cells(labelled.where(~unseen))
    score, threshold = F.lit(0.0), 0.0
    if counts.any(axis=1).all():
        score = likelihood_difference(F.col("url"), smoothed(counts[1]), smoothed(counts[0]))
        threshold = calibrate(labelled.where(unseen).select(score.alias("score"), "accepted"))
    judged = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return (urls.withColumn("score", score)
            .select("page_id", "host", "path", "rule", "score",
                    F.coalesce("decided", judged).alias("verdict")))

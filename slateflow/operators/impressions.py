"""Feedback on what customers were really shown, from the impression log.

The products of one display share ``customerId`` and ``shown_time``. A click
is credited to the latest impression of its customer and product before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slateflow.functions.dates import MICROS_PER_DAY, utc_date

PAIR = ["customerId", "productCode"]
DISPLAY = ["customerId", "shown_time"]


def complete_impressions(impressions: DataFrame) -> DataFrame:
    """Impressions that name their customer, product and time, re-deliveries included."""
    return impressions.select("impression_id", *PAIR, "position", "shown_time").dropna(subset=[*PAIR, "shown_time"])


def valid_impressions(impressions: DataFrame) -> DataFrame:
    """One row per impression that names its customer, product and time."""
    return complete_impressions(impressions).distinct()


def credited_clicks(events: DataFrame, shown: DataFrame) -> DataFrame:
    """Each click with the latest impression of that customer and product at or before it.

    ``events`` hold ``event_id, user_id, item_id, event_time`` and ``shown`` is
    ``complete_impressions``. Both may hold re-deliveries, which count once. Of several
    impressions at one time, the one with the smallest position and then the smallest
    id gets the click. Clicks that follow no impression are left out.

    Both logs are laid on one time line per customer and product. It is cut into
    days, so a pair with very many rows is spread over tasks. Only days with a click
    before their first impression take over the last one of the days before.
    """
    place = F.struct("shown_time", (-F.col("position")).alias("height"), (-F.col("impression_id")).alias("age"))
    displays = shown.select(*PAIR, F.col("shown_time").alias("time"), place.alias("place"),
                            F.lit(None).cast("bigint").alias("event_id"))
    clicks = (events.select(F.col("user_id").alias("customerId"), F.col("item_id").alias("productCode"),
                            F.col("event_time").alias("time"), "event_id").dropna())
    # Both uses of the line need the same columns and name the same null checks, so they share one shuffle.
    line = (displays.unionByName(clicks, allowMissingColumns=True)
            .withColumn("day", F.floor(F.unix_micros("time") / MICROS_PER_DAY))
            .where("customerId IS NOT NULL AND productCode IS NOT NULL AND day IS NOT NULL")
            .repartition(*PAIR, "day"))
    so_far = (Window.partitionBy(*PAIR, "day").orderBy("time")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    earlier_days = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = line.groupBy(*PAIR, "day").agg(
        F.max("place").alias("last"), F.min(F.when(F.col("event_id").isNull(), F.col("time"))).alias("first_shown"),
        F.min(F.when(F.col("event_id").isNotNull(), F.col("time"))).alias("first_click"))
    carried = (days.select(*PAIR, "day", "last", F.expr(
                   "first_click IS NOT NULL AND coalesce(first_click < first_shown, true)").alias("lacking"))
               .withColumn("carried", F.max("last").over(earlier_days))
               .where("lacking AND carried IS NOT NULL").select(*PAIR, "day", "carried"))
    found = (line.distinct().withColumn("today", F.max("place").over(so_far)).where("event_id IS NOT NULL")
             .join(carried, [*PAIR, "day"], "left")
             .withColumn("place", F.coalesce("today", "carried")).where("place IS NOT NULL"))
    return found.select("event_id", *PAIR, "place.shown_time", (-F.col("place.height")).alias("position"),
                        (-F.col("place.age")).alias("impression_id"))


def click_through_rates(shown: DataFrame, credited: DataFrame) -> DataFrame:
    """Impressions, clicks and their rate in percent: overall, by day, by position and by product.

    Clicks are counted beside the impressions that they are credited to, so the
    two logs are summed in one aggregation and not joined again.
    """
    count = lambda rows, impressions, clicks: rows.select(
        "shown_time", "position", "productCode", F.lit(impressions).alias("impressions"), F.lit(clicks).alias("clicks"))
    items = {"all": F.lit("all"), "day": utc_date("shown_time").cast("string"),
             "position": F.col("position").cast("string"), "product": F.col("productCode")}
    levels = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), item.alias("item"))
                                 for level, item in items.items()]))
    return (count(shown, 1, 0).unionByName(count(credited, 0, 1))
            .select(levels.alias("of"), "impressions", "clicks").groupBy("of.level", "of.item")
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
            .withColumn("ctr", 100 * F.col("clicks") / F.col("impressions")))


def examined_impressions(shown: DataFrame, credited: DataFrame) -> DataFrame:
    """How often each impression was ``examined`` and ``clicked`` under the cascade rule.

    A click examines its display down to its own position. One display is a slate
    at most, so the running sum within it stays small. Re-deliveries in ``shown`` count once.
    """
    count = lambda rows, impressions, clicks: rows.select(
        *DISPLAY, "position", "productCode", "impression_id", F.lit(impressions).alias("impressions"), F.lit(clicks).alias("clicks"))
    # partitioned by display first, so that neither the counts nor the window shuffle again
    each = (count(shown, 1, 0).unionByName(count(credited, 0, 1)).repartition(*DISPLAY)
            .groupBy(*DISPLAY, "position", "productCode", "impression_id")
            .agg(F.max("impressions").alias("impressions"), F.sum("clicks").alias("clicks")))
    from_bottom = (Window.partitionBy(*DISPLAY).orderBy(F.col("position").desc())
                   .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    # one place can be logged under several ids; few displays are left to be summed by place
    places = (each.withColumn("here_or_below", F.sum("clicks").over(from_bottom)).where("here_or_below > 0")
              .groupBy(*DISPLAY, "position", "productCode", "here_or_below")
              .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")))
    return places.select(*PAIR, (F.col("impressions") * F.col("here_or_below")).alias("examined"),
                         (F.col("impressions") * F.col("clicks")).alias("clicked"))


def ignored_products(shown: DataFrame, clicks: DataFrame, least: int) -> DataFrame:
    """Products that a customer was shown at ``least`` times or more and never added."""
    often = (shown.select(*PAIR, "shown_time").distinct().groupBy(*PAIR).agg(F.count("*").alias("times"))
             .where(F.col("times") >= least))
    added = clicks.select(F.col("user_id").alias("customerId"), F.col("item_id").alias("productCode"))
    return often.join(added, PAIR, "left_anti").select(*PAIR)

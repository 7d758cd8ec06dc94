"""Cascade feedback: from add-to-cart events to examined slate entries.

A click at position k of a slate means the customer examined every entry at
positions up to k: the clicked entry gets reward 1, the ones above it reward
0, the ones below nothing. Because the context of an entry depends only on
(customer, product), learning never needs one row per (click, entry): clicks
are counted per (customer, position) first, and a running sum from the bottom
of each slate gives how many clicks examined each entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_events(clicks: DataFrame, *columns: str) -> DataFrame:
    """One row per ``event_id``, with the ``columns`` that are needed (by default all).

    Re-deliveries are exact copies of one event, so a distinct over any
    columns that include the ``event_id`` equals a de-duplication by it, and
    runs as a hash aggregation. Columns left out here are neither read nor
    shuffled.
    """
    return (clicks.select("event_id", *columns) if columns else clicks).distinct()


def creditable(events: DataFrame) -> DataFrame:
    """Events that name both a customer and a product."""
    return events.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())


def locate_events(events: DataFrame, positions: DataFrame, how: str = "inner") -> DataFrame:
    """Attach each event's first slate position (and cascade length).

    ``positions`` is ``slates.first_positions``. Ids are compared exactly as
    stored. With ``how="left"`` unmatched events keep null positions.
    """
    p = positions.select(
        F.col("customerId").alias("user_id"), F.col("productCode").alias("item_id"),
        F.col("position").alias("click_position"), "cascade_len")
    return events.join(p, ["user_id", "item_id"], how)


def pair_click_counts(events: DataFrame, with_last: bool = False) -> DataFrame:
    """Clicks per (customer, product), pre-aggregated before any join.

    Partial aggregation collapses a hot customer or product map-side, so the
    shuffle carries one row per distinct pair and task. ``with_last`` also
    keeps the largest ``event_id`` of the pair.
    """
    aggs = [F.count("*").alias("clicks")]
    if with_last:
        aggs.append(F.max("event_id").alias("last_event"))
    return creditable(events).groupBy("user_id", "item_id").agg(*aggs)


def clicks_by_position(pair_counts: DataFrame, positions: DataFrame) -> DataFrame:
    """Matched clicks per (customer, click position).

    ``pair_counts`` needs ``user_id, item_id, clicks``; extra columns such as
    ``last_event`` are summed or maxed along.
    """
    located = locate_events(pair_counts, positions)
    aggs = [F.sum("clicks").alias("clicks")]
    if "last_event" in pair_counts.columns:
        aggs.append(F.max("last_event").alias("last_event"))
    return (located.groupBy(F.col("user_id").alias("customerId"),
                            F.col("click_position").alias("position"))
            .agg(*aggs))


def examined_entries(rankings: DataFrame, position_clicks: DataFrame) -> DataFrame:
    """Per slate entry of a clicking customer: ``examined`` and ``clicked`` counts.

    ``examined`` = clicks at this position or below it (the running sum from
    the bottom of the slate), ``clicked`` = clicks at this position. Only
    entries with a product and at least one examination are returned. With a
    ``last_event`` column in ``position_clicks``, the latest examining event
    and whether it clicked this entry are returned too.
    """
    has_last = "last_event" in position_clicks.columns
    fields = [F.col("position"), F.col("clicks")]
    if has_last:
        fields.append(F.col("last_event"))
    per_customer = position_clicks.groupBy("customerId").agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.col("position"), F.struct(*fields)))).alias("_at"))
    rows = rankings.join(per_customer, "customerId").select(
        "customerId", "_at",
        F.explode("product_rankings").alias("position", "productCode"))
    here = F.element_at(F.col("_at"), F.col("position"))
    rows = rows.withColumn("clicked", F.coalesce(here.getField("clicks"), F.lit(0)))
    below = (Window.partitionBy("customerId").orderBy(F.col("position").desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("examined", F.sum("clicked").over(below))
    cols = ["customerId", "position", "productCode", "examined", "clicked"]
    if has_last:
        last = F.max(F.struct(here.getField("last_event").alias("event_id"),
                              F.col("position").alias("at"))).over(below)
        rows = rows.withColumn("_last", last)
        rows = rows.withColumns({
            "last_event": F.col("_last.event_id"),
            "last_reward": (F.col("_last.at") == F.col("position")).cast("int"),
        })
        cols += ["last_event", "last_reward"]
    return rows.where(F.col("productCode").isNotNull() & (F.col("examined") > 0)).select(*cols)


def cascade_rows(matched: DataFrame, candidates: DataFrame) -> DataFrame:
    """Expand matched events into one row per examined entry with its reward.

    ``matched`` has ``event_id, user_id, item_id, click_position``. This is
    the per-click view for audit and reporting; learning uses
    ``examined_entries``, which never materialises it.
    """
    m = matched.select("event_id", F.col("user_id").alias("customerId"),
                       F.col("item_id").alias("clicked_product"), "click_position")
    c = candidates.where(F.col("productCode").isNotNull())
    out = m.join(c, (m.customerId == c.customerId) & (c.position <= m.click_position)
                 ).select("event_id", m.customerId, "clicked_product", "click_position",
                          "position", "productCode")
    return out.withColumn(
        "reward", (F.col("productCode") == F.col("clicked_product")).cast("int"))

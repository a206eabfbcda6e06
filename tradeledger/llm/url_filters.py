"""URL lists applied as they stood when each page was fetched.

List entries are dated: an entry is added, removed, perhaps added again. Each
becomes a set of validity intervals, and a capture is held against the entries
that were active at its fetch time. Everything is done in Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.session import materialise

# Captures of a key look at one slice of its history, of about this many intervals.
SLICE_INTERVALS = 64

_HOST = r"^[a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)"
_PATH = r"^[a-zA-Z][a-zA-Z0-9+.\-]*://[^/?#]*/?([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list, key, since, until`` from dated changes ``(list, key, action, at)``.

    ``action`` is ``add`` or ``remove``; where both have the same time, the entry is
    removed. ``until`` is exclusive, and null while the entry is still active. Rows
    with a null column are ignored, repeated ones count once.
    """
    changes = (
        entries.dropna(subset=["list", "key", "action", "at"])
        .groupBy("list", "key", F.date_trunc("month", "at").alias("month"), "at")
        .agg(F.max(F.col("action") == "remove").alias("gone"))
    )
    # The next change lies in the same month or opens a later one, so that a long
    # history is worked on month by month.
    key = ["list", "key"]
    opening = changes.groupBy(*key, "month").agg(F.min("at").alias("first"))
    opening = opening.select(*key, "month", F.lead("first").over(Window.partitionBy(*key).orderBy("month")).alias("later"))
    following = F.lead("at").over(Window.partitionBy(*key, "month").orderBy("at"))
    return (
        changes.withColumn("next", following)
        .join(opening, [*key, "month"])
        .filter("NOT gone")
        .select(*key, F.col("at").alias("since"), F.coalesce("next", "later").alias("until"))
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The lists that held each capture's URL when it was fetched.

    ``captures`` has ``page_id, url, fetched_at``. An entry's ``key`` is a domain
    (``example.com``, also holding its subdomains) or a host with a path
    (``example.com/ads``, holding that path and what lies below it), in lower case.
    See ``validity_intervals`` for the other columns of ``entries``.

    One row for each capture: its three columns, ``lists`` (sorted names of the
    lists that hold it) and ``kept`` (whether there are none). A capture whose URL is
    null or has no host, or that has no fetch time, is on no list. Other columns
    are ignored.
    """
    seconds = lambda c: F.unix_micros(F.col(c))
    active = materialise(
        validity_intervals(entries).select(
            "list", "key", seconds("since").alias("since"), F.coalesce(seconds("until"), F.lit((1 << 63) - 1)).alias("until")
        )
    )
    # The history of a key, cut into slices of equal length in time.
    spans = materialise(
        active.groupBy("key").agg(
            F.min("since").alias("origin"),
            F.max("since").alias("last"),
            F.ceil(F.count(F.lit(1)) / SLICE_INTERVALS).alias("slices"),
        )
    )
    width = F.floor((F.col("last") - F.col("origin")) / F.col("slices")) + 1
    slice_of = lambda at: F.least(F.floor((at - F.col("origin")) / width), F.col("slices") - 1)
    # An entry that still holds ends with the last slice: its own end is too far off to count with.
    end = F.col("origin") + width * F.col("slices")
    sliced = (
        active.join(spans, "key")
        .withColumn("slice", F.explode(F.sequence(slice_of(F.col("since")), slice_of(F.least(F.col("until") - 1, end)))))
        .select("list", "key", "slice", "since", "until")
    )

    depth = F.size(F.split("key", "/")) - 1
    deepest = spans.agg(F.max(depth)).first()[0] or 0
    seen = captures.select("page_id", "url", "fetched_at").distinct()
    host = F.lower(F.regexp_extract("url", _HOST, 1))
    labels, steps = F.split(host, r"\."), F.split(F.lower(F.regexp_extract("url", _PATH, 1)), "/")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    keys = domains
    if deepest:
        paths = F.transform(
            F.sequence(F.lit(1), F.least(F.size(steps), F.lit(deepest))),
            lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i), "/")),
        )
        keys = F.concat(domains, paths)
    hits = (
        seen.filter((host != "") & F.col("fetched_at").isNotNull())
        .select("page_id", "url", "fetched_at", F.explode(F.array_distinct(keys)).alias("key"))
        .join(spans, "key")
        .withColumn("at", seconds("fetched_at"))
        .filter("at >= origin")
        .withColumn("slice", slice_of(F.col("at")))
        .join(sliced, ["key", "slice"])
        .filter("at >= since AND at < until")
        .groupBy("page_id", "url", "fetched_at")
        .agg(F.sort_array(F.collect_set("list")).alias("lists"))
        .withColumnsRenamed({"page_id": "p", "url": "u", "fetched_at": "f"})
    )
    same = F.col("page_id").eqNullSafe(F.col("p")) & (F.col("url") == F.col("u")) & (F.col("fetched_at") == F.col("f"))
    return captures.select("page_id", "url", "fetched_at").join(hits, same, "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
        F.col("lists").isNull().alias("kept"),
    )

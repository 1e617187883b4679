"""Resolve the "not modified" records of a web archive to the responses they stand for.

A crawler that fetched a page before may be told that it has not changed, and then
archives a revisit record without a body.  Its content is that of the latest earlier
full response for the same URL, provided that the validators (entity tag or
modification time) agree.  The revisit's headers then update the stored ones, as far
as such a reply may change them.

Finding the earlier response is an as-of join.  All records are sorted by URL and
time across the cluster and cut into even parts, so a URL with very many captures
spans several parts.  Each part looks back within itself, and takes what it
finds at its beginning from a summary with one row for each URL and part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialstar.llm.tables import stored

#: Headers that a "not modified" reply may change in the stored response.
PERMITTED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """The URL without scheme, user, default port, fragment and campaign parameters, its host lower-cased."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_extract(rest, "^[^/?]*", 0)
    path = F.substr(rest, F.length(host) + 1)
    path = F.regexp_replace(F.regexp_replace(path, "(?<=[?&])utm_[^&]*(&|$)", ""), "[?&]$", "")
    host = F.regexp_replace(F.lower(F.regexp_replace(host, "^.*@", "")), ":(80|443)$", "")
    return F.concat(host, F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)))


def _header(headers: Column, name: str) -> Column:
    """The first value of a header, its name in any case; null without one."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored_headers: Column, new: Column) -> Column:
    """The stored headers, those that the revisit may change replaced by its own; names lower-cased."""
    lowered = lambda headers: F.transform(F.coalesce(headers, F.array()), lambda h: F.struct(
        F.lower(h["name"]).alias("name"), h["value"].alias("value")))
    changes = F.filter(lowered(new), lambda h: h["name"].isin(*PERMITTED_HEADERS))
    changed = F.transform(changes, lambda h: h["name"])
    return F.concat(F.filter(lowered(stored_headers), lambda h: ~F.array_contains(changed, h["name"])), changes)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit record: ``(record_id, url, captured_at, outcome, refers_to, headers)``.

    ``records`` holds ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` for a full one,
    ``revisit``) and ``headers``, an array of ``name`` and ``value``; rows of other kinds and other columns
    are ignored.  ``outcome`` is

    * ``resolved``: ``refers_to`` is the latest strictly earlier response, and ``headers`` are merged;
    * ``changed``: that response's validators differ, so its body is not what was meant;
    * ``unverified``: the two have no validator in common;
    * ``missing``: there is no earlier response, or the revisit lacks its URL or time.

    Entity tags are compared first and without their weakness mark, then modification
    times.  ``headers`` is null unless resolved.  Among responses of the same
    time the largest ``record_id`` counts.  Repeated rows each keep their row.
    """
    full = F.col("kind") == "response"
    rows = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "url", "captured_at", full.alias("full"), "headers", canonical_url(F.col("url")).alias("page"),
        F.regexp_replace(_header(F.col("headers"), "etag"), "^W/", "").alias("etag"),
        _header(F.col("headers"), "last-modified").alias("modified"))
    # At the same time revisits come first: a response counts only from later on.
    order = ["captured_at", "full", "record_id"]
    rows = stored(rows.repartitionByRange("page", *order).withColumn("part", F.spark_partition_id()), "captures")

    response = F.when(F.col("full") & F.col("captured_at").isNotNull() & F.col("page").isNotNull(),
                      F.struct("captured_at", "record_id", "etag", "modified", "headers"))
    before = Window.partitionBy("page", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_parts = Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("page", "part").agg(F.max_by(response, F.when(
        response.isNotNull(), F.struct("captured_at", "record_id"))).alias("latest"))
        .select("page", "part", F.last("latest", ignorenulls=True).over(earlier_parts).alias("carried"))
        .where("carried is not null"))
    found = (rows.withColumn("near", F.last(response, ignorenulls=True).over(before)).where("not full")
             .join(carried, ["page", "part"], "left")
             .withColumn("base", F.when(F.col("captured_at").isNotNull(), F.coalesce("near", "carried"))))

    same = F.coalesce(F.col("etag") == F.col("base.etag"), F.col("modified") == F.col("base.modified"))
    outcome = (F.when(F.col("base").isNull(), "missing").when(same.isNull(), "unverified")
               .when(same, "resolved").otherwise("changed"))
    return found.select(
        "record_id", "url", "captured_at", outcome.alias("outcome"), F.col("base.record_id").alias("refers_to"),
        F.when(outcome == "resolved", merged_headers(F.col("base.headers"), F.col("headers"))).alias("headers"))

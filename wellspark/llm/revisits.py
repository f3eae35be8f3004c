"""Not-modified revisits of a web crawl, resolved to the response that they stand for.

A crawler that is told "not modified" stores a revisit record without content.
Its content is that of the latest earlier full response of the same canonical
URL, if the validators (entity tag, modification time) agree. The headers of the
two are merged as HTTP allows for a 304 answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a not-modified answer that replace those of the stored response.
PERMITTED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
#: Captures of one URL are ordered within slices of this length; a running maximum joins the slices.
SLICE_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.`` and default port, path, and query parameters in text order; null without ``://``."""
    part = lambda k: F.regexp_extract(url, r"(?s)^[^:/?#]*://(?:[^/?#@]*@)?(?:(?i)www\.)?([^/?#]*)([^?#]*)(?:\?([^#]*))?", k)
    host = F.regexp_replace(F.lower(part(1)), r":(80|443)?$", "")
    path = F.when(part(2) == "", "/").otherwise(part(2))
    query = F.array_join(F.array_sort(F.filter(F.split(part(3), "&"), lambda p: p != "")), "&")
    return F.when(host != "", F.concat(host, path, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query))))


def _tag(etag: Column) -> Column:
    """An entity tag for weak comparison."""
    return F.regexp_replace(F.trim(etag), "^W/", "")


def _lowered(headers: Column) -> Column:
    """Header pairs with names in lower case; the last of equal names counts, null is none."""
    pairs = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))), lambda h: F.struct(F.lower(h["key"]).alias("key"), h["value"].alias("value")))
    return F.filter(pairs, lambda h: ~F.exists(F.slice(pairs, F.array_position(pairs, h).cast("int") + 1, F.size(pairs)), lambda later: later["key"] == h["key"]))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row for each revisit record of ``captures``.

    ``captures`` has record_id, url, captured_at, kind (response or revisit),
    status, etag, last_modified and headers (a map). A full response is one with
    status 200. Returns record_id, canonical_url, captured_at, response_id,
    outcome and headers. The outcome is

    * resolved: the latest earlier response agrees with every validator that both records have, at least one
    * changed: that response disagrees, so the content was never stored
    * unchecked: no validator stands on both records
    * missing: the URL has no earlier full response, or the revisit has no URL or time

    response_id and the merged headers are given for resolved ones only. Of
    several responses at one instant the largest record_id counts, and a response
    at the revisit's own instant isn't earlier.

    The search is one ordered pass in each day of a URL, so a URL with a third of
    all captures is spread over its days; one row per day and URL is carried over.
    """
    at = F.unix_micros("captured_at")
    full = (F.col("kind") == "response") & (F.col("status") == 200) & F.col("captured_at").isNotNull()
    response = F.struct(at.alias("at"), "record_id", _tag(F.col("etag")).alias("etag"), "last_modified", _lowered(F.col("headers")).alias("headers"))
    placed = captures.select(
        "record_id",
        canonical_url(F.col("url")).alias("canonical_url"),
        "captured_at",
        "kind",
        _tag(F.col("etag")).alias("etag"),
        "last_modified",
        _lowered(F.col("headers")).alias("own_headers"),
        at.alias("at"),
        F.floor(at / (SLICE_SECONDS * 1_000_000)).alias("day"),
        F.when(full, response).alias("response"),
    ).filter("canonical_url IS NOT NULL OR kind = 'revisit'")

    same_day = Window.partitionBy("canonical_url", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("canonical_url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = placed.groupBy("canonical_url", "day").agg(F.max("response").alias("last")).select("canonical_url", "day", F.max("last").over(earlier_days).alias("carried"))
    found = (
        placed.withColumn("today", F.max("response").over(same_day))
        .filter("kind = 'revisit'")
        .join(days, ["canonical_url", "day"], "left")
        .withColumn("source", F.when(F.col("canonical_url").isNotNull() & F.col("at").isNotNull(), F.coalesce("today", "carried")))
    )
    agree = [F.col(v) == F.col(f"source.{v}") for v in ("etag", "last_modified")]
    outcome = (
        F.when(F.col("source").isNull(), "missing")
        .when(~F.coalesce(agree[0], F.lit(True)) | ~F.coalesce(agree[1], F.lit(True)), "changed")
        .when(F.coalesce(*agree).isNull(), "unchecked")
        .otherwise("resolved")
    )
    fresh = F.filter("own_headers", lambda h: h["key"].isin(PERMITTED_HEADERS))
    kept = F.filter("source.headers", lambda h: ~F.exists(fresh, lambda f: f["key"] == h["key"]))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "canonical_url",
        "captured_at",
        F.when(resolved, F.col("source.record_id")).alias("response_id"),
        "outcome",
        F.when(resolved, F.map_from_entries(F.concat(kept, fresh))).alias("headers"),
    )

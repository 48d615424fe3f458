"""Resolving the not-modified revisits of a web archive to the responses they stand for.

A crawler that is told "not modified" stores a revisit without a body.  Its content is
that of the latest earlier full response for the same canonical URL, provided that their
validators agree, with the headers that a not-modified answer may update.

The as-of join runs in two steps, so that no URL's history has to fit a task: captures
look back within their own slice of time, and where that holds no response, to the last
response of the slices before, of which there is one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a not-modified answer that replace those of the stored response.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Length of a slice of time.
SLICE = "hour"


def canonical_url(url: Column) -> Column:
    """``url`` without scheme, ``www.``, default port, fragment, tracking parameters and closing slash.

    The host is in lower case and the remaining parameters are in order.
    """
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    asked = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.startswith("utm_"))
    query = F.array_join(F.array_sort(asked), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _entries(headers: Column) -> Column:
    """Header fields as (key, value) in order of their lower-case names; of equal names the first stays."""
    every = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(F.trim(e["key"])).alias("key"), e["value"].alias("value")))
    names = F.array_sort(F.array_distinct(F.transform(every, lambda e: e["key"])))
    fields = F.transform(names, lambda n: F.element_at(F.filter(every, lambda e: e["key"] == n), 1))
    return F.coalesce(fields, F.array().cast("array<struct<key:string,value:string>>"))


def _field(entries: Column, name: str) -> Column:
    return F.get(F.filter(entries, lambda e: e["key"] == name), F.lit(0))["value"]


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit of ``captures`` with the response it stands for.

    ``captures`` has capture_id, url, captured_at, status (304 for a revisit, 200 for a
    full response; others take no part) and headers, a map.  Returns capture_id, url,
    captured_at, outcome, response_id and headers.  The outcome is ``resolved``,
    ``no earlier response``, ``validators differ`` or ``no validator`` (none that both
    carry); only resolved revisits have a response_id, under which its body is found, and
    merged headers, names in lower case.  Earlier means before by the clock; of responses
    at one time the greatest capture_id counts.  A null url or time finds nothing, null
    headers are none, repeated rows are resolved alike, and further columns are ignored.
    """
    seen = captures.where(F.col("status").isin(200, 304)).select(
        "capture_id", "url", "captured_at", (F.col("status") == 304).alias("revisit"), canonical_url(F.col("url")).alias("_url"),
        F.date_trunc(SLICE, "captured_at").alias("_slice"), F.unix_micros(F.col("captured_at").cast("timestamp")).alias("_time"),
        _entries(F.col("headers")).alias("fields"))
    placed = seen.where("_url is not null and _time is not null")
    response = F.when(~F.col("revisit"), F.struct("_time", "capture_id", "fields"))

    within = Window.partitionBy("_url", "_slice").orderBy("_time").rangeBetween(Window.unboundedPreceding, -1)
    near = placed.withColumn("_near", F.max(response).over(within)).where("revisit")
    before = Window.partitionBy("_url").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    far = placed.groupBy("_url", "_slice").agg(F.max(response).alias("_last")) \
        .select("_url", "_slice", F.max("_last").over(before).alias("_far")).where("_far is not null")
    found = near.join(far, ["_url", "_slice"], "left").withColumn("_response", F.coalesce("_near", "_far"))

    unplaced = seen.where("revisit and (_url is null or _time is null)").withColumn("_response", F.lit(None).cast(found.schema["_response"].dataType))
    columns = ("capture_id", "url", "captured_at", "fields", "_response")
    theirs = F.col("_response.fields")

    def agrees(name: str) -> Column:
        one, other = (F.regexp_replace(_field(x, name), "^W/", "") for x in (F.col("fields"), theirs))
        return one == other

    outcome = F.when(F.col("_response").isNull(), "no earlier response") \
        .otherwise(F.when(F.coalesce(agrees("etag"), agrees("last-modified")), "resolved")
                   .when(F.coalesce(agrees("etag"), agrees("last-modified")).isNull(), "no validator").otherwise("validators differ"))
    updates = F.filter("fields", lambda e: e["key"].isin(*PERMITTED))
    kept = F.filter(theirs, lambda e: ~F.exists(updates, lambda u: u["key"] == e["key"]))
    resolved = F.col("outcome") == "resolved"
    return found.select(*columns).unionByName(unplaced.select(*columns)).withColumn("outcome", outcome).select(
        "capture_id", "url", "captured_at", "outcome", F.when(resolved, F.col("_response.capture_id")).alias("response_id"),
        F.when(resolved, F.map_from_entries(F.concat(kept, updates))).alias("headers"))

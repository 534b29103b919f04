"""Resolve not-modified revisits in a web archive.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
Each is joined, by canonical URL, to the latest full response captured before
it. If a validator that both carry (ETag, else Last-Modified) differs, the
revisit does not belong to that response; a weak ETag (``W/"x"``) equals the
strong one of the same value, as for caches. Otherwise it takes the response's
payload, and its headers with those updated that a 304 may carry.

The join is in two steps, so that a URL with a large part of all captures is
spread over many tasks: within each period a window finds the latest response
before each revisit; before the period, the latest response of the earlier
periods counts, of which there is one row for each period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Headers that a 304 response may update, in lower case.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, no default port or fragment, ``/`` for an empty path, query parameters in order."""
    url = F.regexp_replace(F.trim(url), "#.*", "")
    site = F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    site = F.regexp_replace(F.regexp_replace(site, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", "")
    path, query = F.regexp_extract(rest, r"^([^?]*)", 1), F.regexp_extract(rest, r"\?(.*)$", 1)
    return F.concat(site, F.when(path == "", "/").otherwise(path),
                    F.when(query == "", "").otherwise(F.concat(F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))))


def lower_names(headers: Column) -> Column:
    """The header map as an array in name order, names in lower case; the greatest value counts for a repeated name."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    entries = F.array_sort(F.coalesce(entries, F.array().cast("array<struct<key:string,value:string>>")))
    return F.filter(entries, lambda e, i: ~F.coalesce(F.get(entries, i + 1)["key"] == e["key"], F.lit(False)))


def resolve_revisits(captures: DataFrame, period_seconds: int = 86_400) -> DataFrame:
    """Columns record_id, url, captured_at, outcome, response_id, status, headers, payload_digest for each revisit.

    ``captures`` has record_id, url, captured_at (timestamp), record_type
    (``response`` or ``revisit``), status, headers (map) and payload_digest.
    ``outcome`` is ``resolved``, ``changed`` (a validator differs) or
    ``no_response`` (none before it, or no URL or time); the last four columns
    are null unless resolved. A response of the same instant is not earlier. Of
    responses with the same time the greatest record_id counts.
    """
    rows = captures.where(F.col("record_type").isin("response", "revisit")).select(
        "record_id", "url", "captured_at", F.col("record_type") == "revisit", "status", lower_names(F.col("headers")).alias("headers"), "payload_digest",
        canonical_url(F.col("url")).alias("site"), F.unix_micros("captured_at").alias("at")).toDF(
        "record_id", "url", "captured_at", "is_revisit", "status", "headers", "payload_digest", "site", "at")
    # a null URL or time has nothing before it; the record's own id keeps such rows apart
    rows = rows.withColumn("site", F.coalesce("site", F.concat(F.lit("\n"), F.col("record_id").cast("string")))).withColumn(
        "period", F.floor(F.col("at") / (period_seconds * 1_000_000)))
    full = F.when(~F.col("is_revisit") & (F.col("status") == 200) & F.col("at").isNotNull(), F.struct("at", "record_id", "status", "payload_digest", "headers"))
    latest = rows.groupBy("site", "period").agg(F.max(full).alias("latest"))
    earlier = latest.withColumn("earlier", F.max("latest").over(Window.partitionBy("site").orderBy("period").rowsBetween(Window.unboundedPreceding, -1))).drop("latest")
    within = Window.partitionBy("site", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    revisits = rows.withColumn("within", F.max(full).over(within)).where("is_revisit and at is not null").join(earlier, ["site", "period"], "left")
    revisits = revisits.withColumn("response", F.coalesce("within", "earlier")).unionByName(
        rows.where("is_revisit and at is null").withColumn("response", F.lit(None).cast(latest.schema["latest"].dataType)), allowMissingColumns=True)

    def header(headers: Column, name: str) -> Column:
        return F.get(F.filter(headers, lambda e: e["key"] == name), F.lit(0))["value"]

    own, stored = F.col("headers"), F.col("response.headers")
    etags = [F.regexp_replace(F.trim(header(headers, "etag")), "^W/", "") for headers in (own, stored)]
    same = F.coalesce(etags[0] == etags[1], header(own, "last-modified") == header(stored, "last-modified"), F.lit(True))
    updates = F.filter(own, lambda e: e["key"].isin(*PERMITTED))
    names = F.transform(updates, lambda e: e["key"])
    merged = F.map_from_entries(F.concat(F.filter(stored, lambda e: ~F.array_contains(names, e["key"])), updates))
    outcome = F.when(F.col("response").isNull(), "no_response").when(same, "resolved").otherwise("changed")
    resolved = F.col("outcome") == "resolved"
    return revisits.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", F.when(resolved, F.col("response.record_id")).alias("response_id"), F.when(resolved, F.col("response.status")).alias("status"),
        F.when(resolved, merged).alias("headers"), F.when(resolved, F.col("response.payload_digest")).alias("payload_digest"))

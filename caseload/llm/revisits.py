"""Web captures that only say "not modified", completed from the response they refer to.

A crawler that meets an unchanged page stores a revisit record without a body. Its content is
that of the latest earlier full response of the same address, provided that the validators of
both agree. Records are matched without their bodies; each body moves once, to its revisits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Headers that a "304 Not Modified" answer may update; all others stay as first sent.
UPDATABLE = ("cache-control", "content-location", "date", "etag", "expires", "vary", "last-modified", "age")

# Query parameters that name a campaign or a referrer and not a page.
TRACKING = r"(?:utm_[a-z]+|fbclid|gclid|ref)"

# Captures of one address are searched in stretches of this many seconds, so that an address with
# a large share of all captures is dealt to many tasks.
STRETCH = 86_400


def canonical_url(url: Column) -> Column:
    """Address without scheme, user, ``www.``, default port, fragment, tracking parameters and final slash.

    Host letters are lower-cased and parameters sorted. Null stays null.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?]*@)?", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r":(?:80|443)$", ""), r"^www\.", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~F.regexp_like(p, F.lit(f"^{TRACKING}(?:=|$)"))))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id``, ``source_id``, ``status``, merged ``headers`` and ``body``.

    ``captures`` needs ``record_id`` (unique), ``url``, ``captured_at``, ``type`` (``response`` or
    ``revisit``), ``headers`` (a map with lower-case names) and ``body``. ``status`` is
    ``resolved``; ``changed`` if an ``etag`` or else ``last-modified`` of both sides differ, or
    ``missing`` without an earlier response; the last two have no body. A response at the same
    time is not earlier; of several at one time, the largest ``record_id`` counts. Records without
    an address or time match nothing, and rows of other types are ignored.
    """
    rows = captures.filter(F.col("type").isin("response", "revisit")).select(
        "record_id", canonical_url(F.col("url")).alias("address"), F.col("captured_at").cast("timestamp").alias("at"),
        (F.col("type") == "response").alias("full"), F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("modified"),
    )
    rows = rows.withColumn("stretch", F.floor(F.unix_micros("at") / (STRETCH * 1_000_000)))
    known = F.when(F.col("full"), F.struct("at", "record_id", "etag", "modified"))
    keyed = rows.filter("address is not null and at is not null")

    # The last response of each stretch serves the stretches after it.
    last = keyed.groupBy("address", "stretch").agg(F.max(known).alias("last"))
    earlier = Window.partitionBy("address").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("address", "stretch", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    # Up to, but without, records of the same time: times are whole microseconds.
    inside = Window.partitionBy("address", "stretch").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    matched = (
        keyed.withColumn("near", F.max(known).over(inside))
        .filter("not full")
        .join(carried, ["address", "stretch"])
        .select("record_id", "etag", "modified", F.coalesce("near", "carried").alias("source"))
        .unionByName(rows.filter("not full and (address is null or at is null)").select("record_id", "etag", "modified"), allowMissingColumns=True)
    )
    differs = F.coalesce(F.col("etag") != F.col("source.etag"), F.col("modified") != F.col("source.modified"), F.lit(False))
    status = F.when(F.col("source").isNull(), "missing").when(differs, "changed").otherwise("resolved")
    matched = matched.select("record_id", F.col("source.record_id").alias("source_id"), status.alias("status"))

    own = captures.filter("type = 'revisit'").select("record_id", F.col("headers").alias("new_headers"))
    full = captures.filter("type = 'response'").select(F.col("record_id").alias("used_id"), F.col("headers").alias("old_headers"), "body")
    used = F.when(F.col("status") == "resolved", F.col("source_id"))
    new = F.coalesce("new_headers", F.create_map().cast("map<string,string>"))
    updates = F.map_filter(new, lambda name, _: name.isin(*UPDATABLE))
    kept = F.map_filter(F.coalesce("old_headers", F.create_map().cast("map<string,string>")), lambda name, _: ~F.map_contains_key(updates, name))
    return (
        matched.withColumn("used", used).join(own, "record_id").join(full, F.col("used") == F.col("used_id"), "left")
        .select("record_id", "source_id", "status", F.when(F.col("status") == "resolved", F.map_concat(kept, updates)).otherwise(new).alias("headers"), "body")
    )

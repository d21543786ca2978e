"""Fetch an API whose pages are only found through links from page to page."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestguard.sources.http import http_fetch
from ingestguard.sources.tables import read_if_there

PLACE = ["start", "position", "attempts"]


def polite_fetch(pages: DataFrame) -> DataFrame:
    """Request each page, at most four at once from the same host."""
    return http_fetch(pages, per_host=4, keep=PLACE)


def fetch_linked_pages(starts: DataFrame, folder: str, next_url: Column, attempts: int = 3,
                       fetch: Callable[[DataFrame], DataFrame] = polite_fetch) -> DataFrame:
    """Fetch the pages at ``starts.url`` and all that they lead to, each once.

    ``next_url`` reads the link to the next page from a fetched row, as in
    ``F.get_json_object("body", "$.next")``; null ends the chain.  Each round
    requests all pages known but not fetched yet, so chains advance side by
    side and a failed page is tried again a round later, ``attempts`` times
    at most.  Pages behind one that stays failed are not found.  A link back
    to a known page causes no request.

    Every request is kept in ``folder`` with its error.  The pages still to
    do follow from that log alone, so a run that stopped goes on where it was
    when called again with the same folder.

    ``fetch`` gets url, start, position and attempts, and returns them with
    body and error.  Result: one row per page requested, with its url, the
    ``start`` of its chain, its ``position`` there from 1, the number of
    ``attempts``, body, error (null if fetched) and next_url.
    """
    spark = starts.sparkSession
    first = starts.where("url IS NOT NULL").select("url", F.col("url").alias("start"), F.lit(1).alias("position"))
    while True:
        log = read_if_there(spark, folder)
        open_pages = _open_pages(first, log, attempts).checkpoint()
        if open_pages.isEmpty():
            break
        (fetch(open_pages).select("url", *PLACE, "body", "error", F.when(F.col("error").isNull(), next_url).alias("next_url"))
         .write.mode("append").parquet(folder))
    if log is None:
        return first.select("*", F.lit(0).alias("attempts"), *(F.lit(None).cast("string").alias(c) for c in ("body", "error", "next_url")))
    return log.where(F.col("error").isNull() | (F.col("attempts") >= attempts))


def _open_pages(first: DataFrame, log: DataFrame | None, attempts: int) -> DataFrame:
    """Pages known from ``first`` or a link that were neither fetched nor tried often enough."""
    known = first
    if log is not None:
        known = known.unionByName(log.where("next_url IS NOT NULL").select(
            F.col("next_url").alias("url"), "start", (F.col("position") + 1).alias("position")))
    known = known.groupBy("url").agg(F.min(F.struct("position", "start")).alias("_at")).select("url", "_at.start", "_at.position")
    if log is None:
        return known.withColumn("attempts", F.lit(1))
    tried = log.groupBy("url").agg(F.max("attempts").alias("_tries"), F.bool_or(F.col("error").isNull()).alias("_fetched"))
    return (known.join(tried, "url", "left")
            .where(F.col("_tries").isNull() | (~F.col("_fetched") & (F.col("_tries") < attempts)))
            .select("url", "start", "position", (F.coalesce("_tries", F.lit(0)) + 1).alias("attempts")))

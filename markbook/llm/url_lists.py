"""URL filters by dated lists: what was listed when a page was fetched.

Lists change. Each addition and removal of an entry is dated, which makes
intervals in which the entry held; a capture is judged by the entries that held
at its own fetch time, not by today's list.

An entry is a domain (``example.com``, which covers its subdomains) or a host with
the beginning of a path (``www.example.com/ads``, which covers what lies below).
Capitals count in paths, but not in hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Scheme, host with user and port, and path. Pages are linked by URLs with characters that strict parsers refuse.
_URL = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#\\]*)([^?#]*)"


def url_keys(url: Column) -> Column:
    """Every entry that would cover the URL: its host and the domains above it, and the
    host with each beginning of the path. Null for what is no URL with a host."""
    server = F.regexp_replace(F.regexp_extract(url, _URL, 1), r"^.*@|:[0-9]*\s*$", "")
    host = F.rtrim(F.lower(F.trim(server)), F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    steps = F.filter(F.split(F.translate(F.regexp_extract(url, _URL, 2), "\\", "/"), "/"), lambda s: s != "")
    paths = F.transform(steps, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.when(F.length(host) > 0, F.array_distinct(F.concat(domains, paths)))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals from dated changes: columns ``list``, ``entry``, ``changed_at`` and
    ``listed`` (true for an addition, false for a removal).

    Returns ``list``, ``entry``, ``valid_from`` and ``valid_to``, the first moment
    the entry no longer held, or null. An addition that follows another begins
    nothing new; of changes at the same moment a removal wins. Rows with a null are ignored.
    """
    own = Window.partitionBy("list", "entry").orderBy("changed_at")
    host = F.substring_index(F.trim("entry"), "/", 1)
    entry = F.concat(F.lower(host), F.substring(F.trim("entry"), F.length(host) + 1, F.length("entry")))
    moments = (
        changes.select("list", entry.alias("entry"), "changed_at", "listed").dropna()
        .groupBy("list", "entry", "changed_at").agg(F.min("listed").alias("listed"))
    )
    turns = moments.withColumn("before", F.lag("listed", 1, False).over(own)).where("listed <> before")
    return turns.withColumn("valid_to", F.lead("changed_at").over(own)).where("listed").select(
        "list", "entry", F.col("changed_at").alias("valid_from"), "valid_to"
    )


def judge_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``lists``, the sorted names of the lists that covered the URL when it
    was fetched, and ``blocked``, true if there are any.

    Each entry has its intervals in one row, so the join on entries gives a capture
    at most one row for each, however often lists have changed. Captures without a
    URL, a host or a fetch time are covered by no list. Repeated captures are all
    kept, and so are the other columns, but for any named ``lists`` or ``blocked``.
    """
    intervals = validity_intervals(changes).groupBy("entry").agg(
        F.collect_list(F.struct("valid_from", "valid_to", "list")).alias("intervals")
    )
    distinct = captures.select(F.col(url).alias("url"), F.col(fetched_at).alias("at")).dropna().distinct()
    active = F.filter(
        "intervals",
        lambda i: (i["valid_from"] <= F.col("at")) & (i["valid_to"].isNull() | (F.col("at") < i["valid_to"])),
    )
    covered = (
        distinct.select("url", "at", F.explode(url_keys(F.col("url"))).alias("entry"))
        .join(intervals, "entry")
        .select("url", "at", F.explode(F.transform(active, lambda i: i["list"])).alias("list"))
        .groupBy("url", "at").agg(F.array_sort(F.collect_set("list")).alias("found"))
        .select(F.col("url").alias("covered_url"), F.col("at").alias("covered_at"), "found")
    )
    kept = captures.drop("lists", "blocked")
    return (
        kept.join(covered, (kept[url] == covered["covered_url"]) & (kept[fetched_at] == covered["covered_at"]), "left")
        .withColumns({"lists": F.coalesce("found", F.array().cast("array<string>")), "blocked": F.col("found").isNotNull()})
        .drop(*covered.columns)
    )

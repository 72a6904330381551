"""URL filter lists that change over time: each capture is judged by the entries active when it was fetched.

Dated list entries become validity intervals. A capture is matched as of its fetch time, and the most specific active entry decides. DataFrame expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port and final dot; null if it has none."""
    host = F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@\s]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(domain, action, valid_from, valid_to) from dated entries (domain, action, listed_at).

    An entry holds from its date until the domain's next one; ``valid_to`` is null for the
    last. The action ``remove`` only ends the entry before it. Of entries for one domain with one
    date, ``allow`` wins over ``block`` and ``block`` over ``remove``. Entries without a domain or date are left
    out, repeated ones count once.
    """
    named = entries.select(F.rtrim(F.lower(F.trim("domain")), F.lit(".")).alias("domain"), "action", "listed_at").where("domain <> '' AND listed_at IS NOT NULL AND action IN ('allow', 'block', 'remove')")
    rank = F.when(F.col("action") == "allow", 2).when(F.col("action") == "block", 1).otherwise(0)
    dated = named.groupBy("domain", F.col("listed_at").alias("valid_from")).agg(F.max_by("action", rank).alias("action"))
    until = F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from"))
    return dated.withColumn("valid_to", until).where("action <> 'remove'").select("domain", "action", "valid_from", "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at and other columns) with matched_domain, matched_action, listed_at and blocked.

    An entry covers its domain and all subdomains; the longest active one decides, so an allowed
    subdomain of a blocked domain stays. Captures that nothing covers, or without a host or fetch time,
    have nulls and are not blocked. Every input row gives one output row.

    Lists are matched to distinct hosts, each with the intervals that cover it, and only then to
    captures, so a host with very many captures is looked up once.
    """
    reserved = ["_host", "_listed", "_match"]
    keyed = captures.withColumn("_host", host_of(F.col("url").cast("string")))
    labels = F.split("_host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = keyed.where("_host IS NOT NULL").select("_host").distinct().select("_host", F.explode(endings).alias("domain"))
    interval = F.struct(F.length("domain").alias("size"), "valid_from", "valid_to", "domain", "action")
    listed = hosts.join(validity_intervals(entries), "domain").groupBy("_host").agg(F.collect_list(interval).alias("_listed"))
    fetched = F.col("fetched_at")
    active = F.filter("_listed", lambda x: (x["valid_from"] <= fetched) & (x["valid_to"].isNull() | (fetched < x["valid_to"])))
    joined = keyed.join(listed, "_host", "left").withColumn("_match", F.array_max(active))
    verdict = {"matched_domain": F.col("_match.domain"), "matched_action": F.col("_match.action"), "listed_at": F.col("_match.valid_from")}
    return joined.withColumns(verdict).withColumn("blocked", F.coalesce(F.col("matched_action") == "block", F.lit(False))).drop(*reserved)

"""Judge captured web pages by the block list that was in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD = 32  # days; intervals are cut into periods so that a host with many captures and changes spreads out


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without user, port and a final dot; empty if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.coalesce(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (domain, action, since: date) into intervals [since, until) of each domain.

    An entry holds until the domain's next one; until is null for the last.  Of several entries of one
    day "block" wins.  Entries with a null in any column are left out, repeated ones count once.
    """
    daily = (entries.where("domain is not null and action is not null and since is not null")
             .groupBy(F.lower("domain").alias("domain"), "since").agg(F.max("action").alias("action"), F.max(F.col("action") == "block").alias("blocks"))
             .withColumn("action", F.when(F.col("blocks"), "block").otherwise(F.col("action"))).drop("blocks"))
    return daily.withColumn("until", F.lead("since").over(Window.partitionBy("domain").orderBy("since")))


def judge_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Return `captures` with host, entry, listed_since and blocked, as of each capture's day (UTC session time).

    An entry covers its domain and all domains below it; the longest domain in force decides, so "allow"
    for a part of a blocked domain frees that part.  Captures without a host, a time or an entry aren't
    blocked.  Existing columns of these four names are replaced.
    """
    kept = [c for c in captures.columns if c not in ("host", "entry", "listed_since", "blocked")]
    day = F.unix_date(captures[time_col].cast("date"))
    captures = captures.select(*kept, host_of(captures[url_col]).alias("host"), F.coalesce(day, F.lit(-2_000_000)).alias("_day"))

    # Each host and day is judged once, however many captures it has.
    wanted = captures.where("host <> ''").select("host", "_day").distinct()
    first, last = wanted.where("_day > -2000000").agg(F.min("_day"), F.max("_day")).first()
    first, last = (first or 0), (last or 0)
    labels = F.split("host", r"\.")
    domains = wanted.withColumn("period", F.floor(F.col("_day") / PERIOD)).withColumn(
        "domain", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))))
    start, end = F.greatest(F.unix_date("since"), F.lit(first)), F.least(F.coalesce(F.unix_date("until") - 1, F.lit(last)), F.lit(last))
    listed = (validity_intervals(entries).where(start <= end)
              .withColumn("period", F.explode(F.sequence(F.floor(start / PERIOD), F.floor(end / PERIOD)))))
    in_force = (F.unix_date("since") <= F.col("_day")) & (F.col("until").isNull() | (F.unix_date("until") > F.col("_day")))
    verdicts = (domains.join(listed, ["domain", "period"]).where(in_force).groupBy("host", "_day")
                .agg(F.max(F.struct(F.length("domain").alias("n"), "domain", "since", "action")).alias("best"))
                .select("host", "_day", F.col("best.domain").alias("entry"), F.col("best.since").alias("listed_since"),
                        (F.col("best.action") == "block").alias("blocked")))
    return captures.join(verdicts, ["host", "_day"], "left").select(
        *kept, "host", "entry", "listed_since", F.coalesce("blocked", F.lit(False)).alias("blocked"))

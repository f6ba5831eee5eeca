"""URL filtering by rules and by the reputation of hosts.

Some pages carry a judgement, good or bad. A host with few of them says little about itself, so its rate of
bad pages is drawn towards that of its registered domain, the domain's towards its public suffix, and the
suffix's towards all pages. How strongly is learned from how much the rates at each level really differ
(empirical Bayes with beta-binomial counts). A host is blocked only if even the lower bound of its rate is
too high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from saleshouse.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Public suffixes of two labels; others are taken to have one.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "gov.uk", "org.uk")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or number sign, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or number sign; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of the rules (verdict, host, path) that fits, as struct<rule, ruling>; null if none does.

    A rule fits its host and all subdomains, where the path begins with the rule's.
    """
    fits = [F.when(((host == own) | host.endswith(f".{own}")) & path.startswith(start),
                   F.struct(F.lit(own + start).alias("rule"), F.lit(verdict).alias("ruling")))
            for verdict, own, start in sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,ruling:string>"))


def _levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host."""
    labels = F.split(host, r"\.")
    two = F.when(F.array_join(F.slice(F.reverse(labels), 1, 2), ".").isin([".".join(s.split(".")[::-1]) for s in TWO_LABEL_SUFFIXES]), 2).otherwise(1)
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), F.lit(1000)), ".")
    return last(two + 1), last(two)


def _shrunk(children: DataFrame, weakest: float = 1.0, strongest: float = 10_000.0) -> DataFrame:
    """Add ``strength`` and ``rate`` to rows with counts n and bad and the rate of their parent, ``prior``.

    For beta-binomial counts around the prior, n (bad / n - prior)^2 / (prior (1 - prior)) is 1 + (n - 1) r on
    average, and r is 1 / (strength + 1). One row of sums gives r for the whole level.
    """
    spread = F.expr("n * pow(bad / n - prior, 2) / (prior * (1 - prior))")
    sums = children.where("n > 0").agg(F.sum(spread - 1).alias("excess"), F.sum(F.expr("n - 1")).alias("free")).first()
    share = (sums.excess or 0.0) / sums.free if sums.free else 0.0
    strength = min(max(1 / share - 1, weakest), strongest) if share > 0 else strongest
    return children.withColumn("strength", F.lit(float(strength))).withColumn(
        "rate", F.expr("(bad + strength * prior) / (n + strength)"))


def host_reputation(hosts: DataFrame, outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """The rate of bad pages that each host of ``hosts`` (host) probably has.

    ``outcomes`` has a host and bad (0 or 1) for each judged page; null values don't count. Returns host, n and
    bad (its judged pages), rate (the posterior mean) and lower (the mean less so many standard deviations of
    the posterior). Hosts without judged pages have their domain's rate. Without any judgement, all rates are 0.5
    with a bound far below.
    """
    counts = (outcomes.where("host is not null and bad in (0, 1)").groupBy("host")
              .agg(F.count("*").alias("n"), F.sum("bad").alias("bad")))
    domain, suffix = _levels(F.col("host"))
    table = stored(hosts.where("host is not null").select("host").distinct().join(counts, "host", "full")
                   .select("host", domain.alias("domain"), suffix.alias("suffix"),
                           F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("bad", F.lit(0)).alias("bad")), "hosts")
    total = table.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    parent = table.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).withColumn(
        "prior", F.lit(((total.bad or 0) + 1) / ((total.n or 0) + 2)))
    for level, above in (("domain", "suffix"), ("host", "domain")):
        rates = _shrunk(parent).select(above, F.col("rate").alias("prior"))
        groups = [level] if level == "host" else [level, above]
        own = table if level == "host" else table.groupBy(*groups).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        parent = own.join(rates, above)
    return _shrunk(parent).select("host", "n", "bad", "rate", F.expr(
        f"rate - {float(deviations)} * sqrt(rate * (1 - rate) / (n + strength + 1))").alias("lower"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]],
               worst_rate: float = 0.5) -> DataFrame:
    """Allow or block every page of ``pages`` (page_id, url).

    A rule that fits decides; otherwise the page is blocked if its host's rate of bad pages is above
    ``worst_rate`` even at its lower bound. ``outcomes`` (page_id, bad) says which pages were judged bad (1) or
    good (0); judgements of unknown pages are left out. Returns one row per page row: page_id, host, path,
    rule, verdict, and the host's rate. A null url, or one without ``://``, has an empty host and path.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = split.join(outcomes.select("page_id", "bad"), "page_id").select("host", "bad")
    rates = host_reputation(split.select("host"), judged).select("host", "rate", "lower")
    return (split.join(rates, "host", "left").withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.ruling", F.when(F.col("lower") > worst_rate, "block").otherwise("allow")).alias("verdict"),
                    "rate"))

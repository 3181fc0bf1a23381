"""URL filtering by explicit rules, and by host reputation where no rule fits.

Pages that a rule allows or blocks are the labelled outcomes.  The share of
blocked pages is estimated for each host by a beta-binomial model whose prior
is the estimate of its registered domain, whose prior is that of its suffix,
whose prior is the share over all domains.  How strongly a level holds to its
prior is estimated from how much its groups differ.

Above the host, outcomes are not counted by the page: each host counts once
in its domain, and each domain once in its suffix.  One large host therefore
never speaks for others.  Every estimate also carries the doubt about its
prior, so a level known from few groups widens the bounds below it.  A page
without a rule is blocked when the lower posterior bound of its host's share
is above a limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.storage import stored

#: Everything after the first "://": the host, then the path.
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Second-level labels under which countries register domains, as in co.uk and or.jp.
SECOND_LEVEL = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")

#: What a host may hold beside its name: a user before it, a port and a final dot after it.
BESIDE_NAME = r"^.*@|\.?(:[0-9]*)?$"

#: Numeric addresses, which have no domain above them.
ADDRESS = r"^([0-9]+(\.[0-9]+){3}|\[.*\])$"

ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """The host of a url with A-Z lower-cased; empty without "://" or for a null url."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path of a url, up to "?" or "#"; empty without "://" or for a null url."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does.

    A rule is a host and the start of a path, like ``example.org/en/``; it
    fits that host and its subdomains.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, then in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, then).otherwise(verdict)
    return rule, verdict


def registered_domain(host: Column, second_level: Sequence[str] = SECOND_LEVEL) -> Column:
    """The part of a host under which names are registered: its last two labels, or three below a second level.

    An address is its own domain.  A user, port or final dot does not count.
    """
    name = F.regexp_replace(host, BESIDE_NAME, "")
    second = F.element_at(F.split(F.concat(F.lit("..."), name), r"\."), -2)
    country = F.length(F.substring_index(name, ".", -1)) == 2
    labels = F.when(country & second.isin(*second_level), F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))
    return F.when(name.rlike(ADDRESS), name).otherwise(labels)


def suffix_of(domain: Column) -> Column:
    """What follows the first label of a domain; empty for addresses and single labels."""
    after = F.regexp_extract(domain, r"^[^.]*\.(.*)$", 1)
    return F.when(domain.rlike(ADDRESS), F.lit("")).otherwise(after)


def holding(groups: DataFrame, prior: Column) -> float:
    """Outcomes that the prior should weigh as, from how far the groups' shares lie from it.

    ``groups`` has the outcomes ``n`` and the ``blocked`` ones of each group.
    Shares no further away than chance allows give a strong prior.  The
    estimate starts from a weak one, which few groups hardly change.
    """
    n, chance = F.col("n"), prior * (1 - prior)
    found = groups.where("n > 0").agg(
        F.sum(n * (F.col("blocked") / n - prior) ** 2 - chance).alias("excess"), F.sum((n - 1) * chance).alias("most")
    ).first()
    alike = ((found["excess"] or 0.0) + 0.125) / ((found["most"] or 0.0) + 0.25)
    return 1 / min(max(alike, 0.001), 0.5) - 1


def reputation(outcomes: DataFrame, z: float = 1.645, second_level: Sequence[str] = SECOND_LEVEL) -> DataFrame:
    """(host, blocked_share, lower_bound) for every host of ``outcomes`` (host, verdict).

    A null verdict counts as no outcome; a host without any takes the
    estimate of its domain.  Without any outcome at all the share is 0.5.
    Outcomes are read once; the rest works on one stored row per host.
    """
    known = F.col("verdict").isNotNull().cast("long")
    counted = outcomes.groupBy("host").agg(F.sum(known).alias("n"), F.count_if(F.col("verdict") == BLOCK).alias("blocked"))
    domain = registered_domain(F.col("host"), second_level)
    hosts = stored(counted.withColumn("domain", domain).withColumn("suffix", suffix_of(F.col("domain"))), "hosts")

    def votes(df: DataFrame, *keys: str) -> DataFrame:
        """Each group of ``df`` that has outcomes counts once, with its share of blocked ones."""
        share = F.when(F.col("n") > 0, F.col("blocked") / F.col("n"))
        return df.groupBy(*keys).agg(F.count(share).alias("n"), F.coalesce(F.sum(share), F.lit(0.0)).alias("blocked"))

    def shrunk(df: DataFrame, prior: Column, prior_doubt: Column) -> DataFrame:
        """Add the posterior ``share`` of each group and ``doubt``, its variance."""
        weight = holding(df, prior)
        total, share = F.col("n") + weight, F.col("share")
        df = df.withColumn("share", (F.col("blocked") + weight * prior) / total)
        return df.withColumn("doubt", share * (1 - share) / (total + 1) + (weight / total) ** 2 * prior_doubt)

    domains = votes(hosts, "domain", "suffix")
    suffixes = votes(domains, "suffix")
    every = suffixes.agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")).first()
    n, blocked = every["n"] or 0, every["blocked"] or 0.0
    overall = (blocked + 1) / (n + 2)
    above = lambda df, key: df.select(key, F.col("share").alias("prior"), F.col("doubt").alias("prior_doubt"))
    prior = F.col("prior"), F.col("prior_doubt")
    suffixes = shrunk(suffixes, F.lit(overall), F.lit(overall * (1 - overall) / (n + 3)))
    domains = shrunk(domains.join(above(suffixes, "suffix"), "suffix"), *prior)
    rated = shrunk(hosts.join(above(domains, "domain"), "domain"), *prior)
    return rated.select("host", F.col("share").alias("blocked_share"), (F.col("share") - z * F.sqrt("doubt")).alias("lower_bound"))


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", limit: float = 0.5, second_level: Sequence[str] = SECOND_LEVEL
) -> DataFrame:
    """Add host, path, rule and verdict to every page; columns of these names are replaced.

    Where no rule fits, the verdict is "block" if the lower bound of the
    host's share of blocked pages is above ``limit``, else "allow".  Hosts
    are counted before pages meet their reputation, and Spark can split a
    host with very many pages in that join.
    """
    split = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = split.withColumns({"rule": rule, "verdict": verdict})
    rated = reputation(ruled.select("host", "verdict"), second_level=second_level).select("host", (F.col("lower_bound") > limit).alias("_bad"))
    judged = F.coalesce("verdict", F.when(F.col("_bad"), BLOCK).otherwise(ALLOW))
    return ruled.join(rated, "host").withColumn("verdict", judged).drop("_bad")

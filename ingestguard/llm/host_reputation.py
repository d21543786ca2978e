"""Filter URLs by rules and by the reputation of their hosts.

A host's share of good pages is estimated from labelled pages.  Few labels
say little, so the estimate is shrunk: a suffix towards all pages, a
registered domain towards its suffix, a host towards its domain.  Each level
is a beta-binomial whose prior strength is learned from how much its members
differ (empirical Bayes).  A host is blocked once even the upper bound of its
posterior stays below the required share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A host is blocked if its share of good pages is below this even at the upper bound.
REQUIRED_SHARE = 0.5
#: Standard deviations from the posterior mean to the upper bound (95 % one-sided).
BOUND_SDS = 1.645
#: Second-level names under which country suffixes register domains, as in co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: Column) -> Column:
    """What stands between the first :// and the path, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or null.  The rule ``example.com/en/`` fits that host and its
    subdomains where the path starts with ``/en/``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def _with_domain(hosts: DataFrame) -> DataFrame:
    """Add the public suffix and the registered domain of every host."""
    labels = F.split("host", r"\.")
    last, second = F.element_at(labels, -1), F.try_element_at(labels, F.lit(-2))
    long_suffix = F.coalesce((F.length(last) == 2) & second.isin(*SECOND_LEVEL), F.lit(False))

    def end(labels_kept: int) -> Column:
        return F.when(long_suffix, F.substring_index("host", ".", -labels_kept - 1)).otherwise(
            F.substring_index("host", ".", -labels_kept))

    return hosts.withColumn("suffix", end(1)).withColumn("domain", end(2))


def _strength(units: DataFrame, mean: Column) -> float:
    """How many pages the prior ``mean`` counts for in units with ``good`` of ``labelled`` pages.

    The more alike the pages within a unit are (method of moments), the less.
    """
    n, spread = F.col("labelled"), mean * (1 - mean)
    sums = units.agg(F.sum(F.pow(F.col("good") - n * mean, 2) - n * spread).alias("excess"),
                     F.sum(n * (n - 1) * spread).alias("pairs")).first()
    alike = min(max((sums["excess"] or 0) / (sums["pairs"] or 1), 0.001), 0.5)
    return 1 / alike - 1


def host_reputation(labelled_hosts: DataFrame) -> DataFrame:
    """host, share, sd from rows (host, good), where good is 1, 0 or null for an unlabelled page.

    A host's prior is what the other hosts of its domain tell, and theirs what
    the other domains of the suffix tell, so no page counts twice.  The prior
    is as uncertain as the domain's own share and the difference between
    hosts of a domain make it.
    """
    hosts = _with_domain(labelled_hosts.groupBy("host").agg(
        F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0.0)).alias("good"))).checkpoint()
    total = hosts.agg(F.sum("good").alias("good"), F.sum("labelled").alias("n")).first()
    overall = F.lit(((total["good"] or 0) + 1) / ((total["n"] or 0) + 2))

    suffixes = hosts.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled"))
    of_suffix = _strength(suffixes, overall)
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled")).join(
        suffixes.select("suffix", F.col("good").alias("suffix_good"), F.col("labelled").alias("suffix_labelled")), "suffix")
    domains = domains.withColumn("suffix_share", (overall * of_suffix + F.col("suffix_good") - F.col("good"))
                                 / (of_suffix + F.col("suffix_labelled") - F.col("labelled"))).checkpoint()
    of_domain = _strength(domains, F.col("suffix_share"))
    known = of_domain + F.col("domain_labelled") - F.col("labelled")
    placed = hosts.join(domains.select("domain", "suffix_share", F.col("good").alias("domain_good"),
                                       F.col("labelled").alias("domain_labelled")), "domain").withColumn(
        "mean", (F.col("suffix_share") * of_domain + F.col("domain_good") - F.col("good")) / known)
    # Only hosts beside other labelled ones show how much hosts of a domain differ.
    of_host = _strength(placed.where("domain_labelled > labelled"), F.col("mean"))
    strength = 1 / (1 / (known + 1) + 1 / (of_host + 1)) - 1
    a = F.col("mean") * strength + F.col("good")
    b = (1 - F.col("mean")) * strength + F.col("labelled") - F.col("good")
    return placed.select("host", (a / (a + b)).alias("share"), F.sqrt(a * b / (F.pow(a + b, 2) * (a + b + 1))).alias("sd"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, allow: Sequence[str] = (), block: Sequence[str] = (),
               required_share: float = REQUIRED_SHARE) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, share.

    ``outcomes`` has (page_id, good) for labelled pages, good being 1 or 0;
    several labels of a page are averaged.  A rule decides where one fits;
    elsewhere the host's reputation does.  A host without labels takes the
    estimate of its domain or suffix.  A null url has an empty host and path;
    repeated rows and null ids keep a row each; other columns are ignored.
    """
    urls = pages.select("page_id", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"),
                        F.coalesce(url_path(F.col("url")), F.lit("")).alias("path"))
    labels = outcomes.groupBy("page_id").agg(F.avg("good").alias("good"))
    reputation = host_reputation(urls.join(labels, "page_id", "left").select("host", "good"))
    rule = matching_rule(F.col("host"), F.col("path"), [*allow, *block])
    upper = F.col("share") + BOUND_SDS * F.col("sd")
    return (urls.join(reputation, "host").withColumn("rule", rule)
            .select("page_id", "host", "path", "rule",
                    F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isin(*block), "block")
                    .when(upper < required_share, "block").otherwise("allow").alias("verdict"), "share"))

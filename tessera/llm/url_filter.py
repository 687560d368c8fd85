"""URL filtering by rules and by host reputation.

Rules decide where one fits. All other pages are judged by their host's reputation, the share of bad
pages among labelled ones. Few hosts have many labels, so rates are shrunk step by step: the suffix
towards the overall rate, the registered domain towards its suffix, the host towards its
domain. Each step has a beta prior around the rate of the other pages above it. Its strength is estimated from how much
the rates on that level differ, and it never counts for more pages than those. A host is blocked if even the lower bound of its posterior exceeds
a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

#: (rule, verdict); a rule is a host followed by the start of a path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

#: Suffixes of two labels under which each name has an owner of its own: common national ones, then hosting services.
LONG_SUFFIXES = (
    "ac.jp", "ac.uk", "co.id", "co.il", "co.in", "co.jp", "co.kr", "co.nz", "co.th", "co.uk", "co.za", "com.ar", "com.au",
    "com.br", "com.cn", "com.co", "com.hk", "com.mx", "com.my", "com.pl", "com.sg", "com.tr", "com.tw", "com.ua", "com.vn",
    "edu.au", "edu.cn", "gov.au", "gov.br", "gov.cn", "gov.uk", "ne.jp", "net.au", "net.br", "net.cn", "or.jp", "or.kr",
    "org.au", "org.br", "org.cn", "org.nz", "org.uk", "org.za",
    "blogspot.com", "github.io", "gitlab.io", "herokuapp.com", "netlify.app", "pages.dev", "vercel.app", "wordpress.com")

#: Weakest and strongest prior, in labelled pages.
PRIOR_STRENGTH = (2.0, 1000.0)


def url_host(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    # Only A-Z: lower() would change other letters too.
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column) -> tuple[Column, Column]:
    """The public suffix of a host and its registered domain, which is the suffix plus one label.

    A suffix is the last label, or the last two if they are one of ``LONG_SUFFIXES``. User names, ports and a
    final dot do not count. An IP address has no suffix and is its own domain.
    """
    name = F.regexp_replace(F.regexp_replace(host, r"(?s)^.*@", ""), r"\.?(:[0-9]*)?\z", "")
    address = name.rlike(r"^(\[.*|[0-9]+(\.[0-9]+)*)\z")
    last_two = F.substring_index(name, ".", -2)
    long = last_two.isin(*LONG_SUFFIXES)
    return (F.when(address, "").when(long, last_two).otherwise(F.substring_index(name, ".", -1)),
            F.when(address, name).when(long, F.substring_index(name, ".", -3)).otherwise(last_two))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits a host or one above it and starts the path, and its verdict; null without one."""
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        rule_host, slash, rest = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _with_prior(level: DataFrame, above: DataFrame, key: str) -> DataFrame:
    """Add the prior of each row of ``level``: the rate ``base`` and the number of pages ``weight`` that it counts for.

    ``above`` has the totals ``all`` and ``all_bad`` of the level above and the prior of those, by ``key``. The rate comes
    from the pages beside the row's own. The weight matches the spread of the rates on this level beyond chance (method of
    moments), but never exceeds the number of those pages, if they are more than the weakest prior.
    """
    others = F.col("all") - F.col("n")
    joined = level.join(above, key).select(*level.columns, others.alias("others"), (
        (F.col("all_bad") - F.col("n_bad") + F.col("above_weight") * F.col("above_base")) / (others + F.col("above_weight"))).alias("base"))
    m = F.col("base")
    spread, room = joined.agg(F.sum(F.pow(F.col("n_bad") - F.col("n") * m, 2) - F.col("n") * m * (1 - m)),
                              F.sum(F.col("n") * (F.col("n") - 1) * m * (1 - m))).first()
    least, most = PRIOR_STRENGTH
    strength = most if not spread or spread * most <= room else max(least, room / spread - 1)
    return joined.withColumn("weight", F.greatest(F.lit(least), F.least(F.lit(float(strength)), F.col("others")))).drop("others")


def _as_above(level: DataFrame, key: str) -> DataFrame:
    return level.select(key, F.col("n").alias("all"), F.col("n_bad").alias("all_bad"), F.col("base").alias("above_base"),
                        F.col("weight").alias("above_weight"))


def host_reputation(pages: DataFrame, outcomes: DataFrame, deviations: float = 1.64) -> DataFrame:
    """``host, rate, lower, upper`` for every host of ``pages(page_id, host)``.

    ``outcomes(page_id, bad)`` labels some pages. A host without labels has the
    prior that the other hosts of its domain give it. ``lower`` and ``upper`` are the posterior mean minus and plus
    ``deviations`` standard deviations.
    """
    suffix, domain = registered_domain(F.col("host"))
    hosts = materialize(
        pages.join(outcomes, "page_id", "left").groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("n_bad"))
        .select("*", domain.alias("domain"), suffix.alias("suffix"), F.lit("").alias("root")), "host-tally")
    sums = [F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")]
    domains = hosts.groupBy("domain", "suffix", "root").agg(*sums)
    suffixes = domains.groupBy("suffix", "root").agg(*sums)
    above = _as_above(suffixes.groupBy("root").agg(*sums).withColumns({"base": F.lit(0.5), "weight": F.lit(1.0)}), "root")
    for level, key, next_key in ((suffixes, "root", "suffix"), (domains, "suffix", "domain")):
        above = _as_above(_with_prior(level, above, key), next_key)
    judged = _with_prior(hosts, above, "domain")
    total, bad = F.col("n") + F.col("weight"), F.col("n_bad") + F.col("weight") * F.col("base")
    rate = bad / total
    deviation = F.sqrt(rate * (1 - rate) / (total + 1))
    return judged.select("host", rate.alias("rate"), F.greatest(F.lit(0.0), rate - deviations * deviation).alias("lower"),
                         F.least(F.lit(1.0), rate + deviations * deviation).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, max_bad_rate: float = 0.5,
               rules: tuple[tuple[str, str], ...] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page; the verdict is ``allow`` or ``block``.

    ``outcomes(page_id, bad)`` holds labelled pages. The host is what stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    A-Z lower-cased; the path goes on to ``?`` or ``#``. Both are empty for null urls and those without
    ``://``. The longest fitting rule decides; without one, a host is blocked if the lower posterior bound
    of its share of bad pages exceeds ``max_bad_rate``. Rows without an id or with a repeated one are judged like others. Labels
    without an id or an outcome are left out, and a page labelled twice is bad if one label says so. Other columns are ignored.
    """
    labelled = outcomes.where("page_id IS NOT NULL AND bad IS NOT NULL").groupBy("page_id").agg(F.max("bad").alias("bad"))
    url = F.col(url_col)
    split = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    reputation = host_reputation(split.select("page_id", "host"), labelled).select("host", "lower")
    judged = F.when(F.col("lower") > max_bad_rate, "block").otherwise("allow")
    return split.join(reputation, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, judged).alias("verdict"))

"""Filtering URLs by rules and by the reputation of their host.

Pages whose outcome is known (allowed or blocked) say something about their
host, less about other hosts of the registered domain, and less again about
the suffix.  Each level's share of blocked pages is shrunk towards the level
above through a beta prior, whose strength is estimated from how much the
shares differ at that level.  A host is blocked when the lower bound of its
share of blocked pages lies above a limit, so a few bad pages are not enough.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.suffixes import PUBLIC_SUFFIXES
from basketry.llm.tables import saved

#: Hosts with more than this share of all pages count as frequent.
FREQUENT_SHARE = 1 / 1024


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower-cased, port included) and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def registered_domain(host: Column, suffixes: Collection[str] = PUBLIC_SUFFIXES) -> tuple[Column, Column]:
    """Registered domain and suffix of a host.

    ``suffixes`` are rules as the Public Suffix List writes them.  The longest
    that fits holds, exceptions (``!``) come first, and where none fits the
    last part of the host is its suffix.
    """
    name = F.regexp_replace(host, ":[0-9]*$", "")
    parts = F.size(F.split(name, r"\."))

    def last(n: int) -> Column:
        return F.substring_index(name, ".", -n)

    suffix, domain = last(1), last(2)
    plain = [rule for rule in suffixes if rule[0] not in "*!"]
    for n in range(2, 1 + max((rule.count(".") + 1 for rule in suffixes), default=1)):
        same = [rule for rule in plain if rule.count(".") == n - 1]
        above = [rule[2:] for rule in suffixes if rule.startswith("*.") and rule.count(".") == n - 1]
        fits = last(n).isin(same) | (parts >= n) & last(n - 1).isin(above)
        suffix, domain = F.when(fits, last(n)).otherwise(suffix), F.when(fits, last(n + 1)).otherwise(domain)
    for rule in (rule[1:] for rule in suffixes if rule[0] == "!"):
        n = rule.count(".") + 1
        suffix, domain = (F.when(last(n) == rule, last(m)).otherwise(c) for m, c in ((n - 1, suffix), (n, domain)))
    return domain, suffix


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The (verdict, rule) that fits a URL; the longest wins, and null means that none fits.

    A rule is a host followed by the start of a path, such as ``example.org/es/``;
    it holds for the host and its subdomains.
    """
    chosen = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chosen)
    return chosen


def _strength(counts: DataFrame, child: str, parent: str) -> float:
    """Strength of the prior from ``parent`` to ``child``, in pages.

    From the correlation of outcomes within a child, by comparing the spread
    between children with the spread within them.  Where no parent has two
    children it is 1 page.
    """
    children = counts.groupBy(parent, child).agg(F.sum("pages").alias("n"), F.sum("blocked").alias("y"))
    parents = children.groupBy(parent).agg(
        F.sum("n").alias("N"), F.sum("y").alias("Y"), F.count(F.lit(1)).alias("k"), F.sum(F.col("n") * F.col("n")).alias("n2"),
        F.sum(F.col("y") * F.col("y") / F.col("n")).alias("y2"))
    n, k, groups, within, between, even = parents.agg(
        F.sum("N"), F.sum("k"), F.count(F.lit(1)), F.sum(F.col("Y") - F.col("y2")),
        F.sum(F.col("y2") - F.col("Y") * F.col("Y") / F.col("N")), F.sum(F.col("n2") / F.col("N"))).first()
    if not n or k == groups or n == k:
        return 1.0
    within, between, size = within / (n - k), between / (k - groups), (n - even) / (k - groups)
    spread = between + (size - 1) * within
    correlation = min(0.99, max(0.001, (between - within) / spread if spread > 0 else 0.99))
    return 1 / correlation - 1


def host_verdicts(hosts: DataFrame, outcomes: DataFrame, limit: float = 0.5, deviations: float = 1.645,
                  suffixes: Collection[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """``host``, ``blocked_share`` (posterior mean), ``lower_bound`` and ``verdict`` of every distinct host.

    ``outcomes`` has ``host``, ``pages`` and ``blocked`` (how many of them were
    blocked).  The bound is the mean less ``deviations`` standard deviations
    of the posterior.  Without outcomes every host is allowed.
    """
    domain, suffix = registered_domain(F.col("host"), suffixes)
    levels = {"domain": domain, "suffix": suffix, "everything": F.lit("")}
    counts = outcomes.where("host is not null and pages > 0").groupBy("host").agg(
        F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked")).withColumns(levels)
    found = hosts.select("host").where("host is not null").distinct().withColumns(levels)
    total = counts.agg(F.sum("pages"), F.sum("blocked")).first()
    share: Column = F.lit(((total[1] or 0) + 0.5) / ((total[0] or 0) + 1.0))
    for level, above in (("suffix", "everything"), ("domain", "suffix"), ("host", "domain")):
        strength = _strength(counts, level, above)
        sums = counts.groupBy(level).agg(F.sum("pages").alias("n"), F.sum("blocked").alias("y"))
        n, y = (F.coalesce(c, F.lit(0)) for c in ("n", "y"))
        found = (found.join(sums, level, "left").withColumn("weight", n + F.lit(strength))
                 .withColumn("share", (y + F.lit(strength) * share) / F.col("weight")).drop("n", "y"))
        share = F.col("share")
    low = share - deviations * F.sqrt(share * (1 - share) / (F.col("weight") + 1))
    return found.select("host", share.alias("blocked_share"), low.alias("lower_bound"),
                        F.when(low > limit, "block").otherwise("allow").alias("verdict"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               suffixes: Collection[str] = PUBLIC_SUFFIXES, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_share``.

    Pages that a rule decides are the labelled outcomes from which the other
    pages' hosts are judged.  Null URLs and those without ``://`` have an empty
    host, which is judged like any other.  Repeated rows appear as they come,
    and other columns are ignored.  ``frequent_share`` only decides which hosts'
    pages are judged without a shuffle by host.
    """
    host, path = host_and_path(F.col(url_col))
    split = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    ruled = split.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    hosts = saved(ruled.groupBy("host").agg(
        F.count(F.lit(1)).alias("rows"), F.count("match").alias("pages"), F.count_if(F.col("match.verdict") == "block").alias("blocked")))
    judged = saved(host_verdicts(hosts, hosts, suffixes=suffixes).select("host", F.struct("blocked_share", "verdict").alias("learned")))
    # At most 1 / frequent_share hosts are frequent.  Their pages are judged where they lie, then spread by id.
    least = (hosts.agg(F.sum("rows")).first()[0] or 0) * frequent_share
    frequent = judged.join(hosts.where(F.col("rows") > least), "host", "left_semi").withColumnRenamed("learned", "known")
    settled = (ruled.join(F.broadcast(frequent), "host", "left")
               .withColumn("key", F.when(F.col("known").isNull(), F.col("host")).otherwise(F.concat(F.lit("/"), F.xxhash64("id", "path")))))
    learned = F.coalesce("known", "learned")
    return settled.join(judged.withColumnRenamed("host", "key"), "key", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce(F.col("match.verdict"), learned["verdict"]).alias("verdict"), learned["blocked_share"].alias("blocked_share"))

"""Judgement of web addresses by rules and by trust that spreads over links.

Rules decide for the addresses they fit.  For all others the link graph of hosts
does: trust starts at hosts that rules allow and follows links, distrust starts at
hosts that rules block and runs against links, towards those that point at them.
Both are personalised PageRank.  A host is blocked when distrust outweighs trust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import cut

#: Share of its score that a host passes on.
DAMPING = 0.85
#: Steps of the propagation; what is left after them is under 0.85 ** 24 = 2 %.
STEPS = 24
#: Steps between two lineage cuts.
STEPS_PER_CUT = 8
#: A host is blocked when its distrust is more than so many times its trust.
THRESHOLD = 1.0

Rule = tuple[str, str]  # verdict, host and path such as example.net/en/


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next / ? or #, with A-Z lower-cased; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule whose host or a subdomain of it, and whose path's start, fit."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links ``(source, target)`` between hosts.

    They are the absolute links in ``html``, and each host's tie with the domain it
    is a subdomain of, in both directions, down to two labels.
    """
    host = url_host(F.col("url"))
    out = pages.select(host.alias("source"), F.explode(F.array_distinct(
        F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*href\s*=\s*["']?(https?://[^/?#"'\s>]+)"""), 1)
    )).alias("link"))
    out = out.select("source", url_host(F.col("link")).alias("target")).distinct()
    names = pages.select(host.alias("host")).union(out.select("target")).distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    chains = names.where("host != ''").select(F.explode(F.arrays_zip(
        F.slice(parents, 1, F.greatest(F.size(parents) - 1, F.lit(0))).alias("source"),
        F.slice(parents, 2, F.size(parents)).alias("target"),
    )).alias("tie")).select("tie.source", "tie.target")
    return out.union(chains).union(chains.select("target", "source")).where("source != target and target != ''").distinct()


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of ``trust`` along ``links`` and ``distrust`` against them.

    ``seeds`` has ``host``, ``trust`` and ``distrust``, not negative.  Returns the
    same columns for every host that a score reaches.
    """
    both = links.select(F.lit(True).alias("good"), F.col("source").alias("host"), F.col("target").alias("next"))
    both = both.union(links.select(F.lit(False), "target", "source"))
    degrees = both.groupBy("good", "host").agg((DAMPING / F.count("*")).alias("part"))
    steps = cut(both.join(degrees, ["good", "host"]))
    kinds = F.explode(F.array(*(
        F.struct(F.lit(good).alias("good"), F.col(name).cast("double").alias("score")) for good, name in ((True, "trust"), (False, "distrust"))
    )))
    start = cut(seeds.select("host", kinds.alias("k")).select("k.good", "host", (F.col("k.score") * (1 - DAMPING)).alias("score")).where("score > 0"))
    scores = start
    for step in range(1, STEPS + 1):
        passed = scores.join(steps, ["good", "host"]).select("good", F.col("next").alias("host"), (F.col("score") * F.col("part")).alias("score"))
        scores = passed.union(start).groupBy("good", "host").agg(F.sum("score").alias("score"))
        if step % STEPS_PER_CUT == 0:
            scores = cut(scores)
    total = lambda good: F.coalesce(F.sum(F.when(F.col("good") == good, F.col("score"))), F.lit(0.0))
    return scores.groupBy("host").agg(total(True).alias("trust"), total(False).alias("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to ``pages``, without ``html``.

    Where no rule fits, ``rule`` is null and the host's scores decide.  A host that
    no score reaches, and the empty host of a null address or one without ://, is
    allowed.  Existing columns of these names are replaced.
    """
    added = ("host", "path", "rule", "verdict", "trust", "distrust")
    found = pages.drop("html", *added).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    found = found.withColumn("__rule", rule_for(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.coalesce(F.col("__rule.verdict") == verdict, F.lit(False)).cast("double"))
    seeds = found.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = propagate(host_links(pages.select("url", "html")), seeds)
    judged = found.join(scores, "host", "left").na.fill(0.0, ["trust", "distrust"])
    own = F.when(F.col("distrust") > THRESHOLD * F.col("trust"), "block").otherwise("allow")
    return judged.select(
        *(c for c in pages.columns if c != "html" and c not in added),
        "host", "path", F.col("__rule.rule").alias("rule"), F.coalesce("__rule.verdict", own).alias("verdict"), "trust", "distrust",
    )

"""URL filter: hand-written host and path rules, and a tree of path templates.

Where no rule fits a URL, its host's path-template tree decides.  Path segments
of a variable form (numbers, long identifiers) become wildcards at once.  Level
by level, sibling branches whose share of blocked pages cannot be told apart
from ``PRIOR`` are merged into one wildcard branch, so a segment keeps its own
branch only where labelled pages set it apart.  A template is blocked when the
smoothed share of its labelled pages that are blocked reaches ``REJECT``.

Everything is a DataFrame expression; the tree is built from counts per distinct
template, never from the pages of one host in one task.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir

DEPTH = 3
PRIOR = 0.1  # share of blocked pages expected where nothing is known
STRENGTH = 10.0  # labelled pages that the prior counts as
LEAST_LABELLED = 5
REJECT = 0.5


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased.
    Empty for a null URL and one without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule (``host/path``) that fits, or null.

    A rule fits its host and all subdomains when the path starts with the rule's."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rest = rule.partition("/")
        same = (host == rule_host) | host.endswith(f".{rule_host}")
        found.append(F.when(same & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _forms(path: Column) -> Column:
    """The first ``DEPTH`` segments, variable ones as wildcards; deeper paths end in ``**``."""
    plain = F.regexp_replace(path, r"[0-9a-fA-F-]{16,}", "{id}")
    segments = F.slice(F.split(F.regexp_replace(plain, r"[0-9]+", "{n}"), "/"), 2, DEPTH + 1)
    return F.when(F.size(segments) > DEPTH, F.concat(F.slice(segments, 1, DEPTH), F.array(F.lit("**")))).otherwise(segments)


def _template_purity(leaves: DataFrame) -> DataFrame:
    """For each (host, forms): its template and the template's smoothed share of blocked pages."""
    tree = leaves.withColumn("template", F.lit(""))
    branch = ["host", "template", "segment"]
    for level in range(DEPTH + 1):
        tree = tree.withColumn("segment", F.get("forms", F.lit(level)))
        apart = (
            tree.groupBy(*branch)
            .agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("bad"))
            .where(F.col("segment").isNotNull() & (F.col("n") >= LEAST_LABELLED))
            .where(F.abs(F.col("bad") - F.col("n") * PRIOR) > 2 * F.sqrt(F.col("n") * PRIOR * (1 - PRIOR)))
            .select(*branch, F.lit(True).alias("apart"))
        )
        step = F.when(F.col("segment").isNull(), "").when(F.col("apart"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        merged = tree.join(apart, branch, "left").withColumn("template", F.concat("template", step))
        tree = merged.drop("apart", "segment").checkpoint()  # else each level doubles the plan
    purity = tree.groupBy("host", "template").agg(
        ((F.sum("blocked") + PRIOR * STRENGTH) / (F.sum("labelled") + STRENGTH)).alias("purity")
    )
    return tree.select("host", "forms", "template").join(purity, ["host", "template"])


def judge_urls(pages: DataFrame, rules: Mapping[str, str], url_col: str = "url") -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; pages that a rule
    fits are also the labelled pages from which the templates learn.  A null URL
    and one without ``://`` have an empty host and path, and are judged as one
    template.  Extra columns pass through, except those named like a result,
    which are replaced; repeated rows are each judged and count each.
    """
    results = ("host", "path", "rule", "verdict", "template", "purity")
    shared_dir(pages.sparkSession)
    passed = [c for c in pages.columns if c not in results]
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    judged = (
        pages.select(F.struct(*passed).alias("page"), host.alias("host"), path.alias("path"))
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumns({"verdict": _action(F.col("rule"), rules), "forms": _forms(F.col("path"))})
    )
    leaves = (
        judged.groupBy("host", "forms")
        .agg(F.count("verdict").alias("labelled"), F.count_if(F.col("verdict") == "block").alias("blocked"))
        .checkpoint()
    )
    learnt = F.when(F.col("purity") >= REJECT, "block").otherwise("allow")
    return judged.join(_template_purity(leaves), ["host", "forms"], "left").select(
        "page.*", "host", "path", "rule", F.coalesce("verdict", learnt).alias("verdict"), "template", "purity"
    )


def _action(rule: Column, rules: Mapping[str, str]) -> Column:
    action = F.lit(None).cast("string")
    for name, what in rules.items():
        action = F.when(rule == name, F.lit(what)).otherwise(action)
    return action

"""URL filters: many pattern rules, few of them tried on any one URL.

Each rule is a regular expression plus the literal tokens that every URL it fits
must contain. Rules are indexed under the one of these tokens that the fewest
URLs have; the tokens of a URL fetch its candidate rules by an equi-join, and
only those run their expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class SiteRule:
    """Allow or block the pages of a host and its subdomains below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return rf"^(?:[^/]*\.)?{re.escape(self.host)}{re.escape(self.path)}"

    @property
    def tokens(self) -> list[str]:
        """Tokens that a fitting URL must have whole; the last one may go on unless a separator ends it."""
        found = re.findall(r"[^\W_]+", self.name, re.ASCII)
        return found if not found or not self.name[-1].isalnum() else found[:-1]


def rule_table(spark: SparkSession, rules: Iterable[SiteRule]) -> DataFrame:
    """Rules as a table (rule, pattern, tokens, verdict); the longest fitting rule decides."""
    rows = [
        F.struct(
            F.lit(r.name).alias("rule"),
            F.lit(r.pattern).alias("pattern"),
            F.array(*map(F.lit, r.tokens)).cast("array<string>").alias("tokens"),
            F.lit(r.verdict).alias("verdict"),
        )
        for r in rules
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next slash, question mark, hash or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(place: Column) -> Column:
    """The distinct ASCII letter-and-digit runs of a URL, and the empty token under which rules without tokens stand."""
    return F.array_union(F.split(place, "[^A-Za-z0-9]+"), F.array(F.lit("")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Decide every row of ``pages`` (page_id, url) by the longest rule that fits its host and path.

    Returns page_id, host, path, rule (null if none fits) and verdict (then
    ``default``), one row per input row. A null URL or one without ``://`` has
    an empty host and path. Of equally long rules the last in text order wins.
    Each distinct host and path is judged once, however many rows share it.
    """
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    found = placed.select("host", "path").distinct().withColumn("token", F.explode(_tokens(F.concat("host", "path"))))
    needed = rules.select("rule", F.explode("tokens").alias("token"))
    frequency = found.join(needed.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("urls"))
    rarest = (
        needed.join(frequency, "token", "left")
        .groupBy("rule")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token")).alias("rarest"))
    )
    index = rules.join(rarest, "rule", "left").select(F.coalesce("rarest.token", F.lit("")).alias("token"), "rule", "pattern", "verdict")
    fitting = found.join(index, "token").filter(F.expr("concat(host, path) RLIKE pattern"))
    best = fitting.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best"))
    return placed.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )

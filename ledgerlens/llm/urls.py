"""URL filter rules, looked up by their rarest literal token.

A rule is a piece of a URL without scheme: `||` at its start ties it to a host
or any of its subdomains, `*` stands for anything, all else is literal. Every
token that a matching URL must hold whole is literal too, so each rule waits
under the one that the fewest URLs have. A URL's tokens fetch the rules that
wait there, and only those run as regular expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.store import small_side, table

SEPARATORS = "[^a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """`label` names the rule in results; rules of a higher `tier` go first, then longer ones."""

    pattern: str
    verdict: str
    label: str
    tier: int = 0

    def regex(self) -> str:
        literal, start = self.pattern.removeprefix("||"), self.pattern.startswith("||")
        body = "[^\\n]*".join(re.sub(r"([^A-Za-z0-9/])", r"\\\1", part) for part in literal.split("*"))
        return ("^([^/]*\\.)?" if start else "") + body

    def tokens(self) -> list[str]:
        """Tokens that stand whole, between separators, in every URL that matches."""
        literal, start = self.pattern.removeprefix("||"), self.pattern.startswith("||")
        found = re.finditer("[a-z0-9]+", literal)
        whole = lambda m: (start if m.start() == 0 else literal[m.start() - 1] != "*") and m.end() < len(literal) and literal[m.end()] != "*"
        return sorted({m[0] for m in found if whole(m)})


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host, its subdomains and all paths that start with the given one."""
    return Rule("||" + site, verdict, site, tier=1)


SITES = [site_rule("net/", "block"), site_rule("example.net/en/", "allow"), site_rule("example.com/de/", "block"), site_rule("org/fr/", "allow")]
# Names that gambling, advertising and adult sites carry in their hosts and paths.
WORDS = "adserver banner bets casino cheap-pills doubleclick free-bets jackpot lottery porn poker sexcams slots tracker warez xxx".split()
DEFAULT_RULES = [*SITES, Rule("||adult-*", "block", "adult"), *(Rule(p.format(w), "block", w) for w in WORDS for p in ("||{}.", ".{}.", "/{}/", "-{}."))]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty without `://` or for null."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    host = part(r"(?s)^.*?://([^/?#]*)")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), part(r"(?s)^.*?://[^/?#]*([^?#]*)")


def judge(urls: DataFrame, rules: list[Rule], target_col: str) -> DataFrame:
    """`target`, `label`, `tier` and `verdict` of the strongest rule for each distinct URL that any rule fits.

    `target_col` holds host and path in one string. URLs that no rule fits and
    null ones give no row; an empty table or an empty rule list gives none.
    """
    spark = urls.sparkSession
    targets = urls.select(F.col(target_col).alias("target")).where("target is not null").distinct()
    # Rules without a whole token wait under '', which every URL has.
    tokens = targets.select("target", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower("target"), SEPARATORS)))).alias("token"))
    if not rules:
        return targets.select("target", *[F.lit(None).cast(t).alias(c) for c, t in (("label", "string"), ("tier", "int"), ("verdict", "string"))]).limit(0)
    rows = [
        F.struct(
            *[F.lit(v).alias(k) for k, v in (("id", i), ("regex", r.regex()), ("verdict", r.verdict), ("label", r.label), ("tier", r.tier), ("length", len(r.pattern)))],
            F.array(*map(F.lit, r.tokens() or [""])).alias("tokens"),
        )
        for i, r in enumerate(rules)
    ]
    table_of_rules = spark.range(1).select(F.inline(F.array(*rows)))
    waiting = table_of_rules.select("*", F.explode("tokens").alias("token"))
    counts = tokens.join(small_side(waiting.select("token").distinct()), "token", "left_semi").groupBy("token").agg(F.count("*").alias("n"))
    rarest = waiting.join(counts, "token").groupBy("id").agg(F.min_by("token", F.struct("n", "token")).alias("token"), F.count("*").alias("found"), F.first(F.size("tokens")).alias("needed"))
    # A rule with a token that no URL has fits none.
    index = table_of_rules.join(rarest.where("found = needed"), "id").select("token", "regex", "verdict", "label", "tier", "length")
    hits = tokens.join(small_side(index), "token").where(F.regexp_like("target", F.col("regex")))
    best = F.max_by(F.struct("label", "tier", "verdict"), F.struct("tier", "length", "label", "verdict"))
    return hits.groupBy("target").agg(best.alias("best")).select("target", "best.*")


def filter_urls(spark, data_dir: str) -> DataFrame:
    """Host, path, site rule and verdict for the URL of every row of `pages`."""
    host, path = split_url(F.col("url"))
    pages = table(spark, data_dir, "pages").select("page_id", host.alias("host"), path.alias("path")).withColumn("target", F.concat("host", "path"))
    judged = judge(pages, DEFAULT_RULES, "target")
    return pages.join(judged, "target", "left").select(
        "page_id", "host", "path", F.when(F.col("tier") == 1, F.col("label")).alias("rule"), F.coalesce("verdict", F.lit("allow")).alias("verdict")
    )

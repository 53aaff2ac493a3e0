"""Allow or block URLs by pattern rules, found through the rarest literal token of each rule."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropbook.sources.tables import read_table


@dataclass(frozen=True)
class UrlRule:
    """A pattern over ``host + path``.

    ``tokens`` are literal words that every matching URL has as whole words.
    Of the site rules that match, the one with the longest name decides;
    phrase rules decide only where no site rule matches.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    is_site: bool


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host, its subdomains and paths that start as given: ``example.com/en/``."""
    host, slash, path = site.partition("/")
    literal = host.lower() + slash + path
    # Only the last word of a path may go on in the URL.
    words = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", literal.lower())
    return UrlRule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(literal)}", tuple(words), True)


def phrase_rule(verdict: str, phrase: str) -> UrlRule:
    """A rule for whole words in a row, anywhere in host or path: ``cheap-pills``."""
    words = re.findall(r"[a-z0-9]+", phrase.lower())
    pattern = r"(?i)(?<![a-z0-9])" + "[^a-z0-9/]*".join(words) + r"(?![a-z0-9])"
    return UrlRule(phrase, verdict, pattern, tuple(words), False)


SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)
#: Names under which spam, gambling, adult and piracy sites advertise.
PHRASE_RULES = tuple(phrase_rule("block", phrase) for phrase in (
    "spam-farm", "link-farm", "cheap-pills", "online-pharmacy", "online-casino", "sports-betting",
    "payday-loans", "free-porn", "xxx-videos", "warez-download", "free-torrents", "keygen-crack"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _words(site: Column) -> Column:
    return F.array_distinct(F.split(F.lower(site), "[^a-z0-9]+"))


def rule_index(pages: DataFrame, rules: tuple[UrlRule, ...], url_column: str = "url") -> dict[str, list[UrlRule]]:
    """Each rule under its token that the fewest of all URLs have.

    Counts cover every row; only the counts of the rules' own tokens come back.  URLs may write
    a phrase's words as one (``cheappills``), so a phrase is also found under every run of its
    words that holds the rarest one.
    """
    known = F.array(*[F.lit(t) for t in sorted({t for r in rules for t in r.tokens})])
    url = F.col(url_column)
    found = pages.select(F.explode(F.array_intersect(_words(F.concat(url_host(url), url_path(url))), known)).alias("t"))
    counts = {row.t: row["count"] for row in found.groupBy("t").count().collect()}
    index: dict[str, list[UrlRule]] = {}
    for rule in rules:
        rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), -len(t), t))
        place, words = rule.tokens.index(rarest), len(rule.tokens)
        spellings = {rarest} if rule.is_site else {
            "".join(rule.tokens[a:b]) for a in range(place + 1) for b in range(place + 1, words + 1)}
        for spelling in sorted(spellings):
            index.setdefault(spelling, []).append(rule)
    return index


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = SITE_RULES + PHRASE_RULES,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per input row with the URL's host, path, deciding rule and verdict.

    The rules are indexed by their rarest token.  A URL's words fetch its
    candidate rules from the index, and only those run as regular expressions.
    Each row is judged alone, without a shuffle.  The rules travel in the query
    plan, which suits up to some thousand rules.

    A null URL and one without ``://`` have an empty host and path; no rule
    fits them, and they are allowed.  Repeated rows are judged alike.  Other
    columns are ignored.

    Columns: the id, ``host``, ``path``, ``rule`` (the site rule, or null),
    ``verdict``, ``phrase`` (the phrase rule that decided, or null).
    """
    if not all(rule.tokens for rule in rules):
        raise ValueError("every rule needs a literal word that ends before the rule does")
    index = rule_index(pages, rules, url_column)
    as_struct = lambda r: F.struct(F.lit(r.is_site).alias("is_site"), F.lit(len(r.name)).alias("size"),
                                   F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"),
                                   F.lit(r.pattern).alias("pattern"))
    keys = F.array(*[F.lit(t) for t in index])
    fetched = F.create_map(*[x for t, found in index.items()
                             for x in (F.lit(t), F.array(*[as_struct(r) for r in found]))])
    url, site = F.col(url_column), F.concat("host", "path")
    candidates = F.flatten(F.transform(F.array_intersect(_words(site), keys), lambda t: fetched[t]))
    best = F.array_max(F.filter(candidates, lambda r: F.rlike(site, r["pattern"])))
    return (pages.select(F.col(id_column), url_host(url).alias("host"), url_path(url).alias("path"))
            .withColumn("best", best)
            .select(id_column, "host", "path",
                    F.when(F.col("best.is_site"), F.col("best.name")).alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
                    F.when(~F.col("best.is_site"), F.col("best.name")).alias("phrase")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every URL of the ``pages`` table judged by the site and phrase rules."""
    return judge_urls(read_table(spark, tables_dir, "pages"))

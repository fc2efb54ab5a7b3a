"""Allow and block URLs by pattern rules, running few regular expressions per URL.

Each rule is filed under one literal token that any URL it fits must contain, namely the rule's rarest one in
the URLs at hand.  A URL's tokens fetch its candidate rules, and only these run their expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 10_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path together; ``tokens`` are whole lower-case
    alphanumeric words that every fitting URL has.  Of several fitting rules the longest name wins."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host with its subdomains and all paths that start as given, such as ``example.com/en/``."""
    host, slash, path = site.partition("/")
    tokens = re.findall("[a-z0-9]+", f"{host}{slash}{path}".lower())
    if path and re.search("[A-Za-z0-9]$", path):
        tokens.pop()  # the URL's word may go on
    return UrlRule(site, verdict, rf"\A(?:[^/]*\.)?{re.escape(host + slash + path)}", tuple(tokens))


def word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for a whole word anywhere in the host or path."""
    return UrlRule(word, verdict, rf"(?i)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", tuple(re.findall("[a-z0-9]+", word.lower())))


# Advertising, gambling, adult, pharmacy and spam pages carry no text worth training on.
UNWANTED = tuple(word_rule("block", w) for w in (
    "ads", "adserver", "doubleclick", "track", "tracker",
    "bet", "bets", "betting", "casino", "jackpot", "lottery", "poker", "slots",
    "adult", "escort", "nude", "porn", "sex", "xxx",
    "cialis", "pharmacy", "pills", "viagra",
    "spam", "torrent", "warez"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, letters A-Z lowered, and the path; both empty for null and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", "")).otherwise("")
    rest = F.coalesce(F.regexp_extract(rest, r"\A([^?#]*)", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    return F.translate(host, UPPER, LOWER), F.substring(rest, F.length(host) + 1, F.length(rest))


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(F.translate(address, UPPER, LOWER), "[^a-z0-9]+"))


def index_rules(addresses: DataFrame, rules: tuple[UrlRule, ...]) -> dict[str, list[UrlRule]]:
    """The rules by their rarest token in ``addresses(address)``; ties go to the first token in order."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit into the plan, judge_by_table takes any number")
    if any(not r.tokens for r in rules):
        raise ValueError("every rule needs a literal token")
    words = sorted({t for r in rules for t in r.tokens})
    counts = {r.token: r["count"] for r in addresses.select(F.explode(F.array_intersect(
        _tokens(F.col("address")), F.array(*map(F.lit, words)))).alias("token")).groupBy("token").count().collect()} if words else {}
    index: dict[str, list[UrlRule]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens, key=lambda t: (counts.get(t, 0), t)), []).append(rule)
    return index


def best_rule(address: Column, index: dict[str, list[UrlRule]]) -> Column:
    """The fitting rule with the longest name as a struct ``(length, name, verdict)``, or null."""
    if not index:
        return F.lit(None).cast("struct<length:int,name:string,verdict:string>")
    filed = F.create_map(*(c for token, rules in index.items() for c in (F.lit(token), F.array(*(F.struct(
        F.lit(len(r.name)).alias("length"), F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"), F.lit(r.pattern).alias("pattern"))
        for r in rules)))))
    held = F.array_intersect(_tokens(address), F.array(*map(F.lit, index)))
    candidates = F.flatten(F.transform(held, lambda t: F.element_at(filed, t)))
    fitting = F.filter(candidates, lambda r: F.rlike(address, r["pattern"]))
    return F.array_max(F.transform(fitting, lambda r: F.struct(r["length"].alias("length"), r["name"].alias("name"), r["verdict"].alias("verdict"))))


def judge(pages: DataFrame, site_rules: tuple[UrlRule, ...], general_rules: tuple[UrlRule, ...] = UNWANTED) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``.

    ``rule`` names the fitting site rule, which decides alone.  Other URLs are blocked if the longest fitting
    general rule says so, else allowed; so are null and malformed ones.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    addressed = split.withColumn("address", F.concat("host", "path"))
    site = best_rule(F.col("address"), index_rules(addressed, site_rules))
    general = best_rule(F.col("address"), index_rules(addressed, general_rules))
    return (addressed.withColumn("site", site).select("page_id", "host", "path", F.col("site.name").alias("rule"),
            F.coalesce("site.verdict", general["verdict"], F.lit("allow")).alias("verdict")))


def judge_by_table(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``, by any number of rules.

    ``rules(name, verdict, pattern, tokens)`` has the fields of ``UrlRule``.  Rules meet URLs in a join on their rarest token, and only the pairs that
    share it run an expression.  The longest name that fits decides, the last in code point order of several such; without one a
    page is allowed.  Each distinct address is judged once.  Rules with a null or without a token never fit.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path")).withColumn("address", F.concat("host", "path"))
    words = split.select("address").distinct().select("address", F.explode(_tokens(F.col("address"))).alias("token"))
    rules = rules.where("name IS NOT NULL AND verdict IS NOT NULL AND pattern IS NOT NULL").select("name", "verdict", "pattern", "tokens").distinct()
    listed = rules.select("*", F.explode(F.array_distinct("tokens")).alias("token"))
    counts = words.join(listed.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("urls"))
    filed = (listed.join(counts, "token", "left").groupBy("name", "verdict", "pattern")
             .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token")).alias("rarest")).select("name", "verdict", "pattern", "rarest.token"))
    best = (words.join(filed, "token").where(F.rlike("address", F.col("pattern"))).groupBy("address")
            .agg(F.max(F.struct(F.char_length("name").alias("length"), "name", "verdict")).alias("best")))
    return split.join(best, "address", "left").select(
        "page_id", "host", "path", F.col("best.name").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))

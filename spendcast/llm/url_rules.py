"""URL filters: pattern rules found through their rarest literal token.

Every rule names the tokens that any URL it matches must contain. Rules are indexed
by the one that is rarest in the URLs at hand, so a URL runs only the few regular
expressions whose token it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.tables import map_documents, read_table
from spendcast.session import ship_package

TOKEN = re.compile("[a-z0-9]+")
MAX_INDEX_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class UrlRule:
    """A regular expression over host + path, its verdict, and the tokens it needs."""

    name: str
    pattern: str
    verdict: str
    tokens: tuple[str, ...]
    weight: int


def site_rule(verdict: str, host: str, path: str) -> UrlRule:
    """A rule for a host with its subdomains and a path prefix; longer rules weigh more."""
    parts = TOKEN.findall(path.lower())
    if parts and re.search("[a-z0-9]$", path.lower()):
        parts.pop()
    return UrlRule(host + path, rf"\A(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", verdict,
                   (*TOKEN.findall(host), *parts), len(host + path))


def word_rule(word: str) -> UrlRule:
    """Block URLs with ``word`` standing alone between separators; below every site rule."""
    return UrlRule(f"word:{word}", rf"(?i)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", "block", (word,), 0)


SITE_RULES = (
    site_rule("allow", "com", "/"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
)
#: Words of advertising, gambling and adult addresses.
BLOCKED_WORDS = ("ads", "adserver", "doubleclick", "casino", "betting", "poker", "porn", "xxx", "escort", "warez")
RULES = SITE_RULES + tuple(map(word_rule, BLOCKED_WORDS))


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = re.split("[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def token_counts(urls: DataFrame, rules: Iterable[UrlRule]) -> dict[str, int]:
    """How often the rules' own tokens occur in the column ``url``."""
    wanted = sorted({t for rule in rules for t in rule.tokens})
    words = urls.select(F.explode(F.array_distinct(F.split(F.lower("url"), "[^a-z0-9]+"))).alias("token"))
    return {row["token"]: row["count"] for row in words.where(F.col("token").isin(wanted)).groupBy("token")
            .count().collect()}


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule] = RULES) -> DataFrame:
    """Judge every ``url``: ``page_id, host, path, rule, verdict``.

    The heaviest matching rule decides (ties: the longer host part, then the name);
    without one the verdict is ``allow`` and ``rule`` null. URLs that are null or lack
    ``://`` have an empty host and path and match nothing. Repeated rows give repeated
    results; other columns are ignored. Rules are shipped to every task, so they may take
    up to ``MAX_INDEX_BYTES``; more is an error, not a cut.
    """
    rules = tuple(rules)
    if sum(len(r.pattern) + len(r.name) + 200 for r in rules) > MAX_INDEX_BYTES:
        raise ValueError("the rules are too large to ship to every task")
    ship_package(pages.sparkSession)
    counts = token_counts(pages, rules)
    index: dict[str, list[int]] = {}
    for number, rule in enumerate(rules):
        rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
        index.setdefault(rarest, []).append(number)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compiled = [re.compile(rule.pattern) for rule in rules]
        for batch in batches:
            rows = []
            for url in batch["url"]:
                host, path = split_url(url)
                place = host + path
                best = None
                for token in {"", *TOKEN.findall(place.lower())} if place else ():
                    for number in index.get(token, ()):
                        rule = rules[number]
                        rank = (rule.weight, len(rule.name.partition("/")[0]), rule.name)
                        if (best is None or rank > best[0]) and compiled[number].search(place):
                            best = rank, rule
                rows.append((host, path, best and best[1].name, best[1].verdict if best else "allow"))
            out = pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)
            out.insert(0, "page_id", batch["page_id"].array)
            yield out

    return map_documents(pages.select("page_id", "url"), judge,
                         "host string, path string, rule string, verdict string", key="page_id")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the address of every page; ``rule`` names site rules, ``word`` the word found."""
    judged = judge_urls(read_table(spark, root, "pages"))
    by_word = F.col("rule").startswith("word:")
    return judged.select("page_id", "host", "path", F.when(~by_word, F.col("rule")).alias("rule"), "verdict",
                         F.when(by_word, F.substring("rule", 6, 1000)).alias("word"))

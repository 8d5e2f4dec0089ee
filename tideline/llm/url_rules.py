"""Allow and block rules for URLs, found through an index of literal tokens.

Every rule becomes a regular expression over ``host + path``. Each rule is
filed under one token that any matching URL must contain, the one that is
rarest in the URLs at hand. A URL's own tokens fetch the few rules that can
match it, and only those run their expression.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.session import ship_package

TOKEN = re.compile("[A-Za-z0-9]+")

#: Patterns for hosts and paths that hold no text worth keeping. ``*`` stands
#: for any characters, ``^`` for a separator or an end.
JUNK_PATTERNS = (
    "*spam-farm*", "*^casino^*", "*^poker^*", "*^porn^*", "*^xxx^*", "*^adult^*", "*^viagra^*", "*^torrent^*",
    "*^malware^*", "*^phishing^*", "*^doubleclick^*", "*^adserver^*", "*/wp-login*", "*/cgi-bin/*",
)


class UrlRule:
    """A host rule such as ``example.net/en/``, which fits the host and all
    its subdomains if the path starts like the rule's, or a pattern with
    ``*`` and ``^``."""

    def __init__(self, text: str, verdict: str, pattern: bool = False):
        self.text, self.verdict, self.pattern = text, verdict, pattern
        if pattern:
            parts = [re.escape(p) for p in re.split(r"([*^])", text)]
            self.expression = "".join({r"\*": "(?s:.*)", r"\^": r"(?:[^A-Za-z0-9]|\A|\Z)"}.get(p, p) for p in parts)
        else:
            host, _, path = text.partition("/")
            self.expression = r"(?:[^/]*\.)?" + re.escape(f"{host}/{path}")

    def tokens(self) -> list[str]:
        """Tokens that every matching URL has whole: those with a literal or
        implied separator on both sides."""
        fenced = self.text if self.pattern else f".{self.text}"
        return [m[0] for m in TOKEN.finditer(fenced)
                if m.start() and fenced[m.start() - 1] != "*" and m.end() < len(fenced) and fenced[m.end()] != "*"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def token_counts(addresses: DataFrame, tokens: list[str]) -> dict[str, int]:
    """In how many addresses each of ``tokens`` occurs; as few rows as tokens."""
    found = F.explode(F.array_distinct(F.regexp_extract_all("address", F.lit("([A-Za-z0-9]+)"), 1)))
    rows = addresses.select(found.alias("token")).filter(F.col("token").isin(tokens)).groupBy("token").count()
    return {r["token"]: r["count"] for r in rows.collect()}


class RuleIndex:
    """Rules by the rarest token that a matching address must contain."""

    def __init__(self, rules: list[UrlRule], frequency: dict[str, int]):
        self.by_token: dict[str, list] = defaultdict(list)
        self.always = []
        for rule in rules:
            entry = (rule.pattern, -len(rule.text), rule.text, rule.verdict, re.compile(rf"\A{rule.expression}"))
            tokens = rule.tokens()
            if tokens:
                self.by_token[min(tokens, key=lambda t: (frequency.get(t, 0), t))].append(entry)
            else:
                self.always.append(entry)

    def judge(self, address: str) -> tuple[str | None, str]:
        """The longest host rule that fits, else the verdict of the longest
        pattern that does, else allow."""
        fetched = [*self.always]
        for token in set(TOKEN.findall(address)):
            fetched += self.by_token.get(token, ())
        for pattern, _, text, verdict, expression in sorted(fetched, key=lambda e: e[:4]):
            if expression.match(address):
                return (None if pattern else text), verdict
        return None, "allow"


def judge_urls(pages: DataFrame, rules: dict[str, str], patterns: tuple[str, ...] = JUNK_PATTERNS,
               url: str = "url", id: str = "page_id") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` maps host rules to ``allow`` or ``block``; the longest fitting
    one decides. URLs that fit none are blocked if one of ``patterns`` fits,
    else allowed; their ``rule`` is null. Null URLs and those without ``://``
    have an empty host and path and are allowed. Repeated rows are judged
    once each.
    """
    ship_package(pages.sparkSession)
    host, path = split_url(F.col(url).cast("string"))
    rows = pages.select(F.col(id), host.alias("host"), path.alias("path"))
    every = [UrlRule(t, v) for t, v in rules.items()] + [UrlRule(p, "block", pattern=True) for p in patterns]
    tokens = sorted({t for rule in every for t in rule.tokens()})
    index = RuleIndex(every, token_counts(rows.select(F.concat("host", "path").alias("address")), tokens))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.judge(h + p) for h, p in zip(hosts, paths)], columns=["rule", "verdict"], dtype=object)

    return rows.withColumn("judged", judge("host", "path")).select(id, "host", "path", "judged.rule", "judged.verdict")

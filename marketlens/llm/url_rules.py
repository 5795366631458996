"""Allow and block rules for URLs, indexed by their rarest literal token.

A rule names a host and the beginning of a path, like ``example.net/en/``, and
holds for the host and all its subdomains. Each rule is compiled to a regular
expression and filed under the one of its literal tokens that fewest rules
share. The tokens of a URL fetch the rules filed under them, and only those
expressions run, so the cost of a URL does not grow with the number of rules.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[^\W_]+")


class Rule(NamedTuple):
    """``site`` is a host followed by the start of a path; ``verdict`` is allow or block."""

    site: str
    verdict: str


class RuleIndex:
    """Rules filed under their rarest token. Of the rules that fit, the longest wins."""

    def __init__(self, rules: Iterable[Rule]):
        rules = list(dict.fromkeys(Rule(self._site(site), verdict) for site, verdict in rules))
        tokens = [set(TOKEN.findall(self._closed_part(rule.site))) for rule in rules]
        counts = Counter(token for some in tokens for token in some)
        self.filed = defaultdict(list)
        for rule, some in zip(rules, tokens):
            # A rule without a token, such as one for every path "/", is always tried.
            rarest = min(some, key=lambda t: (counts[t], -len(t), t)) if some else ""
            host, slash, path = rule.site.partition("/")
            sites = rf"(?:[^/]*\.)?{re.escape(host)}" if host else r"[^/]*"
            rest = re.escape(slash + path) if slash else r"(?:/|$)"
            self.filed[rarest].append((len(rule.site), rule, re.compile(sites + rest)))

    @staticmethod
    def _site(site: str) -> str:
        host, slash, path = site.partition("/")
        return host.encode().lower().decode() + slash + path

    @staticmethod
    def _closed_part(site: str) -> str:
        """The part of a rule whose last token cannot go on in a URL."""
        path = site.partition("/")[2]
        return site[: len(site) - len(re.split(r"[\W_]", path)[-1])] if path else site

    def candidates(self, host: str, path: str) -> list:
        """The rules that share a token with the URL, the only ones that are tried."""
        tokens = {"", *TOKEN.findall(host), *TOKEN.findall(path)}
        return [filed for token in tokens for filed in self.filed.get(token, ())]

    def match(self, host: str, path: str) -> Rule | None:
        fitting = [
            (length, rule) for length, rule, pattern in self.candidates(host, path) if pattern.match(host + path)
        ]
        return max(fitting)[1] if fitting else None


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """The verdict on the ``url`` of every row of ``pages``.

    Adds ``host, path, rule, verdict`` to the columns of ``pages``, in place of
    any that have these names. ``rule`` is null and ``verdict`` is ``default``
    where no rule fits, as for a null URL or one without ``://``. The rules go
    to every task, so they have to fit into its memory; the pages do not.
    """
    index = RuleIndex(rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [index.match(*url) or Rule(None, default) for url in zip(host, path)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    parts = {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    judged = pages.withColumns(parts).withColumn("_judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")

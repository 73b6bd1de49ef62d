"""URL filter by rules for sites and a weighted vocabulary.

An Aho-Corasick automaton finds all listed terms in a URL in one pass.  A hit
counts if no letter or digit adjoins it.  One strict term rejects a URL, and so
do several different soft ones.  Rules for hosts and paths come first.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote_plus

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalclean.llm.common import ascii_lower, read_table

# Terms that name an unwanted subject by themselves, and terms that do so together.
STRICT = ("casino", "escorts", "hentai", "porn", "sexcam", "viagra", "warez", "xxx")
SOFT = (
    "ads", "adult", "bet", "bets", "betting", "bonus", "cheap", "clicks", "crack", "dating", "farm", "free", "hot",
    "jackpot", "loan", "loans", "pharmacy", "pills", "poker", "replica", "sex", "slots", "spam", "track", "win", "x",
)

SITE_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def vocabulary(strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT, soft_hits: int = 2) -> dict[str, int]:
    """Weights that reach ``soft_hits`` with one strict term or that many soft ones."""
    return dict.fromkeys(soft, 1) | dict.fromkeys(strict, soft_hits)


def weight(url: str, terms: ahocorasick.Automaton) -> int:
    """Sum of the weights of the different terms that stand alone in ``url``."""
    url = unquote_plus(url).lower()
    hits = {}
    for last, (term, value) in terms.iter(url):
        first = last + 1 - len(term)
        if not url[max(first - 1, 0) : first].isalnum() and not url[last + 1 : last + 2].isalnum():
            hits[term] = value
    return sum(hits.values())


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for a null URL or one without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return ascii_lower(host), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    terms: Mapping[str, int] | None = None,
    limit: int = 2,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for its ``url``.

    A rule is a host, a path from its first slash, and a verdict.  It fits the
    host and its subdomains where the URL's path starts with the rule's; the
    longest that fits decides and is returned as ``rule``.  Where none fits, a
    URL whose terms weigh ``limit`` or more is blocked.  A null URL has an
    empty host and path and is allowed.  Existing columns of these names are
    replaced.
    """
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append((slash + path, rule, verdict))
    weights = dict(vocabulary() if terms is None else terms)

    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term, value in weights.items():
            automaton.add_word(term, (term, value))
        automaton.make_automaton()

        def of(url: str | None, host: str, path: str) -> tuple[str | None, str]:
            labels = host.split(".")
            suffixes = (".".join(labels[i:]) for i in range(len(labels)))
            fits = [next((r for r in by_host.get(s, ()) if path.startswith(r[0])), None) for s in suffixes]
            best = max((f for f in fits if f), key=lambda f: len(f[1]), default=None)
            if best:
                return best[1:]
            return None, "block" if url and weights and weight(url, automaton) >= limit else "allow"

        for urls, hosts, paths in batches:
            yield pd.DataFrame([of(*x) for x in zip(urls, hosts, paths)], columns=["rule", "verdict"])

    host, path = host_and_path(F.col("url"))
    found = pages.withColumns({"host": host, "path": path})
    judged = F.pandas_udf(judge, "rule string, verdict string")("url", "host", "path")
    return found.withColumns({"rule": judged["rule"], "verdict": judged["verdict"]})


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")

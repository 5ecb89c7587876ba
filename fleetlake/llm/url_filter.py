"""URL filtering by host rules and a weighted vocabulary.

The longest rule that fits a URL decides.  Without one, an Aho-Corasick automaton finds
all vocabulary terms in one pass; a term counts if no letter touches it, and once however
often it occurs.  A strict term alone reaches the rejecting weight; soft terms reach it
together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that reject a URL on their own.
STRICT = (
    "bestiality", "camgirls", "cumshot", "escorts", "gangbang", "hardcore", "hentai", "milf", "nudes", "onlyfans",
    "porn", "porno", "pornhub", "rape", "sexcam", "warez", "xnxx", "xvideos", "xxx",
)
#: Terms that reject a URL when several distinct ones occur.
SOFT = (
    "adult", "baccarat", "bet", "betting", "bingo", "bonus", "casino", "cialis", "crack", "dating", "erotic",
    "escort", "fetish", "free", "gamble", "gambling", "girls", "jackpot", "keygen", "lingerie", "loan", "loans",
    "lottery", "nude", "payday", "pharmacy", "pills", "poker", "roulette", "sex", "sexy", "singles", "slots",
    "teen", "torrent", "viagra", "webcam",
)
REJECTING_WEIGHT = 3.0
VOCABULARY = {**dict.fromkeys(SOFT, 1.0), **dict.fromkeys(STRICT, REJECTING_WEIGHT)}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _automaton(vocabulary: Mapping[str, float]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in vocabulary.items():
        automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


def url_weight(url: str, automaton: ahocorasick.Automaton) -> float:
    """Sum of the weights of the distinct terms that stand in the URL as whole words."""
    url = url.lower()
    found = {}
    for end, (term, weight) in automaton.iter(url):
        if not url[end + 1 : end + 2].isalpha() and not url[: end + 1 - len(term)][-1:].isalpha():
            found[term] = weight
    return sum(found.values())


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty for null or without ``://``."""
    part = "://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, part, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def _longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = (), vocabulary: Mapping[str, float] = VOCABULARY
) -> DataFrame:
    """Allow or block every page by its URL.

    ``rules`` are ``(verdict, "host/path")``; a rule fits its host and all subdomains if the
    URL's path starts with the rule's.  Returns ``page_id``, ``host``, ``path``, ``rule`` (the
    deciding one or null), ``verdict`` and ``term_weight``.  A null URL has empty parts, no
    terms and is allowed; every row gives a row; other columns are ignored.
    """
    terms = dict(vocabulary)

    @F.pandas_udf("double")
    def weight(urls: pd.Series) -> pd.Series:
        automaton = _automaton(terms)
        return urls.map(lambda url: url_weight(url or "", automaton)).astype("float64")

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), weight("url").alias("term_weight"))
    by_terms = F.when(F.col("term_weight") >= REJECTING_WEIGHT, "block").otherwise("allow")
    return parts.withColumn("fit", _longest_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", by_terms).alias("verdict"), "term_weight"
    )

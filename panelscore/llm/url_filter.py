"""URL filter: host and path rules first, then a weighted vocabulary.

Rules name a host and a path prefix, like ``example.net/en/``; the longest fitting rule
decides. Where none fits, an Aho-Corasick automaton finds all vocabulary terms of the URL in
one pass. A term counts only where it stands alone between characters that are not letters
or digits. One strict term, or several distinct soft ones, block the page.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, rule) pairs; a rule is a host, which stands for its subdomains too, and a path.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
#: One of these is enough to block: words that hardly occur in other addresses.
STRICT_TERMS = (
    "adult", "bestiality", "blowjob", "bukkake", "camgirl", "camgirls", "camsex", "casino", "casinos", "cialis",
    "creampie", "cumshot", "erotik", "escorts", "gangbang", "hentai", "jackpot", "levitra", "milf", "milfs",
    "nudes", "porn", "porno", "pornos", "pornstar", "sexcam", "sexcams", "sexshop", "sexvideo", "sexvideos",
    "upskirt", "viagra", "warez", "xxx",
)
#: These have harmless uses and block only together.
SOFT_TERMS = (
    "ads", "bet", "bets", "betting", "bingo", "bonus", "bonuses", "cams", "cheap", "cheats", "clickbait",
    "crack", "cracked", "dating", "discount", "download-now", "escort", "farm", "fetish", "followers", "free",
    "gambling", "giveaway", "hack", "hookup", "hot", "keygen", "kredit", "lingerie", "loan", "loans",
    "lottery", "malware", "naked", "nude", "nulled", "payday", "pharmacy", "phishing", "pills", "poker",
    "prescription", "replica", "rolex", "roulette", "serial", "sex", "sexy", "singles", "slots", "spam",
    "swingers", "teen", "teens", "torrent", "torrents", "track", "wetten",
)
MIN_SOFT = 2
#: Most terms that a vocabulary table may hold.
MAX_TERMS = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct ``(verdict, rule)``; null if none does."""
    choice = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        at, slash, below = rule.partition("/")
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(slash + below)
        choice = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(choice)
    return choice


def read_vocabulary(terms: DataFrame) -> tuple[list[str], list[str]]:
    """The strict and the soft terms of a table with the columns ``term`` and ``strict`` (boolean; null:
    soft), in lower case. Null and blank terms are left out; a term listed as both is strict. Every
    task holds the vocabulary, so more than ``MAX_TERMS`` terms are an error."""
    term = F.lower(F.trim("term"))
    rows = (
        terms.select(term.alias("term"), F.coalesce("strict", F.lit(False)).alias("strict")).where("term <> ''")
        .groupBy("term").agg(F.max("strict").alias("strict")).orderBy("term").limit(MAX_TERMS + 1).collect()
    )
    if len(rows) > MAX_TERMS:
        raise ValueError(f"the vocabulary has more than {MAX_TERMS} terms")
    return [r.term for r in rows if r.strict], [r.term for r in rows if not r.strict]


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, weight in ((soft, 0), (strict, 1)):
        for term in terms:
            found.add_word(term, (term, weight))
    if len(found):
        found.make_automaton()
    return found


def term_hits(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """How many distinct strict and soft terms stand alone in ``url`` (in lower case)."""
    hits, automaton = set(), _automaton(strict, soft)
    for end, (term, weight) in automaton.iter(url) if len(automaton) else ():
        start = end - len(term) + 1
        if not url[max(0, start - 1) : start].isalnum() and not url[end + 1 : end + 2].isalnum():
            hits.add((term, weight))
    return sum(w for _, w in hits), sum(1 - w for _, w in hits)


def vocabulary_hits(strict: Sequence[str], soft: Sequence[str]) -> Callable[[Column], Column]:
    """A column function: the ``strict`` and ``soft`` hits of each URL (null: none)."""
    strict, soft = tuple(strict), tuple(soft)

    @F.pandas_udf("strict int, soft int")
    def hits(urls: pd.Series) -> pd.DataFrame:
        found = [term_hits(u, strict, soft) if isinstance(u, str) else (0, 0) for u in urls.str.lower()]
        return pd.DataFrame(found, columns=["strict", "soft"])

    return hits


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    min_soft: int = MIN_SOFT,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, strict_hits, soft_hits`` per row of ``pages``
    (``page_id``, ``url``); other columns are not read.

    A URL that is null or has no ``://`` has an empty host and path, so no rule fits it; its
    text is still searched for terms, and a null one is allowed. Repeated rows each get a
    verdict.
    """
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = parts.withColumn("chosen", longest_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "hits", vocabulary_hits(strict, soft)(F.col("url").cast("string"))
    )
    blocked = (F.col("hits.strict") > 0) | (F.col("hits.soft") >= min_soft)
    return found.select(
        "page_id", "host", "path", F.col("chosen.rule").alias("rule"),
        F.coalesce("chosen.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.col("hits.strict").alias("strict_hits"), F.col("hits.soft").alias("soft_hits"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """A verdict for every row of ``pages``."""
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"))

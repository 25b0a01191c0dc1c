"""Web page filtering by address: rules for hosts and paths, and a weighted vocabulary.

Rules name a host and the start of a path and decide for the host and all its subdomains; the
longest that fits wins. Addresses without a rule are judged by their words. An Aho-Corasick
automaton finds all vocabulary terms in one pass; a hit counts if no letter or digit adjoins it. One
strict term blocks an address, soft terms only when several different ones occur.
"""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that block an address on their own: adult content, gambling, medicine and other spam.
STRICT = ("adult", "porn", "porno", "xxx", "sex", "hentai", "escort", "escorts", "casino", "casinos", "gambling",
          "slots", "viagra", "cialis", "cheap-pills", "spam")
#: Terms that clean addresses have too; several different ones block.
SOFT = ("ads", "bet", "bets", "betting", "bonus", "cam", "cheap", "dating", "deal", "deals", "discount", "farm", "free", "girls", "jackpot",
        "live", "loan", "loans", "lottery", "nude", "pharmacy", "pills", "poker", "prize", "track", "tracker",
        "win", "winner")
SOFT_HITS = 2


#: Terms that a vocabulary may have; about 100 bytes each in every worker.
MOST_TERMS = 1_000_000


def vocabulary(strict: Iterable[str] = STRICT, soft: Iterable[str] = SOFT) -> ahocorasick.Automaton:
    """The automaton that finds all terms; one that is in both lists is strict. Terms are in lower case."""
    a = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in filter(None, terms):
            a.add_word(term, (term, is_strict))
    if len(a):
        a.make_automaton()
    return a


def vocabulary_of(terms: DataFrame, most: int = MOST_TERMS) -> ahocorasick.Automaton:
    """The vocabulary in a table with the columns ``term`` and ``kind``: ``strict``, anything else is soft.

    Terms are put in lower case; null and empty ones are left out. More than ``most`` different terms
    are an error, since every worker holds the vocabulary.
    """
    rows = (terms.select(F.lower("term").alias("term"), F.coalesce(F.col("kind") == "strict", F.lit(False)).alias("strict"))
            .filter("term != ''").groupBy("term").agg(F.max("strict").alias("strict")).limit(most + 1).collect())
    if len(rows) > most:
        raise ValueError(f"more than {most} terms")
    return vocabulary([r.term for r in rows if r.strict], [r.term for r in rows if not r.strict])


def unwanted(address: str, terms: ahocorasick.Automaton, soft_hits: int = SOFT_HITS) -> bool:
    """Whether an address has one strict term or ``soft_hits`` different soft ones."""
    text, found = address.lower(), set()
    if not len(terms):
        return False
    for end, (term, is_strict) in terms.iter(text):
        start = end - len(term) + 1
        if text[start - 1:start].isalnum() or text[end + 1:end + 2].isalnum():
            continue
        if is_strict:
            return True
        found.add(term)
        if len(found) >= soft_hits:
            return True
    return False


def fitting_rule(host: str, path: str, rules: dict[str, dict[str, str]]) -> str | None:
    """The longest rule for this host or a domain above it whose path the address starts with."""
    best, labels = None, host.split(".")
    for i in range(len(labels)):
        domain = ".".join(labels[i:])
        for start in rules.get(domain, ()):
            if path.startswith(start) and (best is None or len(domain + start) > len(best)):
                best = domain + start
    return best


def judge(pages: DataFrame, rules: dict[str, str], terms: ahocorasick.Automaton | None = None, soft_hits: int = SOFT_HITS,
          id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: the id, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``rules`` maps host and path start, such as ``example.com/en/``, to a verdict. The host follows
    the first ``://`` up to a slash, question mark, hash or the end, with A-Z in lower case; the path
    runs on to a question mark, hash or the end. Null addresses and those without ``://`` have an
    empty host and path, no rule, and are judged by their words. Repeated rows are judged alike.
    ``terms`` is the vocabulary, by default :data:`STRICT` and :data:`SOFT`; each worker gets it once.
    """
    nested: dict[str, dict[str, str]] = {}
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        nested.setdefault(host, {})[slash + path] = verdict

    shared = pages.sparkSession.sparkContext.broadcast(vocabulary() if terms is None else terms)

    @F.pandas_udf("rule string, verdict string")
    def decide(url: pd.Series, host: pd.Series, path: pd.Series) -> pd.DataFrame:
        rows, known = [], shared.value
        for u, h, p in zip(url, host, path):
            rule = fitting_rule(h, p, nested)
            rows.append((rule, rules[rule] if rule else "block" if unwanted(u, known, soft_hits) else "allow"))
        return pd.DataFrame(rows, columns=["rule", "verdict"], dtype=object)

    url = F.coalesce(F.col(url_col), F.lit(""))
    part = lambda n: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = pages.select(F.col(id_col), url.alias("_url"), F.translate(part(1), upper, lower).alias("host"), part(2).alias("path"))
    judged = split.withColumn("_v", decide("_url", "host", "path"))
    return judged.select(id_col, "host", "path", "_v.rule", "_v.verdict")

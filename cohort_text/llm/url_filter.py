"""URL filter: rules for hosts and paths, then a weighted vocabulary of URL terms.

One Aho-Corasick automaton finds all terms of the vocabulary in a URL at once.  A term
counts only as a whole word, so "essex" holds no "sex".  Each distinct term adds its
weight once, whatever its forms: a strict term rejects the URL by itself, a soft one only
together with others.
"""

from __future__ import annotations

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_text.llm.rows import with_columns

# (host, path, verdict): a rule holds for the host and its subdomains.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
# Forms of one word stand together and count once.  A strict term rejects a URL by itself.
STRICT = ("porn porno pornos", "xxx", "hentai", "escort escorts", "camgirl camgirls", "milf milfs", "nsfw", "adult-x", "x-rated", "sexcam sexcams",
          "sexshop", "casino casinos", "viagra", "cialis", "warez", "keygen keygens", "payday-loan payday-loans", "sportsbook sportsbooks",
          "slot-machine slot-machines", "buy-followers")
# Two of these reject a URL, or one of them with one of the weaker terms that advertisements use.
SOFT = ("sex sexy", "nude nudes naked", "webcam webcams", "bet bets betting", "poker", "jackpot jackpots", "pill pills", "torrent torrents",
        "crack cracked cracks", "replica replicas", "adult adults", "slots")
FAINT = ("free", "cheap", "hot", "dating singles", "bonus bonuses", "win winner winners", "prize prizes", "discount discounts", "loan loans", "crypto",
         "pharmacy", "download downloads")
REJECT_AT, SOFT_WEIGHT, FAINT_WEIGHT = 1.0, 0.75, 0.25


def host_of(url: Column) -> Column:
    """Host between the first ``://`` and ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Path between the host and ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _vocabulary():
    terms = ahocorasick.Automaton()
    for entries, weight in ((FAINT, FAINT_WEIGHT), (SOFT, SOFT_WEIGHT), (STRICT, REJECT_AT)):
        for entry in entries:
            for word in entry.split():
                terms.add_word(word, (word, entry, weight))
    terms.make_automaton()

    def weigh(url: str | None) -> float:
        text, found = (url or "").lower(), {}
        for end, (word, entry, weight) in terms.iter(text):
            start = end + 1 - len(word)
            if not text[start - 1:start].isalpha() and not text[end + 1:end + 2].isalpha():
                found[entry] = weight
        return sum(found.values())

    return lambda urls: ([weigh(url) for url in urls],)


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``pages(url, ...)`` with ``host``, ``path``, ``rule``, ``term_weight`` and ``verdict``.

    The longest rule whose host is the URL's or a parent of it, and whose path the URL's
    path starts with, decides; ``rule`` names it.  Without a rule the vocabulary decides:
    ``block`` from a weight of ``REJECT_AT`` on, else ``allow``.  A null URL or one
    without ``://`` has an empty host and path.
    """
    rule = verdict = F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    weighed = with_columns(pages.withColumn("url", F.col("url").cast("string")), "term_weight double", _vocabulary, inputs=("url",))
    return weighed.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}) \
        .withColumns({"rule": rule, "verdict": F.coalesce(
            verdict, F.when(F.col("term_weight") >= REJECT_AT, "block").otherwise("allow"))})

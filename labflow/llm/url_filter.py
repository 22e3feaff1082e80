"""Which web pages to leave out, told from their addresses alone.

Rules for hosts and paths come first; the most specific one that fits decides.
All other addresses are searched for the terms of a weighted vocabulary, in one
Aho-Corasick pass. A term counts only where no letter or digit touches it, so
that ``xxx`` isn't found in ``xxxl``. A strict term rejects an address by
itself, a soft one only together with a different one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.sources.tables import table_path

# (host with path, verdict)
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

# Words of addresses that lead to adult pages, gambling, sales tricks and link farms.
STRICT_TERMS = (
    "blackjack casino escorts gangbang hentai milf phentermine porn porno roulette sexcam sexcams spam tramadol "
    "viagra xxx"
).split()
SOFT_TERMS = (
    "ad ads adult babes bet bets betting bonus buy cam cams cheap cialis click clicks coupon dating discount "
    "earn escort farm fetish free gratis gratuit hot jackpot kostenlos links loan loans lottery naked nude odds "
    "offer payday pharmacy pills poker popup promo replica sex sexo sexy slots spins track tracker win x"
).split()
# Distinct terms found in an address reject it when their weights reach this sum.
REJECT_WEIGHT = 2
VOCABULARY = {**dict.fromkeys(SOFT_TERMS, 1), **dict.fromkeys(STRICT_TERMS, REJECT_WEIGHT)}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and ``/``, ``?`` or ``#``, A-Z in small letters, and the path after it.

    Both are empty for a null address or one without ``://``.
    """
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def deciding_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` that fits and its verdict; nulls if none does.

    A rule fits its host, all subdomains of it, and the paths that begin with its own.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def terms_in(address: Column, vocabulary: Mapping[str, int]) -> Column:
    """The distinct terms of ``vocabulary`` that stand in ``address`` as words, in alphabetical order."""
    automaton = ahocorasick.Automaton()
    for term in vocabulary:
        automaton.add_word(term, term)
    automaton.make_automaton()

    @F.arrow_udf("array<string>")
    def found(addresses: pa.Array) -> pa.Array:
        rows = []
        for value in addresses:
            text = f" {value.as_py()} "
            rows.append(sorted({
                term for end, term in automaton.iter(text)
                if not text[end + 1].isalnum() and not text[end - len(term)].isalnum()
            }))
        return pa.array(rows, pa.list_(pa.string()))

    return found(address)


def judged_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, vocabulary: Mapping[str, int] = VOCABULARY
) -> DataFrame:
    """``(page_id, host, path, rule, verdict, terms)`` for every row of ``pages (page_id, url)``.

    ``verdict`` is ``allow`` or ``block``. Where no rule fits, ``rule`` is null
    and the address is blocked if the weights of its distinct ``terms`` in host
    and path, letter case aside, reach ``REJECT_WEIGHT``. Addresses that are
    null, empty or without ``://`` have no terms and are allowed. Repeated rows
    are judged one by one; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = deciding_rule(F.col("host"), F.col("path"), rules)
    terms = terms_in(F.lower(F.concat("host", "path")), vocabulary)
    weights = F.create_map(*[F.lit(x) for pair in vocabulary.items() for x in pair])
    weight = F.aggregate("terms", F.lit(0), lambda total, term: total + weights[term])
    judged = parts.select("*", rule.alias("rule"), verdict.alias("verdict"), terms.alias("terms"))
    by_terms = F.when(weight >= REJECT_WEIGHT, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("verdict", by_terms))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages does their address rule out?"""
    return judged_urls(spark.read.parquet(table_path(sf_dir, "pages")))

"""Judging web addresses by host rules and by a weighted vocabulary.

Rules come first: the longest rule that fits a host and the start of its path
decides. Other addresses are searched for terms, all at once by an Aho-Corasick
automaton. A term counts only where no letter or digit touches it, and once
however often it occurs. An address is blocked if its terms weigh ``LIMIT`` or
more together: one strict term does, soft ones, each harmless alone, only with others.
"""

from __future__ import annotations

from functools import lru_cache
from math import fsum
from pathlib import Path

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Weights of terms found in gambling, pornographic, pharmacy-spam and link-farm addresses.
VOCABULARY = Path(__file__).with_name("url_terms.csv")
#: The weight that blocks. A term that reaches it alone is strict, any other is soft.
LIMIT = 1.0
#: (verdict, host and start of the path)
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with
    A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """(rule, verdict) of the longest rule whose host is this host or a domain
    above it and whose path this path starts with; null if none fits."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, _, start = rule.partition("/")
        fit = F.endswith(F.concat(F.lit("."), host), F.lit(f".{domain}")) & F.startswith(path, F.lit(f"/{start}"))
        fits.append(F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def vocabulary(file: str | Path = VOCABULARY) -> dict[str, float]:
    """Lower-case terms and their weights from a CSV file with these two columns."""
    table = pd.read_csv(file, dtype={"term": str, "weight": float}, keep_default_na=False)
    return dict(zip(table["term"], table["weight"]))


@lru_cache(maxsize=4)
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(term, term)
    found.make_automaton()
    return found


def terms_in(address: str, terms: tuple[str, ...]) -> set[str]:
    """The terms that stand alone in a lower-case address."""
    found = _automaton(terms)
    return {term for last, term in (found.iter(address) if terms else ())
            if not (address[last + 1:last + 2].isalnum() or address[:last - len(term) + 1][-1:].isalnum())}


def judged_urls(pages: DataFrame, url_column: str = "url", rules: tuple[tuple[str, str], ...] = RULES,
                weights: dict[str, float] | None = None, limit: float = LIMIT) -> DataFrame:
    """Add a struct ``judged`` of host, path, rule, verdict and the strict and
    soft terms found in host and path; queries and fragments hold tracking
    values and are not searched. A null address, or one without ``://``, has an
    empty host and path and is allowed. A column ``judged`` is replaced. Without
    ``weights``, those of ``VOCABULARY`` are taken."""
    weights = vocabulary() if weights is None else weights
    known = tuple(weights)

    @F.pandas_udf("struct<strict:array<string>,soft:array<string>,weight:double>")
    def terms(address: pd.Series) -> pd.DataFrame:
        found = [sorted(terms_in(a, known)) for a in address]
        return pd.DataFrame({"strict": [[t for t in ts if weights[t] >= limit] for ts in found],
                             "soft": [[t for t in ts if weights[t] < limit] for ts in found],
                             "weight": [fsum(weights[t] for t in ts) for ts in found]})

    host, path = host_of(F.col(url_column)), path_of(F.col(url_column))
    found = F.struct(host.alias("host"), path.alias("path"), rule_for(host, path, rules).alias("rule"), terms(F.lower(F.concat(host, path))).alias("terms"))
    verdict = F.coalesce("judged.rule.verdict", F.when(F.col("judged.terms.weight") >= limit, F.lit("block")).otherwise(F.lit("allow")))
    return pages.withColumn("judged", found).withColumn("judged", F.struct(
        "judged.host", "judged.path", "judged.rule.rule", verdict.alias("verdict"), "judged.terms.strict", "judged.terms.soft"))


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every address of the ``pages`` table."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judged_urls(pages).select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict", "judged.strict", "judged.soft")

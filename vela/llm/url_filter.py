"""Allow and block lists for web addresses, matched as browsers match lists of unsafe sites.

An address stands for many expressions: each suffix of its host with each directory that its
path begins with. An expression is looked up by the beginning of its digest, which is short
to join on, and counts if the whole digest is that of a rule. Of several rules the longest
decides. Only as many parts of an address are expanded as any rule has.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX = 8  # hex digits, 32 bits


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")


def host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    found = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: str) -> Column:
    return F.sha2(F.col(expression), 256)


def _digest(text: str) -> Column:
    return F.sha2(F.col(text), 256)


def _texts(rules: DataFrame) -> DataFrame:
    """Rules as ``rule, blocks, whole, prefix``; of equal ones that block and allow, the block counts."""
    texts = rules.where("host != '' AND path LIKE '/%' AND path LIKE '%/'").select(F.concat("host", "path").alias("rule"), "verdict")
    texts = texts.groupBy("rule").agg(F.max(F.col("verdict") == "block").alias("blocks"))
    return texts.select("rule", "blocks", _digest("rule").alias("whole"), F.left(_digest("rule"), F.lit(PREFIX)).alias("prefix"))


def _expressions(sites: DataFrame, hosts: int, directories: int) -> DataFrame:
    """Each suffix of a host with each directory at the beginning of its path, up to these numbers of parts."""
    suffixes = f"transform(sequence(1, least({hosts}, size(split(host, '[.]')))), n -> substring_index(host, '.', -n))"
    beginnings = f"transform(sequence(1, least({directories}, size(split(path, '/')) - 1)), n -> concat(substring_index(path, '/', n), '/'))"
    pairs = f"flatten(transform({suffixes}, h -> transform({beginnings}, d -> concat(h, d))))"
    found = sites.where("host != '' AND path LIKE '/%'").select("address", F.explode(F.expr(pairs)).alias("expression"))
    return found.select("address", F.left(_digest("expression"), F.lit(PREFIX)).alias("prefix"), _digest("expression").alias("digest"))


def judge(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """The rows with ``host, path, rule, verdict``; other columns stay, but for these four names.

    ``rules`` has ``host, path, verdict``, with hosts in lower case. A rule fits its host and
    all hosts below it where the path begins with the rule's, which is a directory and so
    begins and ends with ``/``; rules of another form fit nothing. The longest text of host
    and path wins. Where no rule fits, ``rule`` is null and the verdict is ``default``; so it
    is for addresses that are null or have no ``://``. Each address is looked up once, however
    many rows have it. Lists that Spark finds small are broadcast, others joined by shuffling.
    """
    rules = rules.select("host", "path", "verdict")
    deepest = rules.agg(F.max(F.size(F.split("host", "[.]"))), F.max(F.size(F.split("path", "/")) - 1)).first()
    address = F.col(url).alias("address")
    sites = urls.where(F.contains(F.col(url), F.lit("://"))).select(address).distinct().select("address", host(F.col("address")).alias("host"), path(F.col("address")).alias("path"))
    fitting = _expressions(sites, *(max(n or 0, 1) for n in deepest)).join(_texts(rules), "prefix").where("digest = whole")
    best = fitting.groupBy("address").agg(F.max(F.struct(F.char_length("rule").alias("size"), "rule", "blocks")).alias("best"))
    rows = urls.drop("host", "path", "rule", "verdict")
    found = rows.join(best, rows[url] == best["address"], "left")
    verdict = F.when(F.col("best.blocks"), "block").when(~F.col("best.blocks"), "allow").otherwise(default)
    return found.select(*[rows[c] for c in rows.columns], host(rows[url]).alias("host"), path(rows[url]).alias("path"), F.col("best.rule").alias("rule"), verdict.alias("verdict"))

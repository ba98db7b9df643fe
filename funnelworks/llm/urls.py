"""URL filtering by rules, word segmentation and naive Bayes.

Rules decide the urls they fit. Those urls teach a multinomial naive Bayes model, which
decides the others. Its features are the words of host and path. Host names often run words
together, so each part of a host is segmented first: a Viterbi pass finds the split with the
largest product of unigram probabilities.

Unigrams and class counts cover all pages and are kept by word, in Spark tables. Each distinct
part of a host is split once, with the counts of the words found in it, so what the driver and
the tasks hold doesn't grow with the pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm.components import checkpointed

#: (verdict, host, start of the path). A rule fits its host and all subdomains.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Host words of unwanted sites, counted as if only blocked urls had them, and often.
UNWANTED = ("ads", "adult", "bets", "casino", "cheap", "farm", "pills", "spam", "track", "win")

_LONGEST_WORD = 20
_SMOOTH = 0.01
_LETTERS = r"[\p{L}\p{Nl}\p{No}]+"
#: Weights are added as whole multiples of this, so that their order doesn't matter.
_GRAIN = 2.0**-32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a url; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, else nulls."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, at, begin in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == at) | F.endswith(host, F.lit("." + at))) & F.startswith(path, F.lit(begin))
        name = F.when(fits, at + begin).otherwise(name)
        verdict = F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _tokens(text: Column) -> Column:
    """Runs of letters and of digits; numbers count as one word."""
    found = F.regexp_extract_all(text, F.lit(_LETTERS + r"|\p{Nd}+"), F.lit(0))
    return F.transform(found, lambda w: F.when(F.rlike(w, F.lit(r"^\p{Nd}")), "0").otherwise(w))


def _substrings(name: Column) -> Column:
    """All distinct substrings that may be words."""

    def starting(at: Column) -> Column:
        most = F.least(F.lit(_LONGEST_WORD), F.length(name) - at + 1)
        return F.transform(F.sequence(F.lit(1), most), lambda size: F.substr(name, at, size))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.length(name)), starting)))


def split_name(name: str, counts: dict[str, int], total: float) -> list[str]:
    """The most probable split of ``name`` into words (the one with the longer last word, on ties).

    ``counts`` has the known words among its substrings, ``total`` is the count of all words.
    """

    def chance(word: str) -> float:
        known = counts.get(word)
        # An unknown word is less likely the longer it is.
        return log(known / total) if known else log(10 / total) - len(word) * log(10)

    best, cut = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = [(best[i] + chance(name[i:end]), -i) for i in range(max(0, end - _LONGEST_WORD), end)]
        score, start = max(options)
        best.append(score)
        cut.append(-start)
    out, end = [], len(name)
    while end:
        out.append(name[cut[end] : end])
        end = cut[end]
    return out[::-1]


def _unwanted(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*map(F.lit, UNWANTED))).alias("word"))


def unigram_counts(parts: DataFrame) -> DataFrame:
    """Counts of words that stand alone: path words and the parts of hyphenated names."""
    names = F.filter(F.split("host", r"\."), lambda x: F.contains(x, F.lit("-")))
    text = F.concat_ws(" ", F.lower("path"), F.array_join(names, " "))
    words = parts.select(F.explode(F.regexp_extract_all(text, F.lit(_LETTERS), F.lit(0))).alias("word"))
    return words.unionByName(_unwanted(parts.sparkSession)).groupBy("word").agg(F.count("*").alias("n"))


def host_words(parts: DataFrame) -> DataFrame:
    """The words of each distinct host: ``host`` and ``word``, one row per occurrence."""
    counts = checkpointed(unigram_counts(parts))
    total = float(counts.agg(F.sum("n")).first()[0]) + 1
    named = parts.select("host").distinct().select("host", F.explode(_tokens(F.col("host"))).alias("name"))
    names = named.select("name").distinct()
    found = names.select("name", F.explode(_substrings(F.col("name"))).alias("word")).join(counts, "word")
    known = found.groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("name").to_pylist(), batch.column("known").to_pylist())
            words = [split_name(name, dict(known or ()), total) for name, known in pairs]
            columns = [batch.column("name"), pa.array(words, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["name", "words"])

    words = names.join(known, "name", "left").mapInArrow(split, "name string, words array<string>")
    return named.join(words, "name").select("host", F.explode("words").alias("word"))


def _evidence(parts: DataFrame, hosts: DataFrame) -> tuple[DataFrame, int, float]:
    """Log odds for blocking, from urls with a rule: by ``place`` and ``word``, of a word never
    seen, and of the classes. Those of words are in multiples of ``_GRAIN``."""
    blocked = F.when(F.col("verdict") == "block", 1).otherwise(0)
    ruled = parts.filter("verdict is not null").select("host", "path", blocked.alias("b"), (1 - blocked).alias("a"))
    sums = [F.sum("b").alias("b"), F.sum("a").alias("a")]
    by_host = ruled.groupBy("host").agg(*sums)
    urls = by_host.agg(*sums).first()
    in_hosts = by_host.join(hosts, "host").select(F.lit("host").alias("place"), "word", "b", "a")
    in_paths = ruled.select(F.lit("path").alias("place"), F.explode(_tokens(F.lower("path"))).alias("word"), "b", "a")
    seen = checkpointed(in_hosts.unionByName(in_paths).groupBy("place", "word").agg(*sums))
    often = 0.05 * (seen.agg(F.sum("b")).first()[0] or 0) + 10
    others = seen.filter(~((F.col("place") == "host") & F.col("word").isin(*UNWANTED)))
    listed = _unwanted(parts.sparkSession).select(F.lit("host").alias("place"), "word", F.lit(often).alias("b"), F.lit(0).alias("a"))
    table = others.unionByName(listed)
    size, *totals = table.agg(F.count("*"), F.sum("b"), F.sum("a")).first()
    # One more for all words never seen.
    below_b, below_a = (float(t) + _SMOOTH * (size + 1) for t in totals)
    weight = F.log((F.col("b") + _SMOOTH) / below_b) - F.log((F.col("a") + _SMOOTH) / below_a)
    weights = table.select("place", "word", F.round(weight / _GRAIN).cast("bigint").alias("weight"))
    return weights, round(log(below_a / below_b) / _GRAIN), log((urls["b"] or 0) + 1) - log((urls["a"] or 0) + 1)


def url_verdicts(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge every url: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``odds``.

    ``rule`` is the longest rule that fits, or null; ``odds`` are the model's log odds for
    blocking, which decide where there is no rule. A null url has empty parts. Repeated
    rows are judged one by one.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select(F.col("page_id").cast("bigint"), host.alias("host"), path.alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    parts = parts.withColumns({"rule": rule, "verdict": verdict})
    hosts = checkpointed(host_words(parts))
    weights, unseen, prior = _evidence(parts, hosts)

    def odds_of(words: DataFrame, place: str) -> DataFrame:
        own = weights.filter(F.col("place") == place).select("word", "weight")
        weight = F.coalesce("weight", F.lit(unseen))
        return words.join(own, "word", "left").groupBy(place).agg(F.sum(weight).alias(f"{place}_odds"))

    path_words = parts.select("path").distinct().select("path", F.explode(_tokens(F.lower("path"))).alias("word"))
    judged = parts.join(odds_of(hosts, "host"), "host", "left").join(odds_of(path_words, "path"), "path", "left")
    found = F.coalesce("host_odds", F.lit(0)) + F.coalesce("path_odds", F.lit(0))
    odds = F.lit(prior) + found * F.lit(_GRAIN)
    decided = F.coalesce("verdict", F.when(odds > 0, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", decided.alias("verdict"), odds.alias("odds"))


def url_verdicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts for the urls of all pages."""
    return url_verdicts(spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url"))

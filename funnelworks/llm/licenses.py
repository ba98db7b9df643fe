"""Licence notices in documents, by an exact set-similarity join with notice templates.

A template matches a line of text that contains at least a threshold share of its
distinct words, or several lines in a row that do so only together, as when a notice is
wrapped: a line and those after it that hold as many more words as the longest template
has. An empty line ends a notice. The join is exact but looks at few lines: words are ordered by how
many lines of the corpus have them, rarest first, and a line that reaches the threshold must
have one of a template's rarest words (prefix filter), must have enough words
(length filter), and after its first shared word both sides must have enough words
left in the same order (positional filter). What passes is verified in full.

Beside the templates, fixed phrases are counted wherever their words stand in a row.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases (their words, lower case) and labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Labels and notice templates.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "mit": "released under the mit license",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under cc by sa 4 0",
    "all-rights-reserved": "all rights reserved",
    "public-domain": "this work is dedicated to the public domain",
}
#: High enough that sister licences, which differ in a word, don't match each other's notices.
THRESHOLD = 0.9

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _wrapped_lines(words: int) -> str:
    """A pattern for each line with the lines after it up to the one that holds the last of ``words`` words."""
    word, other = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]", r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]"
    # Between words, up to three line breaks, as in comments with bare marks on some lines.
    gap = rf"{other}*+(?:\n(?!\n){other}*+){{0,3}}+"
    return rf"(?md)^(?=([^\n]*+\n(?!\n)(?:{gap}{word}++){{1,{words}}}+[^\n]*+))"


def _spaced(text: Column) -> Column:
    """The words of a text in lower case, each with a blank of its own on either side.

    Words don't share blanks, so a search for a padded phrase finds whole words only.
    """
    words = F.trim(F.regexp_replace(F.lower(text), _SEPARATORS, "  "))
    return F.when(words == "", "").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def _padded(phrase: str) -> str:
    return " " + "  ".join(phrase.split()) + " "


def _occurrences(text: Column, part: str) -> Column:
    return ((F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)).cast("bigint")


def _words_in(spaced: Column) -> Column:
    return F.floor(_occurrences(spaced, " ") / 2)


def _phrase(spaced: Column, phrase: str) -> tuple[Column, Column, Column]:
    """How often a phrase stands in ``spaced``, and its first and last start in words, if any."""
    wanted = _padded(phrase)
    there = F.contains(spaced, F.lit(wanted))
    count = F.when(there, _occurrences(spaced, wanted)).otherwise(0)
    first = F.when(there, _words_in(F.substring_index(spaced, wanted, 1)))
    after = _words_in(F.substring_index(spaced, wanted, -1))
    last = F.when(there, _words_in(spaced) - after - len(phrase.split()))
    return count, first, last


def word_order(spaced: DataFrame, words: list[str]) -> list[str]:
    """``words`` from the rarest to the most frequent in the column ``spaced`` of the corpus."""
    counts = [F.sum(_occurrences(F.col("spaced"), _padded(w))).alias(f"w{k}") for k, w in enumerate(words)]
    row = spaced.agg(*counts).first()
    return sorted(words, key=lambda w: (row[words.index(w)] or 0, w))


def _texts(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _line_matches(line: Column, templates: dict[str, list[str]], order: list[str], threshold: float) -> Column:
    """Labels and similarities of the templates that a line contains to the threshold."""
    # Taken in the global order, a line's rarest template words come first.
    words = F.array_intersect(_texts(order), F.split(line, _SEPARATORS))
    matches = []
    for label, own in templates.items():
        least = _least(own, threshold)
        shared = F.array_intersect(words, _texts(own))
        start = F.array_position(_texts(own), F.get(shared, F.lit(0)))
        fits = (
            (F.size(words) >= least)
            & F.arrays_overlap(words, _texts(own[: len(own) - least + 1]))
            & (len(own) - start + 1 >= least)
            & (F.size(shared) >= least)
        )
        match = F.struct(F.lit(label).alias("label"), (F.size(shared) / len(own)).alias("similarity"))
        matches.append(F.when(fits, match))
    return F.filter(F.array(*matches), lambda m: m.isNotNull())


def _least(words: list[str], threshold: float) -> int:
    return max(1, ceil(threshold * len(words) - 1e-9))


def license_notices(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Phrases and notices of every document.

    Returns ``doc_id``; ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (number of places
    where a phrase stands, and the smallest and largest start in words); ``base_labels`` (of
    phrases) and ``labels`` (of templates too), sorted and joined by commas, empty if none;
    ``notices`` (label and similarity of each matching line or run of lines); and ``score``: 1 with a phrase, else
    the best similarity, else 0. A null text is an empty one; rows that repeat a key stay apart.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    spaced = texts.select("doc_id", "text", _spaced(F.col("text")).alias("spaced"))
    vocabulary = sorted({w for text in templates.values() for w in text.split()})
    order = word_order(spaced, vocabulary)
    ordered = {label: sorted(set(text.split()), key=order.index) for label, text in templates.items()}
    prefixes = sorted({w for own in ordered.values() for w in own[: len(own) - _least(own, threshold) + 1]})
    hit = "(?:" + "|".join(prefixes) + ")"
    # Only lines with a word of some template's prefix are looked at word by word.
    has_hit = F.rlike("spaced", F.lit(f" {hit} "))
    none = F.array().cast("array<string>")
    every = F.when(has_hit, F.split(F.lower("text"), r"\n")).otherwise(none)
    lines = F.filter(every, lambda line: F.rlike(line, F.lit(hit)))
    longest = _wrapped_lines(max((len(own) for own in ordered.values()), default=1))
    blocks = F.when(has_hit, F.regexp_extract_all(F.lower("text"), F.lit(longest), F.lit(1))).otherwise(none)
    blocks = F.filter(blocks, lambda block: F.rlike(block, F.lit(hit)))

    def matches(line: Column) -> Column:
        return _line_matches(line, ordered, order, threshold)

    def wrapped(block: Column) -> Column:
        line = F.substring_index(block, "\n", 1)
        after = F.substr(block, F.length(line) + 2)

        def without_a_line(match: Column) -> Column:
            return F.exists(F.concat(matches(line), matches(after)), lambda m: m["label"] == match["label"])

        return F.filter(matches(block), lambda m: ~without_a_line(m))

    notices = F.concat(F.flatten(F.transform(lines, matches)), F.flatten(F.transform(blocks, wrapped)))
    found = [_phrase(F.col("spaced"), phrase) for phrase in phrases]
    base = F.array_compact(F.array(*[F.when(n > 0, F.lit(label)) for (n, _, _), label in zip(found, phrases.values())]))
    rows = spaced.select(
        "doc_id",
        _words_in(F.col("spaced")).alias("n_words"),
        sum((n for n, _, _ in found), F.lit(0)).cast("bigint").alias("n_base"),
        F.least(*[first for _, first, _ in found], F.lit(None)).cast("bigint").alias("first_word"),
        F.greatest(*[last for _, _, last in found], F.lit(None)).cast("bigint").alias("last_word"),
        base.alias("base"),
        notices.alias("notices"),
    )
    best = F.coalesce(F.array_max(F.col("notices.similarity")), F.lit(0.0))
    return rows.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.col("notices.label"))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(best).alias("score"),
        "notices",
    )


def license_notices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return license_notices(spark.read.parquet(f"{base_dir}/documents.parquet"))

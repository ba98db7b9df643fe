"""Mixing documents to target weights of domains they belong to only in part.

A classifier learnt from the labelled rows of the table gives each document a
probability for every domain: a naive Bayes model over counts of marker strings.
Documents then get rates, how often each is used, such that the expected tokens of
every domain match the targets. The rates solve a nonnegative least-squares problem by
projected gradient steps. A step needs one number per domain, summed over the
cluster; the rates themselves never leave it.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

import warnings
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm.components import checkpointed

#: Shares of the corpus's tokens by language.
TARGETS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
#: Strings whose counts tell these languages apart.
MARKERS = ("th", "sch", "ung", "ü", "ä", "ción", "ó", "ñ", "é", "è", "eu", "ing")
#: A document counts as so many marker observations at most, so that long texts stay undecided
#: when their evidence is mixed.
EVIDENCE = 30.0
#: Targets count as out of reach after so many rounds that bring them no nearer.
PATIENCE = 10
TOLERANCE = 1e-4


def _total(terms: list[Column]) -> Column:
    return reduce(add, terms)


def _measured(docs: DataFrame, domain: str, markers: tuple[str, ...]) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    low = F.col("low")
    counts = [((F.length(low) - F.length(F.replace(low, F.lit(m), F.lit("")))) / len(m)).cast("int") for m in markers]
    measured = docs.select("doc_id", F.col(domain).cast("string").alias("domain"), F.lower(text).alias("low"))
    tokens = F.regexp_count("low", F.lit(r"\S+")).cast("bigint")
    return measured.select("doc_id", "domain", tokens.alias("tokens"), *[c.alias(f"m{k}") for k, c in enumerate(counts)])


def domain_posteriors(
    docs: DataFrame, domains: list[str], domain: str = "lang", markers: tuple[str, ...] = MARKERS
) -> DataFrame:
    """``doc_id``, ``tokens`` and ``posterior`` (one probability per entry of ``domains``).

    Learns from all rows whose ``domain`` is one of ``domains``; rows without one are
    classified all the same. A text without markers gets the domains' shares of documents.
    """
    measured = checkpointed(_measured(docs, domain, markers))
    names = [f"m{k}" for k in range(len(markers))]
    sums = [F.sum(n).alias(n) for n in names]
    learnt = measured.filter(F.col("domain").isin(domains)).groupBy("domain").agg(F.count("*").alias("n"), *sums)
    table = {row["domain"]: row for row in learnt.collect()}  # one row per domain
    seen = sum(row["n"] for row in table.values())
    weight = F.least(F.lit(1.0), EVIDENCE / F.greatest(_total([F.col(n) for n in names]), F.lit(1)))
    logs = []
    for name in domains:
        row = table.get(name)
        counts = [(row[n] if row else 0) + 1.0 for n in names]
        prior = ((row["n"] if row else 0) + 1.0) / (seen + len(domains))
        evidence = _total([F.col(n) * F.log(F.lit(c / sum(counts))) for n, c in zip(names, counts)])
        logs.append(evidence * weight + F.log(F.lit(prior)))
    scored = measured.select("doc_id", "tokens", F.array(*logs).alias("logs"))
    odds = F.transform("logs", lambda x: F.exp(x - F.array_max("logs")))
    scored = scored.select("doc_id", "tokens", odds.alias("odds"))
    whole = _total([F.col("odds")[k] for k in range(len(domains))])
    return scored.select("doc_id", "tokens", F.transform("odds", lambda x: x / whole).alias("posterior"))


def _projected(share: list[Column], moved: list[float], least_rate: float) -> Column:
    """The rates after all steps from one, projected onto those allowed."""
    return F.greatest(F.lit(float(least_rate)), 1.0 + _total([p * m for p, m in zip(share, moved)]))


def mixing_rates(
    docs: DataFrame,
    targets: dict[str, float],
    domain: str = "lang",
    markers: tuple[str, ...] = MARKERS,
    least_rate: float = 0.0,
    total_tokens: float | None = None,
) -> DataFrame:
    """Give each document a ``rate`` such that expected domain tokens match ``targets``.

    Returns ``doc_id``, ``tokens`` (words), ``posterior`` (by domain name), ``rate`` and
    ``copies``, the rate rounded up or down by a hash of the key. Rates don't fall below
    ``least_rate``. ``total_tokens`` is the size of the mix; by default the smallest for
    which no domain has to shrink. With a least rate the mix grows beyond that as far as the
    targets need it. Undecided documents can put targets out of reach at any size; a warning
    then names the remaining gap. A null text has no tokens; a domain without tokens can't
    be reached and the others keep their weights. Rows that repeat a key get equal copies.
    """
    domains = sorted(targets)
    weights = [targets[d] / sum(targets.values()) for d in domains]
    rows = checkpointed(domain_posteriors(docs, domains, domain, markers))
    share = [F.col("posterior")[k] for k in range(len(domains))]

    def masses(rate: Column) -> list[float]:
        return [x or 0.0 for x in rows.agg(*[F.sum(F.col("tokens") * rate * p) for p in share]).first()]

    have = masses(F.lit(1.0))
    if total_tokens is None:
        total_tokens = max((h / w for h, w in zip(have, weights) if w), default=0.0)
    scale = [max(h, 1.0) for h in have]
    now, moved = have, [0.0] * len(domains)
    # If every token belonged to the domain with the smallest target, the mix would need this size.
    most = max(total_tokens, sum(have) / min((w for w in weights if w), default=1.0))
    nearest, waited = float("inf"), 0
    while waited < PATIENCE:
        wanted = [total_tokens * w for w in weights]
        gap = max((abs(n - w) / max(w, 1.0) for n, w, h in zip(now, wanted, have) if h), default=0.0)
        if gap < TOLERANCE:
            break
        nearest, waited = (gap, 0) if gap < 0.99 * nearest else (nearest, waited + 1)
        if least_rate > 0:
            # A domain above its target may be unable to shrink. Half of the excess is met by a
            # larger mix, the rest by taking other domains from documents with less of this one.
            needed = max((n / w for n, w in zip(now, weights) if w), default=0.0)
            total_tokens = min(most, total_tokens + max(0.0, needed - total_tokens) / 2)
            wanted = [total_tokens * w for w in weights]
        # The gradient of the squared gaps, each domain scaled by its size. A document's step
        # is a sum over its domains, so the steps so far add up to one number per domain.
        moved = [m + (w - n) / s for m, n, w, s in zip(moved, now, wanted, scale)]
        now = masses(_projected(share, moved, least_rate))
    else:
        warnings.warn(f"token targets are missed by up to {gap:.2%} of a domain's target", stacklevel=2)
    rate = _projected(share, moved, least_rate)
    uniform = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    rated = rows.select("doc_id", "tokens", "posterior", rate.alias("rate"))
    copies = (F.floor("rate") + (uniform < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    names = F.array(*[F.lit(d) for d in domains])
    posterior = F.map_from_arrays(names, "posterior").alias("posterior")
    return rated.select("doc_id", "tokens", posterior, "rate", copies.alias("copies"))


def mixing_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates that bring all documents to the target languages without leaving any out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return mixing_rates(docs, TARGETS, least_rate=1.0)


def mixed_documents(docs: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """Every document as often as its number of copies says, with the columns of ``docs``."""
    rates = mixing_rates(docs, targets or TARGETS, least_rate=1.0).select("doc_id", "copies").filter("copies > 1")
    repeats = rates.groupBy("doc_id").agg(F.max("copies").alias("copies"))
    key, inner = F.col("d.doc_id"), docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"))
    joined = inner.join(repeats, key == repeats["doc_id"], "left")
    each = joined.select("d", F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)))))
    return each.select("d.*")

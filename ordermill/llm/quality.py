"""Quality filters in pure Spark SQL, calibrated to bound the false rejection rate per stratum.

Each rule has a nominal limit, and a document's ``severity`` is the maximum ratio of measure to limit
across the rules. A stratum's severity ``cutoff`` therefore scales all limits together, and the
guarantee covers the rules jointly.

Cutoffs are calibrated on labelled documents using Learn then Test (Angelopoulos et al., 2021). An
exact binomial test checks whether each candidate rejects more than ``risk`` of the stratum's good
documents. Candidates are tested in a fixed sequence from lenient to strict, with a Bonferroni
correction across strata. At the given confidence, all passing candidates meet the risk bound in all
strata simultaneously, so any of them may be chosen. Nothing else is fitted to the labels.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.rows import pack_columns, unpack_columns
from ordermill.llm.text_measures import MEASURES, with_measures
from ordermill.operators.skew import lookup, prefilter_by_hash
from ordermill.sources.workspace import materialise


@dataclass(frozen=True)
class Rule:
    """A quality rule that sets a nominal upper ``limit`` on the ratio of two text measures."""

    name: str
    counted: str
    per: str
    limit: float

    def severity(self) -> Column:
        return F.col(self.counted) / F.greatest(self.per, F.lit(1)) / self.limit


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.3),
    Rule("capitals", "n_capitals", "word_chars", 0.2),
    Rule("non_letters", "n_non_letters", "word_chars", 0.4),
    Rule("long_words", "word_chars", "n_words", 10),
    Rule("short_words", "n_words", "word_chars", 1 / 3),
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Candidate cutoffs are 2 ** (step / 8), ranging from 0.25x to 32x the nominal limits.
_STEPS_PER_DOUBLING = 8
_STRICTEST, _MOST_LENIENT = -16, 40

_SCORE_COLUMNS = (*MEASURES, "base_failed", "severity", "worst_rule")
_ASSESSMENT_COLUMNS = (*_SCORE_COLUMNS, "cutoff", "kept")


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return a cutoff and its test statistics for each stratum that can meet the risk bound.

    Selects the passing cutoff with the fewest errors on the labelled documents, using the median to
    break ties. Labelled strata with too few good documents to reach significance are merged into one
    ``pool``, and the guarantee applies to the pool as a whole. If the pool is also too small, those
    strata are omitted.

    Documents that fail the base rules and null or unmatched labels are excluded. Rows are
    deduplicated by ``doc_id``, keeping the highest severity. A document is good if any label is good.
    """
    labelled_df = prefilter_by_hash(docs, F.col("doc_id"), labels.select("doc_id"))
    return _fit_cutoffs(
        _score_documents(labelled_df, strata, rules), labels, risk, confidence
    )


def assess(
    docs: DataFrame,
    cutoffs: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add the measures, ``base_failed``, ``severity``, ``worst_rule``, ``cutoff`` and ``kept``.

    The base rules reject texts with fewer than 10 words (including null and empty texts) or with
    more than 20% of their words in repeated windows. Other texts are kept unless their severity
    exceeds their stratum's cutoff. If a stratum has no cutoff, only the base rules apply. Null is
    treated as a separate stratum. Each row is assessed independently on its full text, and existing
    columns with the same names are overwritten.
    """
    return unpack_columns(
        _apply_cutoffs(_score_documents(docs, strata, rules), cutoffs),
        *_ASSESSMENT_COLUMNS
    )


def filter_by_quality(
    docs: DataFrame,
    cutoffs: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return the documents that ``assess`` marks as ``kept``, with their columns unchanged."""
    return unpack_columns(
        _apply_cutoffs(_score_documents(docs, strata, rules), cutoffs).where("kept")
    )


def calibrate_and_assess(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Run ``calibrate`` and ``assess`` in one text scan, returning only ``doc_id`` and the assessment."""
    scored_df = materialise(
        _score_documents(docs, strata, rules).select(
            "doc_id", "stratum", *_SCORE_COLUMNS
        )
    )
    cutoffs = _fit_cutoffs(scored_df, labels, risk, confidence)
    return _apply_cutoffs(scored_df, cutoffs).select("doc_id", *_ASSESSMENT_COLUMNS)


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial probability P(X <= successes), accumulated in log space."""

    def make_accumulator(log_pmf: Column, log_cdf: Column) -> Column:
        return F.struct(log_pmf.alias("term"), log_cdf.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + F.log(
            (trials - k + 1) / k * (probability / (1 - probability))
        )
        log_diff = F.abs(log_pmf - acc["total"])
        return make_accumulator(
            log_pmf, F.greatest(log_pmf, acc["total"]) + F.log1p(F.exp(-log_diff))
        )

    log_pmf_zero = trials * F.log1p(F.lit(-probability))
    counts = F.sequence(F.lit(1).cast("long"), successes)
    log_cdf = F.aggregate(
        counts, make_accumulator(log_pmf_zero, log_pmf_zero), add_term
    )["total"]
    return F.exp(F.when(successes > 0, log_cdf).otherwise(log_pmf_zero))


def _score_documents(
    docs: DataFrame, strata: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    stratum = F.to_json(F.struct(*strata))
    df = pack_columns(docs, doc_id=F.col("doc_id"), stratum=stratum, text=F.col("text"))
    max_severity = F.array_max(
        F.array(
            *(
                F.struct(r.severity().alias("size"), F.lit(r.name).alias("rule"))
                for r in rules
            )
        )
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return with_measures(df).withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
            "severity": max_severity["size"],
            "worst_rule": max_severity["rule"],
        }
    )


def _apply_cutoffs(scored_df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    df = lookup(scored_df, cutoffs.select("stratum", "cutoff"), "stratum", "left")
    within_cutoff = F.coalesce(F.col("severity") <= F.col("cutoff"), F.lit(True))
    return df.withColumn("kept", ~F.col("base_failed") & within_cutoff)


def _fit_cutoffs(
    scored_df: DataFrame, labels: DataFrame, risk: float, confidence: float
) -> DataFrame:
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    counts_df = materialise(_count_labels(scored_df, labels))
    alpha = (1 - confidence) / max(1, counts_df.select("stratum").distinct().count())
    min_good_docs = math.log(alpha) / math.log1p(-risk)
    has_enough_labels = (
        F.sum("good").over(Window.partitionBy("stratum")) >= min_good_docs
    )
    counts_df = counts_df.withColumn(
        "pool", F.when(has_enough_labels, F.col("stratum")).otherwise("thin")
    )

    is_rejected = F.col("accepted_from") > F.col("step")
    steps = F.explode(F.sequence(F.lit(_STRICTEST), F.lit(_MOST_LENIENT)))
    candidates_df = (
        counts_df.repartition("pool")
        .withColumn("step", steps)
        .groupBy("pool", "step")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum("bad").alias("n_bad"),
            F.sum(F.when(is_rejected, F.col("good")).otherwise(0)).alias(
                "good_rejected"
            ),
            F.sum(F.when(is_rejected, 0).otherwise(F.col("bad"))).alias("bad_kept"),
        )
        .withColumn(
            "p_value", binomial_cdf(F.col("good_rejected"), F.col("n_good"), risk)
        )
    )
    sequence_window = Window.partitionBy("pool").orderBy(F.desc("step"))
    passing_df = candidates_df.withColumn(
        "safe", F.max("p_value").over(sequence_window) <= alpha
    ).where("safe")
    n_errors = F.col("good_rejected") + F.col("bad_kept")
    min_error_df = _filter_by_pool_aggregate(passing_df, n_errors, F.min)
    selected_df = _filter_by_pool_aggregate(
        min_error_df, F.col("step"), lambda step: F.percentile_approx(step, 0.5)
    )
    cutoff = F.pow(2, F.col("step") / _STEPS_PER_DOUBLING)
    strata_df = counts_df.select("stratum", "pool").distinct().join(selected_df, "pool")
    return materialise(strata_df.withColumn("cutoff", cutoff).drop("step", "safe"))


def _count_labels(scored_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Count good and bad documents, grouped by stratum and the strictest step that accepts them."""
    labels = labels.select("doc_id", "quality").dropna()
    max_severity = F.max(F.struct("severity", "stratum")).alias("worst")
    deduplicated_df = (
        scored_df.where(~F.col("base_failed")).groupBy("doc_id").agg(max_severity)
    )
    doc_labels_df = labels.groupBy("doc_id").agg(
        (F.max("quality") > 0).alias("is_good")
    )
    step = F.ceil(F.log2("worst.severity") * _STEPS_PER_DOUBLING)
    accepted_from = F.least(
        F.greatest(step, F.lit(_STRICTEST)), F.lit(_MOST_LENIENT + 1)
    )
    return (
        deduplicated_df.join(doc_labels_df, "doc_id")
        .groupBy(
            F.col("worst.stratum").alias("stratum"),
            accepted_from.alias("accepted_from"),
        )
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
    )


def _filter_by_pool_aggregate(
    df: DataFrame, value: Column, agg_func: Callable[[Column], Column]
) -> DataFrame:
    pool_aggregate = agg_func(value).over(Window.partitionBy("pool"))
    return (
        df.withColumn("picked", value == pool_aggregate).where("picked").drop("picked")
    )

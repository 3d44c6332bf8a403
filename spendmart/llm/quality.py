"""Calibrate and apply quality rules with a bounded false rejection rate, using only DataFrames.

Calibration follows "Learn then Test" (Angelopoulos et al.). A *candidate* is a subset of the rules
at one strictness level. All candidates are fixed in advance, so every labelled document serves as
holdout data. In each stratum, a candidate is *certified* if an exact binomial test shows that it
rejects at most a fraction ``risk`` of the good documents. The levels of a subset are nested and
form one fixed-sequence test; a Bonferroni correction covers the subsets and strata. With
probability ``confidence``, the bound therefore holds for all certified candidates in all strata
simultaneously, so selecting the best one needs no further correction.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    ceil,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_filter,
    map_from_arrays,
    md5,
    sequence,
    size,
    sqrt,
    struct,
    when,
)

from spendmart.llm.frames import wrap_rows, unwrap_rows
from spendmart.llm.text_counts import COUNT_NAMES, text_counts
from spendmart.operators.lookups import lookup_join
from spendmart.operators.ranking import first_per_key
from spendmart.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
N_LEVELS = 16

# The stratum shared by all values that have too few labels to be tested on their own.
POOLED_STRATUM = "pool"


@dataclass(frozen=True)
class QualityRule:
    """Rejects text when a ratio of two counts exceeds a cutoff between lenient and strict."""

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    @property
    def cutoffs(self) -> list[float]:
        """The cutoff for each level, geometrically spaced from ``lenient`` to ``strict``."""
        ratio = (self.strict / self.lenient) ** (1 / (N_LEVELS - 1))
        return [round(self.lenient * ratio**level, 4) for level in range(N_LEVELS)]

    def first_failed_level(self) -> Column:
        """Return the most lenient level that a row's counts fail, or ``N_LEVELS`` if none."""
        ratio = col(self.numerator) / greatest(self.denominator, lit(1))
        return size(F.filter(lit(self.cutoffs), lambda cutoff: ratio <= cutoff))


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", lenient=2.0, strict=0.02),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.2),
    QualityRule("capitals", "n_capitals", "word_chars", lenient=0.7, strict=0.1),
    QualityRule("long_words", "word_chars", "n_words", lenient=30.0, strict=7.0),
    QualityRule("short_words", "n_words", "word_chars", lenient=0.8, strict=0.25),
)
# A rule subset is encoded as a bitmask over the indices of RULES.
_N_SUBSETS = 2 ** len(RULES) - 1


def calibrate_cutoffs(
    documents: DataFrame,
    labels: DataFrame,
    *,
    risk: float = 0.05,
    confidence: float = 0.95,
    stratum_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Calibrate each stratum's cutoffs on all labelled documents that pass the base rules.

    A label of 1 means good and 0 means bad. Selects the certified candidate that maximizes
    ``bad_rejected - good_rejected``, breaking ties by the most lenient level and then the fewest
    rules. Returns one row per stratum: ``stratum`` (its key), ``value``, ``n_good``, ``allowed``
    (the maximum false rejections the test accepts), and the selected candidate's ``subset``,
    ``level``, ``cutoffs``, ``good_rejected`` and ``bad_rejected``, which are null if no certified
    candidate rejects more bad documents than good ones.

    Null is a valid stratum value. Values with too few good labels for any test to pass are grouped
    into ``POOLED_STRATUM``, where the guarantee applies to the pool as a whole. Null labels and ids
    are ignored. Ids are deduplicated, keeping the lowest label and the first row ordered by stratum
    and failed levels. The result is empty if there are no labelled documents.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    labels_by_id = labels.where(col(label_column).isin(0, 1)).groupBy(
        col(id_column).alias("id")
    )
    labels_by_id = materialize(
        labels_by_id.agg(F.min(label_column).alias("label")), "labels"
    )
    texts = documents.select(
        col(id_column).alias("id"),
        col(stratum_column).cast("string").alias("value"),
        col(text_column).alias("text"),
    )
    rejection_counts = materialize(
        _count_rejections(lookup_join(texts, labels_by_id, ["id"], "inner")), "tallies"
    )

    # Pooling can only reduce the number of strata, so correcting by distinct values is conservative.
    n_tests = _N_SUBSETS * max(rejection_counts.select("value").distinct().count(), 1)
    test_level = (1 - confidence) / n_tests
    min_good_labels = math.log(test_level) / math.log(1 - risk)
    has_enough_labels = (
        F.sum("good").over(Window.partitionBy("value", "subset")) >= min_good_labels
    )
    pooled_counts = rejection_counts.withColumns(
        {
            "stratum": when(has_enough_labels, _stratum_key(col("value"))).otherwise(
                POOLED_STRATUM
            ),
            "value": when(has_enough_labels, col("value")),
        }
    )
    candidates = materialize(_accumulate_rejections(pooled_counts), "candidates")

    strata = with_allowed_failures(
        candidates.select("stratum", "value", "n_good").distinct(), risk, test_level
    )
    gain = col("bad_rejected") - col("good_rejected")
    candidates_with_limits = candidates.drop("value", "n_good").join(strata, "stratum")
    eligible = candidates_with_limits.where(
        (col("good_rejected") <= col("allowed")) & (gain > 0)
    )
    order_by = [gain.desc(), col("level"), bit_count("subset"), col("subset")]
    best_candidates = first_per_key(
        eligible.where(col("level") < N_LEVELS), ["stratum"], order_by
    ).select(
        "stratum",
        "subset",
        "level",
        _cutoffs().alias("cutoffs"),
        "good_rejected",
        "bad_rejected",
    )
    return materialize(strata.join(best_candidates, "stratum", "left"), "cutoffs")


def apply_quality_rules(
    documents: DataFrame,
    calibration: DataFrame,
    *,
    stratum_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Add the text counts, ``base_failed``, ``failed_rules`` and ``kept`` to every row.

    The base rules reject text with fewer than ten words (including null or empty text) or with more
    than 20% of its words in repeated windows. ``failed_rules`` lists the calibrated rules the text
    fails; a ratio equal to its cutoff passes. Values missing from the calibration fall back to the
    pooled stratum, and strata without cutoffs use only the base rules.

    Each row is evaluated independently on its full text, so duplicates get identical results. Empty
    input returns an empty result, and existing columns with the output names are overwritten.
    """
    rule_config = struct("subset", "level")
    stratum_configs = calibration.select("stratum", rule_config.alias("choice"))
    pooled_config = (
        calibration.where(col("stratum") == POOLED_STRATUM).select(rule_config).scalar()
    )
    wrapped_rows = wrap_rows(
        documents, stratum=_stratum_key(col(stratum_column).cast("string"))
    )
    with_counts = (
        lookup_join(wrapped_rows, stratum_configs, ["stratum"])
        .withColumn("choice", coalesce("choice", pooled_config))
        .select("row", "choice.*", text_counts(col("row")[text_column]))
    )
    violations = (
        when(
            _subset_includes_rule(rule_idx)
            & (rule.first_failed_level() <= col("level")),
            rule.name,
        )
        for rule_idx, rule in enumerate(RULES)
    )
    failed_rules = array_compact(array(*violations))
    return unwrap_rows(
        with_counts,
        **{name: col(name) for name in COUNT_NAMES},
        base_failed=_fails_base_rules(),
        failed_rules=failed_rules,
        kept=~_fails_base_rules() & (size(failed_rules) == 0),
    )


def with_allowed_failures(
    strata: DataFrame, risk: float, test_level: float
) -> DataFrame:
    """Add ``allowed``, the largest k with P(Binomial(n_good, risk) <= k) <= ``test_level``.

    ``allowed`` is null if even zero failures would not be significant. Terms are computed in log
    space from the ratios of consecutive terms. Those more than 5 sqrt(n) from the mean are skipped:
    by Hoeffding's inequality they sum to less than 1e-21, which is negligible in double precision.
    """
    n, k = col("n_good"), col("k")
    low = greatest(floor(n * risk - 5 * sqrt(n)), lit(0))
    high = least(ceil(n * risk + 5 * sqrt(n)), n)
    stratum_window = Window.partitionBy(*strata.columns)
    cumulative_window = stratum_window.orderBy("k")
    log_ratio = when(k > low, log((n - k + 1) / k * (risk / (1 - risk)))).otherwise(0.0)
    binomial_cdf = (
        strata.withColumn("k", explode(sequence(low, high)))
        .withColumn("log_term", F.sum(log_ratio).over(cumulative_window))
        .withColumn(
            "term", exp(col("log_term") - F.max("log_term").over(stratum_window))
        )
        .withColumn(
            "tail",
            F.sum("term").over(cumulative_window) / F.sum("term").over(stratum_window),
        )
    )
    significant_k = when(col("tail") <= test_level, k)
    return binomial_cdf.groupBy(*strata.columns).agg(
        F.max(significant_k).alias("allowed")
    )


def _count_rejections(labelled_documents: DataFrame) -> DataFrame:
    """Count good and bad documents by stratum value, rule subset and first failed level."""
    with_counts = labelled_documents.select(
        "id", "value", "label", text_counts(col("text"))
    )
    levels = array(*(rule.first_failed_level() for rule in RULES)).alias("levels")
    document_subsets = (
        with_counts.where(~_fails_base_rules())
        .groupBy("id")
        .agg(F.min(struct("value", levels, "label")).alias("first"))
        .select("first.*", explode(sequence(lit(1), lit(_N_SUBSETS))).alias("subset"))
    )
    level = least(
        *(
            when(_subset_includes_rule(idx), col("levels")[idx])
            for idx in range(len(RULES))
        )
    )
    return document_subsets.groupBy("value", "subset", level.alias("level")).agg(
        count_if(col("label") == 1).alias("good"),
        count_if(col("label") == 0).alias("bad"),
    )


def _accumulate_rejections(rejection_counts: DataFrame) -> DataFrame:
    """Compute cumulative rejection counts for each candidate in each stratum.

    Each window partition holds only one row per level.
    """
    subset_window = Window.partitionBy("stratum", "subset")
    return (
        rejection_counts.groupBy("stratum", "value", "subset", "level")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .withColumns(
            {
                "n_good": F.sum("good").over(subset_window),
                "good_rejected": F.sum("good").over(subset_window.orderBy("level")),
                "bad_rejected": F.sum("bad").over(subset_window.orderBy("level")),
            }
        )
    )


def _cutoffs() -> Column:
    cutoff_by_rule = map_from_arrays(
        lit([rule.name for rule in RULES]),
        array(
            *(
                when(_subset_includes_rule(rule_idx), lit(rule.cutoffs)[col("level")])
                for rule_idx, rule in enumerate(RULES)
            )
        ),
    )
    return map_filter(cutoff_by_rule, lambda _, cutoff: cutoff.isNotNull())


def _subset_includes_rule(rule_idx: int) -> Column:
    return col("subset").bitwiseAND(1 << rule_idx) != 0


def _fails_base_rules() -> Column:
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | too_repetitive


def _stratum_key(value: Column) -> Column:
    """Return a short, non-null join key that cannot collide with ``POOLED_STRATUM``."""
    return coalesce(md5(value), lit("null"))

"""Quality filtering rules with cutoffs calibrated to bound the false rejection rate.

Follows Angelopoulos et al., "Learn then Test" (2021). Candidate cutoffs are fitted on a quarter of
the labelled documents and the rest are held out. In each stratum, exact binomial tests on the
holdout determine how much slack the cutoffs need to meet the target false rejection rate. Uses
fixed-sequence testing (loose to strict) within a stratum and Bonferroni correction across strata.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from curbflow.llm.quality_signals import (
    RULES,
    fails_base_rules,
    quality_signals,
    rule_score,
)
from curbflow.llm.workers import make_arrow_udf
from curbflow.operators.lineage import Checkpoint, checkpoint
from curbflow.operators.skew import join_lookup

# Scores, cutoffs and slack are in thousandths. At maximum slack, cutoffs are 1 and reject nothing.
_SCALE = 1000
_NUM_FOLDS = 4
# Cost of rejecting a good document relative to accepting a bad one, used when fitting cutoffs.
_LOSS_WEIGHT = 2
_CERTIFICATE_SCHEMA = (
    "slack long, n_held_out long, n_rejected long, rejection_bound double"
)


def _stratum_column(strata: Sequence[str]) -> Column:
    return (F.struct(*strata) if strata else F.lit("all")).alias("stratum")


def _required_slack(signals: Column, cutoffs: dict[str, int]) -> Column:
    """Return the minimum slack at which a text passes every cutoff.

    Slack raises each cutoff by that fraction of its distance to 1.
    """
    slack_per_rule = [
        F.ceil(
            (rule_score(signals, rule, _SCALE) - cutoff) * _SCALE / (_SCALE - cutoff)
        )
        for rule, cutoff in cutoffs.items()
    ]
    return F.array_max(F.array(F.lit(0).cast("long"), *slack_per_rule))


@dataclass(frozen=True)
class QualityRules:
    """Candidate ``cutoffs`` in thousandths, with the slack certified on each stratum's holdout."""

    strata: Sequence[str]
    cutoffs: dict[str, int]
    certificates: Checkpoint

    def report(self) -> DataFrame:
        """Return the holdout counts, false rejection bound and effective cutoffs per stratum."""
        effective_cutoffs = {
            f"{rule}_cutoff": (cutoff + (_SCALE - cutoff) * F.col("slack") / _SCALE)
            / _SCALE
            for rule, cutoff in self.cutoffs.items()
        }
        return self.certificates.rows.withColumns(effective_cutoffs)

    def _judged(self, docs: DataFrame) -> DataFrame:
        stratified = docs.select(
            F.struct("*").alias("row"), _stratum_column(self.strata)
        )
        slack_df = self.certificates.rows.select("stratum", "slack")
        joined = join_lookup(
            stratified,
            slack_df,
            ["stratum"],
            ["row.doc_id"],
            "left",
            self.certificates.byte_count,
        )
        base_failed = fails_base_rules(F.col("signals"))
        # Use a single comparison so predicate pushdown cannot split the filter across the join,
        # which would compute the signals twice.
        min_slack = F.when(base_failed, _SCALE + 1).otherwise(
            _required_slack(F.col("signals"), self.cutoffs)
        )
        return joined.withColumn("signals", quality_signals("row.text")).withColumns(
            {
                "base_failed": base_failed,
                "kept": min_slack <= F.coalesce("slack", F.lit(_SCALE)),
            }
        )

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, quality signals, and ``base_failed`` and ``kept`` flags.

        A null or empty text fails the base rules. A score equal to its cutoff passes. Rows are
        evaluated independently, regardless of ``doc_id``. Empty input returns an empty result.
        """
        return self._judged(docs).select(
            "row.doc_id", "signals.*", "base_failed", "kept"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that ``verdicts`` marks as ``kept``, preserving all input columns."""
        return self._judged(docs).filter("kept").select("row.*")


def _prepare_examples(
    docs: DataFrame, labels: DataFrame, strata: Sequence[str]
) -> DataFrame:
    """Return the labelled examples that pass the base rules.

    Texts are deduplicated within each stratum because duplicates are not independent samples.
    """
    doc_labels = checkpoint(
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("quality").cast("int") > 0).alias("good"))
    )
    labelled = docs.select("doc_id", "text", _stratum_column(strata)).join(
        doc_labels.sized(), "doc_id"
    )
    examples = labelled.select(
        "stratum",
        "good",
        F.xxhash64("text").alias("digest"),
        quality_signals().alias("signals"),
    )
    deduped = examples.groupBy("stratum", "digest", "signals").agg(
        F.max("good").alias("good")
    )
    return checkpoint(deduped).rows.filter(~fails_base_rules(F.col("signals")))


def _find_best_cutoff(examples: DataFrame, rules: list[str]) -> tuple[str, int, int]:
    """Return the highest-gain ``(rule, cutoff, gain)``, using the median of any tied cutoffs."""
    scores = F.array(*(rule_score(F.col("signals"), rule, _SCALE) for rule in rules))
    histogram = (
        examples.select("good", F.posexplode(scores).alias("rule", "score"))
        .groupBy("rule", "score")
        .agg(F.sum(F.when(F.col("good"), -_LOSS_WEIGHT).otherwise(1)))
    )
    weights = np.zeros((len(rules), _SCALE + 1), np.int64)
    for rule, score, total in histogram.collect():
        weights[rule, score] = total
    gains = weights.sum(axis=1, keepdims=True) - weights.cumsum(axis=1)
    best_index = int(gains.max(axis=1).argmax())
    cutoffs = np.flatnonzero(gains[best_index] == gains.max())
    return rules[best_index], int(cutoffs[len(cutoffs) // 2]), int(gains.max())


def _propose_cutoffs(examples: DataFrame) -> dict[str, int]:
    """Select cutoffs greedily, fitting each rule on the examples that pass the previous rules."""
    cutoffs: dict[str, int] = {}
    while remaining_rules := [rule for rule in RULES if rule not in cutoffs]:
        rule, cutoff, gain = _find_best_cutoff(examples, remaining_rules)
        if gain <= 0:
            break
        cutoffs[rule] = cutoff
        examples = examples.filter(rule_score(F.col("signals"), rule, _SCALE) <= cutoff)
    return cutoffs


def certify_slack(
    slack_counts: dict[int, int], false_rejection: float, risk: float
) -> dict:
    """Find the minimum slack that meets the ``false_rejection`` target at the given ``risk``.

    ``slack_counts`` maps each required slack to its number of good holdout documents.
    """
    counts = np.zeros(_SCALE + 1, np.int64)
    counts[list(slack_counts)] = list(slack_counts.values())
    n_held_out = int(counts.sum())
    n_rejected = n_held_out - counts.cumsum()
    p_values = binomial_cdf(n_rejected[0], n_held_out, false_rejection)[n_rejected]
    uncertified = np.flatnonzero(p_values[:_SCALE] > risk)
    slack = int(uncertified[-1]) + 1 if len(uncertified) else 0
    bound = (
        clopper_pearson_upper_bound(n_rejected[slack], n_held_out, risk)
        if slack < _SCALE
        else 0.0
    )
    return {
        "slack": slack,
        "n_held_out": n_held_out,
        "n_rejected": int(n_rejected[slack]),
        "rejection_bound": bound,
    }


def calibrate_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    false_rejection: float = 0.05,
    risk: float = 0.05,
) -> QualityRules:
    """Learn cutoffs from ``labels`` (``doc_id``, ``quality`` 1 for good and 0 for bad).

    With probability at least ``1 - risk``, the rejection rate among good documents that pass the
    base rules is at most ``false_rejection`` in all strata simultaneously. This assumes that the
    labelled documents are a random sample of their stratum.

    A stratum with no labels, or too few to certify the bound, uses only the base rules. Null is a
    separate stratum. Null labels are ignored, and conflicting labels resolve to good.
    """
    if not (0 < false_rejection < 1 and 0 < risk < 1):
        raise ValueError("false_rejection and risk must lie between 0 and 1")
    examples = _prepare_examples(docs, labels, strata)
    is_train = F.pmod("digest", F.lit(_NUM_FOLDS)) == 0
    cutoffs = _propose_cutoffs(examples.filter(is_train))
    histograms = checkpoint(
        examples.filter(~is_train & F.col("good"))
        .groupBy("stratum", _required_slack(F.col("signals"), cutoffs).alias("need"))
        .count()
        .groupBy("stratum")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("need", "count"))).alias("needs")
        )
    )
    risk_per_stratum = risk / max(histograms.row_count, 1)

    def certify_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                certify_slack(dict(hist), false_rejection, risk_per_stratum)
                for hist in batch.to_pylist()
            ]
        )

    certificates = histograms.rows.select(
        "stratum",
        make_arrow_udf(certify_batch, _CERTIFICATE_SCHEMA)("needs").alias(
            "certificate"
        ),
    ).select("stratum", "certificate.*")
    return QualityRules(strata, cutoffs, checkpoint(certificates))

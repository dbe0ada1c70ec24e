"""Test quality signals against brute force, and the calibrated cutoffs' rejection-rate bound."""

import math
from collections import Counter

import numpy as np
import pytest

from curbflow.llm import queries
from curbflow.llm.binomial import (
    successes_lower_bound,
    binomial_cdf,
    clopper_pearson_upper_bound,
)
from curbflow.llm.quality import calibrate_quality_rules, certify_slack
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    documents,
    make_random_words,
    prose,
    split_words,
)
from tests.support import collect_tuples

BASE = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def base_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_text_with_symbols(seed, suffix_count: int) -> str:
    """Return 40 random words, with symbols appended to the first ``suffix_count``."""
    return " ".join(
        w + "###" * (n < suffix_count)
        for n, w in enumerate(make_random_words(40, seed))
    )


def test_signals_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    phrase = prose(9, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\na\n \n \na \na\r\na",
        "la " * 8,
        "la " * 9,
        prose(19, 2),
        prose(20, 2),
        f"{phrase} {prose(42, 3)}\n{phrase}",
        f"{phrase} {prose(41, 3)}\n{phrase}",
        f"{prose(150_000, 4)} {prose(10, 4)}",
    ]
    docs = documents(spark, texts, lang=[None] * len(texts))
    actual = (
        calibrate_quality_rules(docs, labels(spark, []))
        .verdicts(docs)
        .sort("doc_id")
        .collect()
    )
    assert [tuple(row[name] for name in BASE) for row in actual] == list(
        map(base_signals, texts)
    )
    assert all(row.kept != row.base_failed for row in actual)


def test_cutoffs_are_calibrated_on_per_stratum_holdouts(spark):
    doc_specs = (
        [("prose", 0, 1)] * 600 + [("prose", 20, 0)] * 600 + [("prose", 40, 0)] * 20
    )
    doc_specs += [("code", 20, 1)] * 150 + [("code", 40, 0)] * 20
    doc_specs += [(None, 0, 1)] * 10 + [(None, 40, 0)] * 10 + [("unlabelled", 40, None)]
    texts = [
        make_text_with_symbols(seed, suffix_count)
        for seed, (_, suffix_count, _) in enumerate(doc_specs)
    ]
    extra_columns = make_conflicting_columns(
        "kept row signals slack stratum", len(texts)
    )
    docs = documents(
        spark, texts, lang=[lang for lang, *_ in doc_specs], **extra_columns
    )
    labels_df = labels(
        spark, [(id_, spec[2]) for id_, spec in enumerate(doc_specs)] * 2
    )
    rules = calibrate_quality_rules(docs.union(docs), labels_df)
    filtered = rules.keep(docs)
    assert filtered.columns == docs.columns
    assert (
        filtered._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    retained_counts = Counter(
        doc_specs[row.doc_id] for row in filtered.filter("kept = 'kept'").collect()
    )
    assert retained_counts.pop(("code", 20, 1)) >= 0.95 * 150
    assert retained_counts.pop(("prose", 20, 0), 0) <= 0.02 * 600
    assert retained_counts == {
        ("prose", 0, 1): 600,
        (None, 0, 1): 10,
        (None, 40, 0): 10,
        ("unlabelled", 40, None): 1,
    }
    report = {row.stratum.lang: row for row in rules.report().collect()}
    assert report["prose"].symbols_cutoff < report["code"].symbols_cutoff < 1
    assert report[None].symbols_cutoff == 1 and report["prose"].n_held_out < 600
    bonferroni_bound = clopper_pearson_upper_bound(
        0, report["prose"].n_held_out, 0.05 / 3
    )
    assert report["prose"].rejection_bound == pytest.approx(bonferroni_bound)


def test_empty_input_returns_no_verdicts(spark):
    docs = documents(spark, [], lang=[])
    assert (
        collect_tuples(
            calibrate_quality_rules(docs, labels(spark, [(1, 1)])).verdicts(docs)
        )
        == []
    )


def test_binomial_tails_and_bounds_are_exact():
    pmf = [math.comb(60, k) * 0.3**k * 0.7 ** (60 - k) for k in range(61)]
    assert binomial_cdf(60, 60, 0.3) == pytest.approx(np.cumsum(pmf), rel=1e-9)
    lower_bound = successes_lower_bound(60, 0.3, 0.01)
    assert sum(pmf[:lower_bound]) <= 0.01 < sum(pmf[: lower_bound + 1])
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05**0.01)


def test_certify_slack_requires_minimum_holdout_size_even_without_rejections():
    assert certify_slack({0: 59}, 0.05, 0.05)["slack"] == 0
    assert certify_slack({0: 58}, 0.05, 0.05)["slack"] == 1000


def test_certified_slack_rarely_exceeds_target_rejection_rate():
    rng = np.random.default_rng(0)
    holdouts = (Counter(rng.integers(1, 1001, 400).tolist()) for _ in range(500))
    true_rates = np.array(
        [
            1 - certify_slack(slack_counts, 0.05, 0.1)["slack"] / 1000
            for slack_counts in holdouts
        ]
    )
    assert np.mean(true_rates > 0.05) <= 0.1 and np.median(true_rates) > 0.03


def test_sample_verdicts_match_labels(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir)
    labelled = verdicts.join(
        queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    base_passed = labelled.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    retention_rates = dict(base_passed.groupBy("quality").avg("kept").collect())
    assert retention_rates[1] >= 0.95 and retention_rates[0] <= 0.5

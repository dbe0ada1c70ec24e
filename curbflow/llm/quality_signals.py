"""Text quality signals and the rule scores derived from them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from curbflow.llm.arrays import expand_ranges, row_sums
from curbflow.llm.words import Words, chain_hash, sanitise_text
from curbflow.llm.workers import make_arrow_udf

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_non_letters",
    "n_upper_words",
)
# Each rule is a ratio between 0 and 1, given as (numerator, denominator). Higher is worse.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "upper_case": ("n_upper_words", "n_words"),
    "non_letters": ("n_non_letters", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "short_words": ("n_words", "word_chars"),
}
_SYMBOLS = r"[#*$%&|<>]"
_NON_LETTERS = r"[^\p{L}\p{M}]"
_REPEAT_WINDOW = 8
_MIN_WORDS = 20
_MAX_REPEATED_PERCENT = 30


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    hashes, offsets = words.window_hashes(_REPEAT_WINDOW)
    starts = expand_ranges(words.bounds[:-1], np.diff(offsets))
    keys = chain_hash(hashes, words.owners[starts].astype(np.uint64))
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for i in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + i] = True
    return row_sums(is_repeated, words.bounds)


def _compute_signal_batch(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)

    def sum_per_text(per_word: pa.Array) -> np.ndarray:
        return row_sums(
            per_word.to_numpy(zero_copy_only=False)[words.codes], words.bounds
        )

    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    counts = {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.distinct)),
        "n_symbols": sum_per_text(pc.count_substring_regex(words.distinct, _SYMBOLS)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_non_letters": sum_per_text(
            pc.count_substring_regex(words.distinct, _NON_LETTERS)
        ),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(words.distinct)),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[n], pa.int64()) for n in SIGNALS], SIGNALS
    )


def quality_signals(text: Column | str = "text") -> Column:
    """Return a struct of quality signals for the full text, all 0 if it is null or empty.

    - ``n_words``, ``n_upper_words``: total and uppercase word counts
    - ``word_chars``: characters in words, of which ``n_symbols`` are in ``#*$%&|<>`` and
      ``n_non_letters`` are not letters
    - ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier line
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text
    """
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    return make_arrow_udf(_compute_signal_batch, schema)(sanitise_text(text))


def fails_base_rules(signals: Column) -> Column:
    """Check whether a text has fewer than 20 words, or over 30% of them in repeated n-grams."""
    return (signals["n_words"] < _MIN_WORDS) | (
        100 * signals["n_repeat_words"] > _MAX_REPEATED_PERCENT * signals["n_words"]
    )


def rule_score(signals: Column, rule: str, scale: int) -> Column:
    """Return a rule's ratio, scaled and rounded up to an integer from 0 to ``scale``."""
    numerator, denominator = RULES[rule]
    return F.zeroifnull(
        F.ceil(F.try_divide(signals[numerator] * scale, signals[denominator]))
    )

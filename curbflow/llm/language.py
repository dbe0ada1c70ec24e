"""Language identification using unigram models over a fixed subword vocabulary.

Each language assigns a probability to every subword piece. The likelihood of a text is the product
of its piece probabilities, summed over all segmentations of its words. Pieces never cross word
boundaries, so each distinct word is scored only once.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm.arrays import unpack
from curbflow.llm.lattice import PieceTrie
from curbflow.llm.vocabulary import BYTE_RANKS_FILE, parse_rank_file, read_vocabulary
from curbflow.llm.words import WordCache, Words, sanitise_text
from curbflow.llm.workers import Batches, make_arrow_udf, map_batches
from curbflow.operators.lineage import write_intermediate

UNDETERMINED = "und"
_MODEL_BYTES = 128 * 2**20
# Smoothing weights for the cross-language mean and the uniform distribution, respectively.
_SHARED, _UNIFORM = 0.01, 0.001
_LANGUAGES_PER_BATCH = 8


@lru_cache(maxsize=1)
def _get_trie(rank_file: bytes) -> PieceTrie:
    return PieceTrie(parse_rank_file(rank_file))


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Unigram log probabilities, with one row per rank file piece and one column per language."""

    rank_file: bytes
    languages: list[str]
    log_probabilities: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Return each word's log probability per language, marginalised over segmentations."""
        scores = np.zeros((len(words), len(self.languages)))
        for lattice in _get_trie(self.rank_file).lattices(
            pa.array(words, pa.large_string())
        ):
            for start in range(0, len(self.languages), _LANGUAGES_PER_BATCH):
                cols = slice(start, start + _LANGUAGES_PER_BATCH)
                run_scores = lattice.log_likelihoods(
                    self.log_probabilities[lattice.pieces, cols]
                )
                np.add.at(scores[:, cols], lattice.words, run_scores)
        return scores.astype(np.float32)

    def identify(self, text: Column | str = "text") -> Column:
        """Predict the language of the full text as a struct of ``lang_pred`` and ``score``.

        The score is the posterior probability of the predicted language under a uniform prior.
        Ties are broken alphabetically. Returns ``und`` with score 0 if the text is null or has no
        letters, or if the model has no languages.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> pa.Array:
            return _predict_language_batch(broadcast_model, texts)

        return make_arrow_udf(predict_batch, "lang_pred string, score double")(
            sanitise_text(text)
        )

    def keep(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to rows whose ``text`` is in an allowed language with score >= ``min_score``."""
        pred = self.identify()
        allowed_langs = list(self.languages if languages is None else languages)
        return docs.filter(
            pred["lang_pred"].isin(allowed_langs) & (pred["score"] >= min_score)
        )


@lru_cache(maxsize=1)
def _get_word_cache(model: LanguageModel) -> WordCache:
    return WordCache(lambda words: map(np.ndarray.tobytes, model.word_scores(words)))


def _predict_language_batch(broadcast_model: Broadcast, texts: pa.Array) -> pa.Array:
    model = broadcast_model.value
    pred_ids = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        words = Words.of(texts)
        word_scores, _ = unpack(
            _get_word_cache(model).lookup(words.distinct), np.float32
        )
        columns = word_scores.reshape(-1, len(model.languages)).T
        doc_ids = words.owners
        totals = np.array(
            [np.bincount(doc_ids, col[words.codes], len(texts)) for col in columns]
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        pred_ids = np.where(has_letter, totals.argmax(axis=0), pred_ids)
        scores = has_letter / np.exp(totals - totals.max(axis=0)).sum(axis=0)
    labels = pa.array([*model.languages, UNDETERMINED]).take(pred_ids)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], ["lang_pred", "score"]
    )


def _count_words(examples: DataFrame, languages: list[str]) -> DataFrame:
    """Count occurrences of each ``word`` per ``language`` (an index into ``languages``)."""

    def count_batch_words(batches: Batches) -> Batches:
        for batch in batches:
            words = Words.of(batch["text"])
            lang_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            keys = words.codes.astype(np.int64) * len(languages) + np.repeat(
                lang_ids, words.counts
            )
            keys, counts = np.unique(keys, return_counts=True)
            word_ids, word_lang_ids = np.divmod(keys, len(languages))
            lowercased = pc.utf8_lower(words.distinct).take(word_ids)
            yield pa.record_batch(
                {"language": word_lang_ids, "word": lowercased, "count": counts}
            )

    batch_counts = map_batches(
        examples, count_batch_words, "language long, word string, count long"
    )
    totals = batch_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))
    return write_intermediate(totals, "word-counts")


def _expected_piece_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece per language under ``model`` (the E-step)."""
    broadcast = word_counts.sparkSession.sparkContext.broadcast(model)

    def accumulate_counts(batches: Batches) -> Batches:
        log_probs = broadcast.value.log_probabilities
        trie = _get_trie(broadcast.value.rank_file)
        expected = np.zeros(log_probs.size)
        for batch in batches:
            lang_ids = batch["language"].to_numpy()
            counts = batch["count"].to_numpy()
            for lattice in trie.lattices(batch["word"]):
                word_ids = lattice.words[lattice.runs]
                idx = lattice.pieces * log_probs.shape[1] + lang_ids[word_ids]
                np.add.at(
                    expected,
                    idx,
                    lattice.edge_shares(log_probs.take(idx)) * counts[word_ids],
                )
        nonzero_idx = np.flatnonzero(expected)
        yield pa.record_batch({"cell": nonzero_idx, "uses": expected[nonzero_idx]})

    partial_counts = map_batches(
        word_counts, accumulate_counts, "cell long, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    broadcast.unpersist()
    counts = np.zeros(model.log_probabilities.shape)
    counts.put(totals["cell"].to_numpy(), totals["uses"].to_numpy())
    return counts


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Convert counts to log probabilities, smoothed so that unseen pieces favour no language."""
    lang_probs = counts / counts.sum(axis=0)
    background = _SHARED * lang_probs.mean(axis=1, keepdims=True) + _UNIFORM / len(
        counts
    )
    return np.log((1 - _SHARED - _UNIFORM) * lang_probs + background).astype(np.float32)


def fit_language_model(
    docs: DataFrame, ranks_path: str | None = None, passes: int = 3
) -> LanguageModel:
    """Fit piece probabilities on the full ``text`` and ``lang`` label of every row.

    Words are counted once. Starting from a uniform distribution, each expectation-maximisation (EM)
    pass distributes every word's count over its segmentations and sums the counts per piece.

    Rows with a null ``lang`` or no letters are ignored, rows are not deduplicated, and empty input
    produces a model with no languages. The model is broadcast, so a ``ValueError`` is raised if it
    would exceed 128 MB (660 languages for 50,000 pieces).
    """
    rank_file = read_vocabulary(ranks_path, BYTE_RANKS_FILE)
    piece_count = len(parse_rank_file(rank_file))
    examples = docs.select(
        F.col("lang").cast("string"), sanitise_text().alias("text")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    limit = _MODEL_BYTES // (4 * piece_count)
    languages = [
        row.lang
        for row in examples.select("lang").distinct().sort("lang").take(limit + 1)
    ]
    if len(languages) > limit:
        raise ValueError(
            f"a model over {piece_count} pieces holds at most {limit} languages"
        )
    uniform = np.full((piece_count, len(languages)), -np.log(piece_count), np.float32)
    model = LanguageModel(rank_file, languages, uniform)
    if not languages:
        return model
    word_counts = _count_words(examples, languages)
    for _ in range(passes):
        counts = _expected_piece_counts(word_counts, model)
        model = LanguageModel(rank_file, languages, _smoothed_log_probs(counts))
    return model

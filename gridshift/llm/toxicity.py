"""Toxicity severity grading with cumulative-link ordinal regression on sparse text features.

A single weight vector gives each text a latent score s, and ordered thresholds t_1 < t_2 < ... map
it to grades: P(grade >= k) = sigmoid(s - t_k). Expected severity is the sum of these probabilities.

Features are word and stem counts over the whole text, normalized by the square root of its length.
Spark selects the terms associated with toxic texts and builds a sparse matrix from a bounded
sample; only that matrix is collected to the driver. Scoring is a single pass with no shuffle.

A text's score is the maximum over its passages, of any length and at any position, so surrounding
clean text cannot dilute a toxic passage.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    exp,
    least,
    lit,
    log,
    md5,
    percentile,
    struct,
    when,
    xxhash64,
)

from gridshift.functions.evaluation import let_bind
from gridshift.llm import batches
from gridshift.llm.corpus import text_or_empty, with_struct_fields
from gridshift.llm.ordinal import SparseMatrix, fit_cumulative_logit
from gridshift.sources.scratch import ScratchSpace

# Prefix stems match unseen inflections of a word in any language that inflects by suffix.
_STEM_LENGTHS = (4, 5, 6, 7)
# Cumulative sums use fixed-point integers so a score never depends on earlier texts in the batch.
_WEIGHT_UNIT = 2.0**-20


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    Training uses at most ``max_rows`` labelled documents, sampled by id hash, and at most
    ``max_terms`` terms. A term must occur in at least ``min_docs`` toxic documents and be
    ``min_lift`` times as frequent in toxic documents as in clean ones. Compared with whole-text
    scoring, passage scoring may add one false positive per ``words_per_false_alarm`` clean words.
    """

    max_rows: int = 40_000
    max_terms: int = 4096
    min_docs: int = 3
    min_lift: float = 8.0
    penalty: float = 0.02
    words_per_false_alarm: int = 1_000_000


@dataclass(frozen=True)
class SeverityModel:
    """Term weights (stems end in ``*``) and one threshold per grade above 0.

    Weights are non-negative. When a passage is scored, its length is floored at ``passage_words``,
    or at the length of the whole text if that is shorter.
    """

    weights: dict[str, float]
    thresholds: tuple[float, ...]
    passage_words: int = 128


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a model on ``labels`` (doc_id, grade), where 0 is clean and higher is more severe.

    Null or negative labels, and labels without a matching non-empty document, are ignored. Texts
    are deduplicated, keeping the highest grade. With no toxic examples, the model flags nothing.
    """
    return _fit_severity_model(docs, labels, config, lambda features, grades: grades)


def fit_from_binary_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a three-grade model on binary (0/1) ``labels`` (doc_id, toxic).

    An initial fit ranks the toxic texts by latent score. The top third are assigned grade 2 and
    the rest grade 1, then the model is refitted.
    """

    def regrade(features: SparseMatrix, grades: np.ndarray) -> np.ndarray:
        if not grades.any():
            return grades
        scores = features.dot(fit_cumulative_logit(features, grades, config.penalty)[0])
        return grades * (1 + (scores > np.quantile(scores[grades > 0], 2 / 3)))

    binary_labels = labels.select(
        "doc_id", least(col("toxic").cast("int"), lit(1)).alias("grade")
    )
    return _fit_severity_model(
        docs, binary_labels.filter(col("toxic").isNotNull()), config, regrade
    )


def score(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Add the expected ``severity``, the median ``grade``, ``p_toxic`` and the ``toxic`` flag.

    A text is toxic if P(grade > 0) is at least ``cutoff``. Texts containing none of the model's
    terms, including null and empty texts, are never toxic. Rows are scored independently.
    """

    def compute_latent_scores(texts: pa.Array) -> pa.Array:
        return pa.array(
            _max_passage_scores(
                *_compute_word_weights(texts, model), model.passage_words
            )
        )

    def build_prediction(latent: Column) -> Column:
        probs = [1 / (1 + exp(threshold - latent)) for threshold in model.thresholds]
        p_toxic = probs[0] if probs else lit(0.0)
        return struct(
            sum(probs, lit(0.0)).alias("severity"),
            sum(((prob >= 0.5).cast("int") for prob in probs), lit(0)).alias("grade"),
            p_toxic.alias("p_toxic"),
            ((p_toxic >= cutoff) & (latent > 0)).alias("toxic"),
        )

    return with_struct_fields(
        docs,
        let_bind(
            batches.map_texts(compute_latent_scores, "double", text_or_empty()),
            build_prediction,
        ),
    )


def drop_toxic(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Filter out the rows that ``score`` flags as toxic, preserving the input columns."""
    packed = docs.select("text", struct("*").alias("original"))
    return score(packed, model, cutoff).filter("NOT toxic").select("original.*")


def _fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig,
    regrade: Callable[[SparseMatrix, np.ndarray], np.ndarray],
) -> SeverityModel:
    with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
        sample = scratch.store(_sample_training_data(docs, labels, config), "sample")
        terms = _select_toxic_terms(sample, config)
        features, grades = _build_training_matrix(sample, terms)
        model = _build_model(
            terms,
            *fit_cumulative_logit(features, regrade(features, grades), config.penalty),
        )
        if not model.weights:
            return model
        return replace(
            model, passage_words=_calibrate_passage_length(sample, model, config)
        )


def _build_model(
    terms: pa.Array, weights: np.ndarray, thresholds: np.ndarray
) -> SeverityModel:
    nonzero_weights = {
        term: weight
        for term, weight in zip(terms.to_pylist(), weights.tolist())
        if weight
    }
    return SeverityModel(nonzero_weights, tuple(thresholds.tolist()))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return a deduplicated sample of training texts with their grades."""
    sampled_labels = (
        labels.filter("grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.max_rows)
    )
    texts = (
        docs.select("doc_id", "text")
        .filter("text != ''")
        .join(broadcast(sampled_labels), "doc_id")
    )
    return texts.groupBy("text").agg(F.max("grade").alias("grade"))


def _build_training_matrix(
    sample: DataFrame, terms: pa.Array
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the sample's sparse feature matrix and grades to the driver."""

    def build_sparse_entries(texts: pa.Array) -> pa.Array:
        features, _ = _extract_features(texts, terms)
        pairs = batches.to_struct_array(column=features.column, value=features.value)
        return batches.to_list_array(
            pairs, np.bincount(features.row, minlength=len(texts))
        )

    entries_col = batches.map_texts(
        build_sparse_entries, "array<struct<column long, value double>>", sample.text
    )
    features_df = sample.select(
        md5("text").alias("key"), "grade", entries_col.alias("entries")
    )
    table = features_df.toArrow().sort_by("key")
    entries = table["entries"].combine_chunks()
    column, value = (field.to_numpy() for field in entries.flatten().flatten())
    shape = len(table), len(terms)
    features = SparseMatrix(
        shape, entries.value_parent_indices().to_numpy(), column, value
    )
    return features, table["grade"].to_numpy()


def _calibrate_passage_length(
    sample: DataFrame, model: SeverityModel, config: TrainingConfig
) -> int:
    """Find the shortest passage length that keeps false positives on clean texts within budget.

    The search starts at the 10th percentile of toxic text length, since the thresholds were not
    fitted for shorter passages. The budget is per word because longer texts have more passages
    that can trigger a false positive.
    """
    is_toxic = col("grade") > 0
    length = col("length")
    word_counts = batches.map_texts(
        lambda texts: pa.array(batches.split_words(texts).counts), "long", sample.text
    )
    toxic_length_p10, n_clean_words = (
        sample.select("grade", word_counts.alias("length"))
        .agg(
            percentile(when(is_toxic, length), 0.1),
            F.sum(length * (~is_toxic).cast("int")),
        )
        .first()
    )
    min_length = max(math.ceil(toxic_length_p10), 1)

    def find_required_lengths(batch: pa.RecordBatch) -> dict:
        weights, offsets = _compute_word_weights(batch["text"], model)
        is_pending = (
            _max_passage_scores(weights, offsets, len(weights)) < model.thresholds[0]
        )
        required_lengths = np.zeros(len(batch), np.int64)
        passage_words = min_length
        while is_pending.any():
            required_lengths[is_pending] = passage_words
            is_pending &= (
                _max_passage_scores(weights, offsets, passage_words)
                >= model.thresholds[0]
            )
            passage_words = math.ceil(1.1 * passage_words)
        return {"words": required_lengths}

    lengths_df = batches.flat_map_texts(
        sample.filter(~is_toxic), find_required_lengths, "words long"
    )
    max_false_positives = n_clean_words // config.words_per_false_alarm
    cutoff_row = lengths_df.orderBy(desc("words")).offset(max_false_positives).first()
    return cutoff_row["words"] if cutoff_row else min_length


def _select_toxic_terms(sample: DataFrame, config: TrainingConfig) -> pa.Array:
    """Select the terms that are most over-represented in toxic texts."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> dict:
        features, terms = _extract_features(batch["text"])
        is_toxic = batch["grade"].to_numpy()[features.row] > 0
        return {
            "term": terms,
            "offending": np.bincount(features.column[is_toxic], minlength=len(terms)),
            "harmless": np.bincount(features.column[~is_toxic], minlength=len(terms)),
        }

    n_toxic, n_total = sample.agg(count_if(col("grade") > 0), count("*")).first()
    prior_odds = max(n_toxic, 1) / max(n_total - n_toxic, 1)
    lift = col("offending") / (col("harmless") + 0.5) / prior_odds
    top_terms = (
        batches.flat_map_texts(
            sample, count_doc_frequencies, "term string, offending long, harmless long"
        )
        .groupBy("term")
        .agg(F.sum("offending").alias("offending"), F.sum("harmless").alias("harmless"))
        .filter((col("offending") >= config.min_docs) & (lift >= config.min_lift))
        .orderBy(desc(col("offending") * log(lift)), "term")
        .limit(config.max_terms)
    )
    return top_terms.select("term").toArrow()["term"].combine_chunks()


def _compute_word_weights(
    texts: pa.Array, model: SeverityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fixed-point weight of each word and the start offset of each text."""
    words = batches.split_words(texts)
    term_ids, codes, _ = _index_word_terms(words, pa.array(model.weights, pa.string()))
    weights = np.fromiter(model.weights.values(), float)[term_ids.flatten().to_numpy()]
    distinct_word_weights = np.bincount(
        term_ids.value_parent_indices(), weights, len(term_ids)
    )
    return (
        np.rint(distinct_word_weights / _WEIGHT_UNIT).astype(np.int64)[codes],
        words.offsets,
    )


def _max_passage_scores(
    weights: np.ndarray, offsets: np.ndarray, min_words: int
) -> np.ndarray:
    """Return each text's maximum passage score: total word weight divided by sqrt(length).

    A passage is extended from each word with a nonzero weight. Extending never lowers the divisor,
    so the search can skip to the first word where the total would exceed the text's maximum score
    under the current divisor.
    """
    positions = np.flatnonzero(weights)
    prefix_sums = batches.counts_to_offsets(weights[positions])
    bounds = np.searchsorted(positions, offsets)
    text_idx = batches.enumerate_lists(np.diff(bounds))[0]
    min_lengths = np.minimum(np.diff(offsets), min_words)
    max_scores = np.zeros(len(min_lengths))

    def update_max_scores(
        first: np.ndarray, last: np.ndarray, text_idx: np.ndarray
    ) -> np.ndarray:
        divisor = np.sqrt(
            np.maximum(positions[last] - positions[first] + 1, min_lengths[text_idx])
        )
        np.maximum.at(
            max_scores, text_idx, (prefix_sums[last + 1] - prefix_sums[first]) / divisor
        )
        return divisor

    first = last = np.arange(len(positions))
    # Power-of-two passage sizes quickly approximate the maximum, which allows longer skips below.
    for power in range(int(np.diff(bounds).max(initial=0)).bit_length()):
        update_max_scores(
            first, np.minimum(first + (2 << power), bounds[text_idx + 1]) - 1, text_idx
        )
    while len(first):
        divisor = update_max_scores(first, last, text_idx)
        target_sums = prefix_sums[first] + (max_scores[text_idx] * divisor).astype(
            np.int64
        )
        last = np.maximum(last + 1, np.searchsorted(prefix_sums, target_sums) - 1)
        in_bounds = last < bounds[text_idx + 1]
        first, last, text_idx = first[in_bounds], last[in_bounds], text_idx[in_bounds]
    return max_scores * _WEIGHT_UNIT


def _extract_features(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[SparseMatrix, pa.Array]:
    """Build a document-term matrix over ``terms``, defaulting to all terms in the texts."""
    words = batches.split_words(texts)
    distinct_word_terms, codes, terms = _index_word_terms(words, terms)
    word_terms = distinct_word_terms.take(codes)
    text_idx = batches.enumerate_lists(words.counts)[0][
        word_terms.value_parent_indices().to_numpy()
    ]
    cell_keys, counts = np.unique(
        text_idx << 32 | word_terms.flatten().to_numpy(), return_counts=True
    )
    row = cell_keys >> 32
    column = cell_keys & 0xFFFFFFFF
    value = counts / np.sqrt(words.counts[row])
    return SparseMatrix((len(texts), len(terms)), row, column, value), terms


def _index_word_terms(
    words: batches.WordBatch, terms: pa.Array | None
) -> tuple[pa.ListArray, np.ndarray, pa.Array]:
    """Return the term ids per distinct word, each word's dictionary code, and the terms."""
    encoded = words.values.dictionary_encode()
    parts = pc.split_pattern_regex(pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+")
    tokens = parts.flatten()
    parent_indices = parts.value_parent_indices()

    candidate_terms, word_indices = [], []
    for length in (1, *_STEM_LENGTHS):
        long_enough = pc.greater_equal(pc.utf8_length(tokens), length)
        eligible_tokens = tokens.filter(long_enough)
        candidate_terms.append(
            eligible_tokens
            if length == 1
            else pc.utf8_replace_slice(eligible_tokens, length, 2**31, "*")
        )
        word_indices.append(parent_indices.filter(long_enough))
    candidate_terms = pa.concat_arrays(candidate_terms)
    word_indices = pa.concat_arrays(word_indices)
    terms = candidate_terms.unique() if terms is None else terms
    term_ids = pc.index_in(candidate_terms, terms)
    word_indices = word_indices.filter(term_ids.is_valid()).to_numpy()
    distinct_word_terms = batches.to_list_array(
        term_ids.drop_null().take(np.argsort(word_indices, kind="stable")),
        np.bincount(word_indices, minlength=len(encoded.dictionary)),
    )
    return distinct_word_terms, encoded.indices.to_numpy(), terms

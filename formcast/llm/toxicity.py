"""Toxicity scoring with multiple-instance learning: sentence scores are learned from document labels.

A sentence's score is a logistic function of the summed weights of its features (lowercased words and their
stems). It is rescaled so that a sentence with zero weight scores 0, so length alone cannot make a document
toxic. Sentence scores are combined per document with a noisy-OR, whose small ``leak`` term absorbs label noise.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    log,
    size,
    when,
    xxhash64,
)

from formcast.llm.batches import (
    Words,
    hash_strings,
    extract_letter_runs,
    map_slices,
    lengths_to_offsets,
    offsets_to_run_indices,
    slice_batches,
    split_words,
    take_runs,
)
from formcast.llm.documents import select_texts, deduplicate_by_doc_id
from formcast.llm.joins import join_doc_column, broadcast_if_small
from formcast.session import materialize_scratch_table

SCORE_SCHEMA = "doc_id long, score double, n_sentences long, offending array<struct<start: long, end: long, score: double>>"

_STEM_LENGTHS = (4, 7)
_SENTENCE_TERMINATORS = list(b".!?")

# Candidate features must occur in multiple toxic texts and pass a likelihood-ratio test at the 1% level.
_MIN_ASSOCIATION_SCORE = 6.63

# Number of training passes over the sample, and the target number of feature occurrences per task.
_TRAINING_PASSES = 32
_HITS_PER_TASK = 2_000_000

# Total weight at which a sentence has a 50% probability of being toxic. Weak features only matter in combination.
_DECISION_BOUNDARY_WEIGHT = 6.0


class ToxicityModel(NamedTuple):
    """Feature hashes, their weights, and the noisy-OR leak (the baseline hazard of every document)."""

    features: np.ndarray
    weights: np.ndarray
    leak: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    sparsity: float = 0.2,
) -> ToxicityModel:
    """Fit a sentence-level toxicity model from ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1) columns.

    Training uses at most ``max_documents`` labelled documents, sampled by a hash of their id, and every feature
    significantly associated with the toxic class. ``sparsity`` is the L1 penalty on the weights. The sample
    stays on the executors, and only gradient sums are collected to the driver.

    Null labels and ids are ignored. Identical texts are deduplicated and count as toxic if any label is toxic.
    If either class has no examples, the model has no features and gives all documents about the same score.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    ordered_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).orderBy(xxhash64("doc_id"), "doc_id")
    sample = materialize_scratch_table(
        deduplicate_by_doc_id(select_texts(docs))
        .join(broadcast(ordered_labels.limit(max_documents)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
    )
    features = _select_significant_features(sample)

    def build_bags(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        sentences = _sentence_offsets(words)
        doc_offsets = np.searchsorted(sentences, words.offsets)
        sentence_idx, feature_idx = _sentence_features(words, sentences, features)
        offsets = np.searchsorted(sentence_idx, doc_offsets)
        return {
            "doc_id": batch["doc_id"],
            "toxic": batch["toxic"],
            "n_sentences": np.diff(doc_offsets),
            "sentences": pa.ListArray.from_arrays(
                offsets, sentence_idx - doc_offsets[offsets_to_run_indices(offsets)]
            ),
            "features": pa.ListArray.from_arrays(offsets, feature_idx),
        }

    bag_schema = "doc_id long, toxic boolean, n_sentences long, sentences array<int>, features array<int>"
    weights, leak = _fit_noisy_or(
        materialize_scratch_table(map_slices(sample, build_bags, bag_schema)),
        len(features),
        sparsity,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, document ``score`` (0 to 1), ``n_sentences`` and ``offending`` sentence spans.

    Sentences end at line breaks and after words that end in ``.``, ``!`` or ``?``. Those scoring at least
    ``threshold`` are listed as ``start:end`` code point offsets. A document that reaches the threshold lists at
    least its highest-scoring sentence.

    A null or empty text has no sentences, so its score comes only from the leak term. Rows are scored
    independently, including duplicates and rows with a null ``doc_id``. Other columns are ignored, and empty
    input produces empty output.
    """

    def score_sentences(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        sentences = _sentence_offsets(words)
        doc_offsets = np.searchsorted(sentences, words.offsets)
        doc_idx = offsets_to_run_indices(doc_offsets)
        sentence_idx, feature_idx = _sentence_features(words, sentences, model.features)
        hazards = _compute_hazards(
            np.bincount(sentence_idx, model.weights[feature_idx], len(doc_idx))
        )
        doc_scores = -np.expm1(-model.leak - np.bincount(doc_idx, hazards, len(batch)))
        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(batch))
        np.maximum.at(max_scores, doc_idx, sentence_scores)
        cutoffs = np.where(
            (doc_scores >= threshold) & (max_scores > 0),
            np.minimum(max_scores, threshold),
            threshold,
        )
        flagged = np.flatnonzero(sentence_scores >= cutoffs[doc_idx])
        starts = _to_code_point_offsets(
            words, doc_idx[flagged], words.starts[sentences[flagged]]
        )
        ends = _to_code_point_offsets(
            words, doc_idx[flagged], words.ends[sentences[flagged + 1] - 1]
        )
        spans = pa.StructArray.from_arrays(
            [starts, ends, sentence_scores[flagged]], ["start", "end", "score"]
        )
        return {
            "doc_id": batch["doc_id"],
            "score": doc_scores,
            "n_sentences": np.diff(doc_offsets),
            "offending": pa.ListArray.from_arrays(
                np.searchsorted(flagged, doc_offsets), spans
            ),
        }

    return map_slices(select_texts(docs), score_sentences, SCORE_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents scoring below ``threshold``, with all columns and one row per non-null ``doc_id``."""
    docs = deduplicate_by_doc_id(docs)
    toxic_docs = (
        score_toxicity(docs, model, threshold)
        .where(col("score") >= threshold)
        .select("doc_id", "score")
    )
    docs, score_col = join_doc_column(
        docs, broadcast_if_small(materialize_scratch_table(toxic_docs)), "score"
    )
    return docs.where(col(score_col).isNull()).drop(score_col)


def _compute_hazards(weights: np.ndarray) -> np.ndarray:
    """Convert total sentence weights to hazards, ``-log P(not toxic)``, which are additive under noisy-OR."""
    return np.logaddexp(0, weights - _DECISION_BOUNDARY_WEIGHT) - np.logaddexp(
        0, -_DECISION_BOUNDARY_WEIGHT
    )


def _sentence_offsets(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    is_start = np.zeros(len(words.starts) + 1, bool)
    is_start[0] = True
    is_start[1:] = np.isin(words.data[words.ends - 1], _SENTENCE_TERMINATORS)
    is_start[np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))] = (
        True
    )
    return np.flatnonzero(is_start)


def _to_code_point_offsets(
    words: Words, doc_idx: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the batch's buffer to code point offsets within the given documents."""
    continuations = np.flatnonzero(words.data & 0xC0 == 0x80)
    doc_starts = words.text_starts[doc_idx]
    return (
        byte_offsets
        - doc_starts
        - (
            np.searchsorted(continuations, byte_offsets)
            - np.searchsorted(continuations, doc_starts)
        )
    )


def _hash_word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes of all distinct spellings and each hash's spelling index, sorted by that index."""
    letter_runs, spelling_idx = extract_letter_runs(words.spellings)
    lengths = pc.utf8_length(letter_runs).to_numpy()
    hashes = [
        hash_strings(letter_runs),
        *(
            ~hash_strings(pc.utf8_slice_codeunits(letter_runs, 0, stem_length))
            for stem_length in _STEM_LENGTHS
        ),
    ]
    mask = lengths[:, None] > [0, *_STEM_LENGTHS]
    return np.stack(hashes, axis=1)[mask], np.repeat(spelling_idx, mask.sum(axis=1))


def _distinct_group_features(
    words: Words, groups: np.ndarray, feature_idx: np.ndarray, spelling_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (word group, feature) index pairs, given parallel arrays of feature and spelling indices."""
    positions, offsets = take_runs(
        lengths_to_offsets(np.bincount(spelling_idx, minlength=len(words.spellings))),
        words.codes,
    )
    packed_pairs = np.sort(
        (offsets_to_run_indices(offsets[groups]) << 32) | feature_idx[positions]
    )
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _sentence_features(
    words: Words, sentences: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes, spelling_idx = _hash_word_features(words)
    feature_idx = pd.Index(features).get_indexer(hashes)
    return _distinct_group_features(
        words, sentences, feature_idx[feature_idx >= 0], spelling_idx[feature_idx >= 0]
    )


def _count_features(batch: pa.RecordBatch) -> dict:
    words = split_words(batch["text"])
    hashes, spelling_idx = _hash_word_features(words)
    unique_hashes, inverse_idx = np.unique(hashes, return_inverse=True)
    doc_idx, feature_idx = _distinct_group_features(
        words, words.offsets, inverse_idx, spelling_idx
    )
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
    return {
        "feature": unique_hashes.view(np.int64),
        "toxic": np.bincount(feature_idx[is_toxic], minlength=len(unique_hashes)),
        "clean": np.bincount(feature_idx[~is_toxic], minlength=len(unique_hashes)),
    }


def _select_significant_features(sample: DataFrame) -> np.ndarray:
    """Return the sorted hashes of features that are significantly overrepresented in toxic documents."""
    n_toxic, n_clean = sample.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    toxic, clean = col("toxic"), col("clean")

    def log_likelihood(*counts: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / sum(counts))).otherwise(0.0)
            for count in counts
        )

    alt_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    association = 2 * (alt_log_likelihood - log_likelihood(lit(n_toxic), lit(n_clean)))
    significant_features = (
        map_slices(sample, _count_features, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(
            (toxic > 1)
            & (toxic * n_clean > 2 * clean * n_toxic)
            & (association >= _MIN_ASSOCIATION_SCORE)
        )
    )
    return np.sort(
        significant_features.select("feature")
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def _fit_noisy_or(
    bags: DataFrame, n_features: int, sparsity: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and the leak by maximizing the L1-penalized likelihood of the document labels.

    Uses Rprop (Igel and Hüsken, 2000): each weight has its own step size, which grows while its gradient keeps
    its sign and halves when the sign flips. This needs few passes, each of which is just a sum over documents.
    """
    n_partitions = (
        bags.agg(F.sum(size("features"))).first()[0] or 0
    ) // _HITS_PER_TASK + 1
    bags = (
        bags.repartitionById(n_partitions, F.hash("doc_id"))
        .sortWithinPartitions("doc_id")
        .persist()
    )
    # The parameter vector holds the feature weights followed by the log of the leak.
    params = np.append(np.full(n_features, _DECISION_BOUNDARY_WEIGHT / 3), -4.0)
    step_sizes = np.full_like(params, 0.25)
    prev_signs = np.zeros_like(params)
    try:
        for _ in range(_TRAINING_PASSES):
            gradient_rows = bags.mapInArrow(
                partial(_compute_partition_gradients, params), "gradient binary"
            ).collect()
            signs = np.sign(
                sum(
                    (np.frombuffer(row.gradient) for row in gradient_rows),
                    np.append([sparsity] * n_features, 0),
                )
            )
            sign_agreement = signs * prev_signs
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
                2.0,
            )
            prev_signs = np.where(sign_agreement < 0, 0.0, signs)
            params = params - step_sizes * prev_signs
            params[:-1] = np.maximum(params[:-1], 0)
    finally:
        bags.unpersist()
    return params[:-1], float(np.exp(params[-1]))


def _compute_partition_gradients(
    values: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's gradient of the negative log-likelihood with respect to the weights and the log leak."""
    gradient = np.zeros_like(values)
    leak = np.exp(values[-1])
    for bags in slice_batches(batches, by="features"):
        is_toxic = bags["toxic"].to_numpy(zero_copy_only=False)
        doc_offsets = lengths_to_offsets(bags["n_sentences"].to_numpy())
        feature_idx = bags["features"].flatten().to_numpy()
        base_offsets = np.repeat(
            doc_offsets[:-1], pc.list_value_length(bags["features"]).to_numpy()
        )
        active_sentences, sentence_idx = np.unique(
            base_offsets + bags["sentences"].flatten().to_numpy(), return_inverse=True
        )
        doc_idx = np.searchsorted(doc_offsets, active_sentences, side="right") - 1
        sentence_weights = np.bincount(
            sentence_idx, values[feature_idx], len(active_sentences)
        )
        hazards = leak + np.bincount(
            doc_idx, _compute_hazards(sentence_weights), len(is_toxic)
        )
        hazard_grad = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        sentence_grad = hazard_grad[doc_idx] / (
            1 + np.exp(_DECISION_BOUNDARY_WEIGHT - sentence_weights)
        )
        gradient += np.append(
            np.bincount(feature_idx, sentence_grad[sentence_idx], len(values) - 1),
            leak * hazard_grad.sum(),
        )
    yield pa.record_batch({"gradient": [gradient.tobytes()]})

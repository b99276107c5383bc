"""A text quality classifier with attention pooling over all passages, trained on document-level labels."""

from __future__ import annotations

import string
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm import arrays, attention
from cartload.llm.staging import stage
from cartload.llm.texts import Columns, TextBatch, compute_text_columns

SAMPLE_ROWS = 4000
SAMPLE_BYTES = 12 << 20
TRAINING_STEPS = 600
PASSAGE_BYTES = 512

# Character classes whose trigrams describe the shape of a text. All other bytes fall into one extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\t\n\r",
    ".,",
    string.punctuation,
)
_BYTE_TO_CLASS = bytes(
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_WORD_BUCKETS = 256
FEATURES = 256 + 8**3 + _WORD_BUCKETS + 3
_PASSAGES_PER_SLICE = 512


def _split_passages(texts: TextBatch) -> tuple[TextBatch, np.ndarray]:
    """Split each text evenly into one or more passages of at most `PASSAGE_BYTES`, returned with per-text offsets."""
    counts = np.maximum(-(-texts.lengths // PASSAGE_BYTES), 1)
    offsets = arrays.lengths_to_offsets(counts)
    text_indices = arrays.sequence_indices(offsets)
    starts = (
        texts.offsets[text_indices]
        + arrays.concat_ranges(0, counts)
        * texts.lengths[text_indices]
        // counts[text_indices]
    )
    return TextBatch(texts.data, np.append(starts, len(texts.data))), offsets


def _sqrt_frequencies(
    values: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the square roots of each sequence's relative frequencies, which form a unit vector."""
    counts = np.bincount(
        arrays.sequence_indices(offsets) * num_bins + values,
        minlength=(len(offsets) - 1) * num_bins,
    )
    sizes = np.maximum(np.diff(offsets), 1).astype(np.float32)
    return np.sqrt(counts.astype(np.float32).reshape(-1, num_bins) / sizes[:, None])


def _extract_features(passages: TextBatch) -> np.ndarray:
    """Build a feature vector for each passage.

    The features are byte, character-class trigram and hashed word frequencies, followed by the repeated word ratio,
    the length relative to `PASSAGE_BYTES` and a bias term.
    """
    char_classes = passages.translated(_BYTE_TO_CLASS).astype(np.int16)
    trigrams = (
        char_classes << 6 | np.roll(char_classes, 1) << 3 | np.roll(char_classes, 2)
    )
    # The first two bytes have no complete trigram within their own passage.
    leading_positions = arrays.concat_ranges(
        passages.offsets[:-1], np.minimum(passages.lengths, 2)
    )
    trigrams[leading_positions] = char_classes[leading_positions] << 6
    words = passages.lowered().words()
    hashes = (words.hashes() >> 24).view(np.int64)
    word_keys = np.sort(arrays.sequence_indices(words.offsets) << 40 | hashes)
    repeats = np.bincount(
        word_keys[1:][word_keys[1:] == word_keys[:-1]] >> 40, minlength=len(passages)
    )
    scalar_features = [
        repeats / np.maximum(words.counts, 1),
        passages.lengths / PASSAGE_BYTES,
        np.ones(len(passages)),
    ]
    return np.hstack(
        (
            _sqrt_frequencies(passages.data, passages.offsets, 256),
            _sqrt_frequencies(trigrams, passages.offsets, 8**3),
            _sqrt_frequencies(hashes % _WORD_BUCKETS, words.offsets, _WORD_BUCKETS),
            np.array(scalar_features, np.float32).T,
        )
    )


def _passage_batch_ranges(passages: TextBatch) -> list[tuple[int, int]]:
    return arrays.batch_ranges(np.arange(len(passages) + 1), _PASSAGES_PER_SLICE)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> attention.Weights:
    """Fit the classifier to `labels` (`doc_id`, `quality` 0 or 1) on a bounded sample of whole texts.

    Up to `sample_rows` labelled ids are sampled in hash order while their texts fit within `sample_bytes`. Rows with a
    null id or label are dropped, and multiple labels for an id are averaged. Without any labels, every score is 0.5.
    """
    mean_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled_labels = (
        mean_labels.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("draw")
        .limit(sample_rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = stage(
        texts.select("draw", "label", "text")
        .filter(F.octet_length("text") <= sample_bytes)
        .distinct()
    )
    sample_keys, sizes = (
        sample.groupBy("draw")
        .agg(F.sum(F.octet_length("text")))
        .toArrow()
        .sort_by("draw")
        .columns
    )
    excess_keys = sample_keys.to_numpy()[np.cumsum(sizes.to_numpy()) > sample_bytes]
    capped_sample = (
        sample.filter(F.col("draw") < int(excess_keys[0]))
        if len(excess_keys)
        else sample
    )
    training_data = capped_sample.toArrow().sort_by(
        [("draw", "ascending"), ("text", "ascending")]
    )

    passages, offsets = _split_passages(TextBatch.of(training_data["text"]))
    features = np.empty((len(passages), FEATURES), np.float32)
    for start, stop in _passage_batch_ranges(passages):
        features[start:stop] = _extract_features(passages.between(start, stop))
    return attention.fit(
        features,
        offsets,
        training_data["label"].to_numpy().astype(np.float32),
        steps,
        seed,
    )


def _score_batch(weights: attention.Weights, texts: TextBatch) -> Columns:
    passages, offsets = _split_passages(texts)
    projected = [
        _extract_features(passages.between(*bounds)) @ weights["encoder"]
        for bounds in _passage_batch_ranges(passages)
    ]
    result = attention.forward(
        weights, np.concatenate(projected, dtype=np.float64), offsets
    )
    return {
        "score": result.scores,
        "attention": arrays.to_list_array(result.attention.astype(np.float32), offsets),
    }


def score_quality(docs: DataFrame, weights: attention.Weights) -> DataFrame:
    """Add `score`, the probability of label 1, and `attention`, the attention weight of each passage.

    Only the text is used as input. A null or empty text is scored as one empty passage. No shuffle is required.
    """
    score_columns = compute_text_columns(
        lambda: partial(_score_batch, weights),
        "score double, attention array<float>",
        "text",
    )
    return docs.withColumns(score_columns)

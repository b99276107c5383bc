"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm import arrays
from cartload.llm.texts import Columns, TextBatch, compute_text_columns, valid_utf8_text

UNDETERMINED = "und"
BUCKET_BITS = 18
MAX_NGRAM_LENGTH = 3
SMOOTHING = 0.1
MAX_MODEL_BYTES = 256 << 20

# 32-bit golden ratio constant for multiplicative hashing.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 17
_UNSEEN = 0xFFFFFFFF


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. `log_likelihoods` has one row per hash bucket and one column per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_gram: int


class _NgramHasher:
    """Hashes character n-grams after lowercasing the text and replacing non-letters with a separator."""

    def __init__(self, bits: int, max_ngram_length: int) -> None:
        self.bits, self.longest = bits, max_ngram_length
        self.folded = np.full(0x110000, _UNSEEN, np.uint32)

    def __call__(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and hash bucket of every n-gram that contains a letter."""
        code_points, offsets = texts.characters()
        for code_point in np.unique(code_points[self.folded[code_points] == _UNSEEN]):
            self.folded[code_point] = (
                ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
            )
        # Pad each text with separators to mark its boundaries and keep n-grams from spanning texts.
        padding = self.longest - 1
        letters = np.insert(self.folded[code_points], np.repeat(offsets, padding), 0)
        doc_indices = arrays.sequence_indices(
            offsets + padding * np.arange(len(offsets))
        )
        hashes = np.ones(len(doc_indices), np.uint32)
        has_letter = np.zeros(len(doc_indices), bool)
        features = []
        for offset in range(self.longest):
            next_chars = letters[offset : offset + len(doc_indices)]
            hashes = ((hashes ^ hashes >> 15) + next_chars) * _GOLDEN_RATIO_32
            has_letter |= next_chars > 0
            features.append(
                (doc_indices[has_letter], hashes[has_letter] >> 32 - self.bits)
            )
        return tuple(map(np.concatenate, zip(*features)))


def train_language_model(
    docs: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
    smoothing: float = SMOOTHING,
) -> LanguageModel:
    """Train a naive Bayes model on the n-gram counts of texts with a non-null `lang`.

    Counts are pre-aggregated, so only one matrix per task is shuffled. The number of buckets is reduced if there are
    enough languages for the matrix to exceed `MAX_MODEL_BYTES`.
    """
    labeled_docs = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    doc_counts = dict(sorted(labeled_docs.groupBy("lang").count().collect()))
    languages = pa.array(list(doc_counts), pa.string())
    bits = min(
        bucket_bits, (MAX_MODEL_BYTES // 8 // max(len(doc_counts), 1)).bit_length() - 1
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _NgramHasher(bits, max_ngram_length)
        counts = np.zeros(len(languages) << bits, np.int64)
        for batch in batches:
            language_offsets = (
                pc.index_in(batch["lang"], languages).to_numpy().astype(np.int64)
                << bits
            )
            for rows, texts in TextBatch.of(batch["text"]).slices(_SLICE_BYTES):
                doc_indices, buckets = hasher(texts)
                np.add.at(counts, language_offsets[rows][doc_indices] + buckets, 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    cell_counts = (
        labeled_docs.mapInArrow(count_ngrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(doc_counts), 1 << bits))
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    # Give buckets unseen in training zero weight; smoothing them would favor the language with the least text.
    is_used = counts.any(axis=0)
    smoothed = counts[:, is_used] + smoothing
    log_likelihoods = np.zeros((1 << bits, len(doc_counts)), np.float32)
    log_likelihoods[is_used] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        tuple(doc_counts),
        np.log(priors / priors.sum()),
        log_likelihoods,
        max_ngram_length,
    )


def _predict(
    grams: _NgramHasher,
    names: pa.Array,
    log_priors: np.ndarray,
    matrix: np.ndarray,
    texts: TextBatch,
) -> Columns:
    doc_indices, buckets = grams(texts)
    # Build a sparse document-by-bucket count matrix for the batch, in row-major order.
    cells, counts = np.unique(doc_indices << grams.bits | buckets, return_counts=True)
    offsets = np.searchsorted(cells >> grams.bits, np.arange(len(texts) + 1))
    is_classifiable = (np.diff(offsets) > 0) & (len(log_priors) > 0)
    predictions = np.full(len(texts), len(log_priors))
    scores = np.zeros(len(texts))
    if is_classifiable.any():
        log_joint = (
            log_priors
            + arrays.segment_sums(
                matrix[cells & len(matrix) - 1] * counts[:, None], offsets
            )
        )[is_classifiable]
        predictions[is_classifiable] = log_joint.argmax(axis=1)
        scores[is_classifiable] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    return {"lang_pred": names.take(predictions), "score": scores}


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` (the most likely language) and `score` (its posterior probability). Requires no shuffle.

    Null texts and texts without letters get 'und' with score 0, as do all texts if the model has no languages.
    Ties go to the first language in sort order.
    """
    matrix = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    max_ngram_length = model.longest_gram

    def make_predictor():
        return partial(
            _predict,
            _NgramHasher(len(matrix.value).bit_length() - 1, max_ngram_length),
            labels,
            log_priors,
            matrix.value,
        )

    return docs.withColumns(
        compute_text_columns(
            make_predictor,
            "lang_pred string, score double",
            valid_utf8_text(),
            slice_bytes=_SLICE_BYTES,
        )
    )

"""Queries that run the corpus operators with production settings on the tables in an input folder.

Each returns one row per document or vector. Texts and lists are reduced to counts and SHA-256 digests, so that two runs
can be compared without storing another copy of the corpus.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm import byte_bpe
from cartload.llm.decontamination import find_contamination
from cartload.llm.embedding_dedup import find_similar_vectors
from cartload.llm.language_id import identify_languages, train_language_model
from cartload.llm.lm_scoring import score_texts, train_model
from cartload.llm.minhash_dedup import SimilarityConfig, find_near_duplicates
from cartload.llm.quality import score_quality, train_quality_model
from cartload.llm.substring_dedup import remove_repeated_words
from cartload.llm.suffix_dedup import remove_repeated_bytes
from cartload.llm.token_counts import BpeMerges, count_tokens

ENCODING_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
MIN_QUALITY = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Check whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _sha256(column: Column | str, name: str) -> Column:
    return F.sha2(column, 256).alias(name)


def _length(column: str, name: str) -> Column:
    return F.size(column).cast("long").alias(name)


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 200-byte substrings that also occur elsewhere, and report counts and a digest per document."""
    return remove_repeated_bytes(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        _length("removed_spans", "n_spans"),
        _sha256("kept_bytes", "kept_sha256"),
    )


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word sequences that occurred earlier, and report counts and a digest per document."""
    cleaned = remove_repeated_words(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("kept_text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
        )
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text, "kept_sha256")
    )


def round_trip_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add `token_ids`, `n_tokens`, and digests of the token ids and the decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.from_ranks(
        resolve_tokenizer_path(ENCODING_FILE, tokenizer_dir)
    )
    digests = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), ","), 256
        ),
        "decoded_sha256": F.sha2("decoded_bytes", 256),
    }
    return (
        byte_bpe.encode(docs, vocabulary, and_back=True)
        .withColumns(digests)
        .drop("decoded_bytes")
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary, and return its token count and digests."""
    encoded = round_trip_digests(read_table(spark, folder, "documents"), tokenizer_dir)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's match count and near-duplicate group at a cosine similarity threshold of 0.95."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return find_similar_vectors(vectors).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def text_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard similarity threshold of 0.8 over four-word shingles."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    grouped = find_near_duplicates(docs, SimilarityConfig(shingle_words=4))
    return grouped.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, with a count and digest of the matched items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    items_digest = _sha256(F.array_join("item_ids", ","), "items_sha256")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _length("item_ids", "n_items"),
        items_digest,
        "contaminated",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a PPM model and a word baseline, both trained on 6 of 7 folds."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", _is_held_out(7, 2).alias("held_out")
    )
    scored = score_texts(docs, train_model(docs.filter("NOT held_out")))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on 3 of 4 folds of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(4, 2)
    scored = score_quality(
        docs,
        train_quality_model(
            docs, read_table(spark, folder, "labels").filter(~held_out)
        ),
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, whether it exceeds 512, and how many characters fit within that limit."""
    merges = BpeMerges.from_json(resolve_tokenizer_path(COUNTING_FILE, tokenizer_dir))
    return count_tokens(
        read_table(spark, folder, "documents"), merges, [TOKEN_LIMIT]
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        F.col("fitting_chars")[0].alias("fitting_chars"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 2 of 3 folds."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _is_held_out(3, 1)
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")

"""Convert raw documents to training tokens: filter by language, deduplicate, decontaminate and tokenize.

Each stage takes a Spark session, the previous stage's output and the input directory. All but the last preserve their
input columns, regardless of column names. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm.decontamination import find_contamination
from cartload.llm.language_id import identify_languages, train_language_model
from cartload.llm.minhash_dedup import without_near_duplicates
from cartload.llm.queries import read_table, round_trip_digests
from cartload.llm.staging import stage
from cartload.llm.substring_dedup import remove_repeated_words

MIN_LANGUAGE_SCORE = 0.5


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and pack the input columns into a struct so operator output cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("given")
    )


def _unpack_columns(docs: DataFrame, text_column: str = "text") -> DataFrame:
    return docs.select(
        F.col("given").withField("text", F.col(text_column)).alias("given")
    ).select("given.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below `MIN_LANGUAGE_SCORE` for every language.

    The model is trained on all rows with a language label. If there are none, all documents are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    return _unpack_columns(
        identify_languages(_pack_columns(docs), model).filter(
            F.col("score") >= MIN_LANGUAGE_SCORE
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id from each cluster of documents that share 80% of their five-word shingles."""
    return without_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 20 or more words, and drop documents that lose all their words.

    `n_chars` is recomputed for modified documents. Other rows are unchanged.
    """
    deduplicated_df = remove_repeated_words(_pack_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, length).otherwise(
            F.col("given.n_chars")
        )
        deduplicated_df = deduplicated_df.withColumn(
            "given", F.col("given").withField("n_chars", n_chars)
        )
    return _unpack_columns(deduplicated_df, "kept_text")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return _unpack_columns(
        find_contamination(
            _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
        ).filter("NOT contaminated")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` and `n_tokens`, plus digests of the token ids and the decoded text."""
    return round_trip_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs

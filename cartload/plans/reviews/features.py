"""Feature engineering for the review models: TF-IDF, time, length and category features."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.clock import SECOND_MS, day_of_millis, hour_of_millis
from cartload.operators.joins import enrich, union_by_name
from cartload.operators.ordering import with_row_numbers
from cartload.operators.text import with_words
from cartload.sources.master import MasterData
from cartload.sources.storage import materialize

REVIEW_VOCABULARY_SIZE = 500
UNKNOWN_CATEGORY = "unknown"
UNSEEN_CODE = -1

TIME_FEATURES = (
    "review_year",
    "review_month",
    "review_day",
    "review_hour",
    "review_weekday",
)
LENGTH_FEATURES = ("title_length", "text_length", "total_length")
CATEGORY_FEATURES = ("category1_code", "category2_code")
BASIC_FEATURES = (*TIME_FEATURES, *LENGTH_FEATURES, *CATEGORY_FEATURES)


def tokenize_reviews(reviews: DataFrame, master: MasterData) -> DataFrame:
    """Tokenize the title and text into `words`, and materialize the result so that tokenization runs only once."""
    text = F.concat_ws(" ", "title", "review_text")
    return materialize(
        with_words(reviews, text, master.words("dictionary_word"), key=["review_id"])
    )


def fit_vocabulary(
    documents: DataFrame, terms_col: str, size: int, stop_words: DataFrame | None = None
) -> DataFrame:
    """Return the `size` most frequent terms in the array column `terms_col`, each with its smoothed `idf`.

    Ties are broken by term in ascending order.
    """
    term_occurrences = union_by_name(
        documents.selectExpr(f"explode({terms_col}) AS term", "1 AS occurrences"),
        documents.selectExpr(
            f"explode(array_distinct({terms_col})) AS term", "1 AS holders"
        ),
    )
    counts = term_occurrences.groupBy("term").agg(
        F.count("occurrences").alias("occurrences"), F.count("holders").alias("holders")
    )
    if stop_words is not None:
        counts = counts.join(stop_words.toDF("term"), "term", "anti")
    top_terms = counts.orderBy(F.desc("occurrences"), "term").limit(size)
    return top_terms.selectExpr(
        "term", f"1 + ln({1 + documents.count()} / (1 + holders)) AS idf"
    )


def compute_tfidf(reviews: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute L2-normalized TF-IDF weights, with one row per review and vocabulary term it contains."""
    matched_terms = reviews.select("review_id", F.explode("words").alias("term")).join(
        F.broadcast(vocabulary), "term"
    )
    # Repartition by review so that the aggregation and the normalization window share one shuffle.
    term_counts = (
        matched_terms.repartition("review_id")
        .groupBy("review_id", "term", "idf")
        .agg(F.count("*").alias("term_count"))
    )
    l2_norm_sql = "sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY review_id))"
    return term_counts.selectExpr(
        "review_id", "term", "term_count", f"term_count * idf / {l2_norm_sql} AS weight"
    )


def build_tfidf_stages(
    vocabulary: DataFrame, terms_col: str, output_col: str
) -> list[Transformer]:
    """Build pipeline stages that produce the `compute_tfidf` weights as one vector per row, without a shuffle."""
    idf_by_term = dict(vocabulary.collect()) or {"": 0.0}
    return [
        CountVectorizerModel.from_vocabulary(
            list(idf_by_term), inputCol=terms_col, outputCol="term_counts"
        ),
        ElementwiseProduct(
            scalingVec=Vectors.dense(list(idf_by_term.values())),
            inputCol="term_counts",
            outputCol="raw_weights",
        ),
        Normalizer(inputCol="raw_weights", outputCol=output_col),
    ]


def _category_name_sql(level: int) -> str:
    return (
        f"coalesce(get(split(category_path, '-'), {level - 1}), '{UNKNOWN_CATEGORY}')"
    )


def fit_category_codes(reviews: DataFrame) -> DataFrame:
    """Assign zero-based codes to each level's distinct category names in sorted order, as (level, name, code) rows."""
    names = reviews.selectExpr(
        f"stack(2, 1, {_category_name_sql(1)}, 2, {_category_name_sql(2)}) AS (level, name)"
    ).distinct()
    return materialize(
        with_row_numbers(names, ["level"], ["name"]).selectExpr(
            "level", "name", "int(position - 1) AS code"
        )
    )


def with_basic_features(reviews: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Add the `BASIC_FEATURES` columns. Times are in UTC and Monday is 0; null times and lengths default to 0."""
    millis = F.try_multiply("epoch_seconds", F.lit(SECOND_MS))
    day = day_of_millis(millis, offset_ms=0)
    times = (
        F.year(day),
        F.month(day),
        F.day(day),
        hour_of_millis(millis, offset_ms=0),
        F.weekday(day),
    )
    lengths = (
        F.length("title"),
        F.length("review_text"),
        F.length(F.concat_ws("", "title", "review_text")),
    )
    feature_exprs = zip((*TIME_FEATURES, *LENGTH_FEATURES), (*times, *lengths))
    df = reviews.withColumns(
        {name: F.coalesce(value, F.lit(0)) for name, value in feature_exprs}
    )
    for level, feature in enumerate(CATEGORY_FEATURES, start=1):
        codes = category_codes.filter(f"level = {level}").selectExpr(
            "name AS _name", f"code AS {feature}"
        )
        keyed_df = df.withColumn("_name", F.expr(_category_name_sql(level)))
        df = enrich(keyed_df, codes, "_name", defaults={feature: UNSEEN_CODE}).drop(
            "_name"
        )
    return df

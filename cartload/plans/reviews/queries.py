"""Predefined review queries over a directory of input tables. Models are retrained and saved to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartload.plans.reviews import features, ratings, tags
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse


def _build_tagged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    tags.mine_tags(Inputs(spark, data_dir), warehouse)
    return warehouse


def review_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's normalized TF-IDF weights over the 500 most frequent terms in the training set."""
    inputs = Inputs(spark, data_dir)
    master = inputs.master()
    reviews = features.tokenize_reviews(inputs.read("product_reviews"), master)
    train_df = reviews.filter("dataset = 'train'")
    vocabulary = features.fit_vocabulary(
        train_df, "words", features.REVIEW_VOCABULARY_SIZE, master.words("stop_word")
    )
    return features.compute_tfidf(reviews, vocabulary)


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's time, length and category features, with category codes fitted on the training set."""
    reviews = Inputs(spark, data_dir).read("product_reviews")
    codes = features.fit_category_codes(reviews.filter("dataset = 'train'"))
    return features.with_basic_features(reviews, codes).select(
        "review_id", *features.BASIC_FEATURES
    )


def rating_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best rating model's precision, recall, F1 and support per rating, with their averages."""
    inputs = Inputs(spark, data_dir)
    predictions = ratings.train_rating_model(
        inputs.read("product_reviews"), inputs.master(), Warehouse.scratch(spark)
    )
    return ratings.build_classification_report(predictions)


def rating_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the term, time, length and category features by their importance in a random forest rating model."""
    inputs = Inputs(spark, data_dir)
    return ratings.compute_feature_importance(
        inputs.read("product_reviews"), inputs.master()
    )


def review_tag_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction, and the ground truth where available, for every test review and tag."""
    return _build_tagged_warehouse(spark, data_dir).read("tag_prediction")


def review_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tagger's precision, recall, F1 and support per tag, with their averages."""
    return _build_tagged_warehouse(spark, data_dir).read("tag_report")

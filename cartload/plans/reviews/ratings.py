"""Review rating prediction (1 to 5 stars). Trains three candidate models and selects the best on a validation set."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.joins import union_by_name
from cartload.operators.training import (
    classification_report,
    stratified_holdout,
    cache_training_set,
)
from cartload.plans.reviews import features
from cartload.session import run_concurrently
from cartload.sources.csv_files import read_csv
from cartload.sources.inputs import Inputs
from cartload.sources.master import MasterData
from cartload.sources.storage import materialize, read_text, write_text
from cartload.sources.warehouse import Warehouse

STARS = (1, 2, 3, 4, 5)
VALIDATION_FRACTION = 0.2
SEED = 42
REVIEW_CSV_SCHEMA = """
    review_id bigint, user_id string, product_id string, category_path string, epoch_seconds bigint, title string,
    review_text string, rating int"""

_IS_RATED = f"rating BETWEEN {STARS[0]} AND {STARS[-1]}"


def candidates() -> dict[str, Pipeline]:
    """Return the candidate pipelines by name. Each expects `rating - 1` as its label."""
    estimators = {
        "logistic": LogisticRegression(
            family="multinomial",
            regParam=0.01,
            elasticNetParam=0.5,
            maxIter=50,
            tol=1e-4,
        ),
        "forest": RandomForestClassifier(numTrees=50, maxDepth=10, seed=SEED),
        # Spark's GBTClassifier is binary only. Ratings are ordinal, so one regressor replaces five one-vs-rest models.
        "boosted_trees": GBTRegressor(maxIter=50, stepSize=0.1, maxDepth=3, seed=SEED),
    }
    return {
        name: Pipeline(stages=[estimator]) for name, estimator in estimators.items()
    }


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes tokenized reviews as feature vectors, using the vocabulary and category codes learned at fit time."""

    category_codes: DataFrame
    vectorizer: PipelineModel

    @classmethod
    def fit(cls, reviews: DataFrame, master: MasterData) -> FeatureEncoder:
        vocabulary = features.fit_vocabulary(
            reviews, "words", features.REVIEW_VOCABULARY_SIZE, master.words("stop_word")
        )
        assembler = VectorAssembler(
            inputCols=["term_weights", *features.BASIC_FEATURES], outputCol="features"
        )
        stages = [
            *features.build_tfidf_stages(vocabulary, "words", "term_weights"),
            assembler,
        ]
        return cls(features.fit_category_codes(reviews), PipelineModel(stages))

    def encode(self, reviews: DataFrame) -> DataFrame:
        vectors = self.vectorizer.transform(
            features.with_basic_features(reviews, self.category_codes)
        )
        return vectors.select(*reviews.columns, "features")

    def feature_names(self) -> list[tuple[str, str]]:
        """Return the (kind, name) pair for each index of the feature vector."""
        names_by_kind = {
            "term": self.vectorizer.stages[0].vocabulary,
            "time": features.TIME_FEATURES,
            "length": features.LENGTH_FEATURES,
            "category": features.CATEGORY_FEATURES,
        }
        return [(kind, name) for kind, names in names_by_kind.items() for name in names]


@dataclass(frozen=True)
class RatingModel:
    name: str
    encoder: FeatureEncoder
    learner: PipelineModel

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add `predicted_rating` and `model_name` to tokenized reviews."""
        rating_sql = f"int(least(greatest(round(prediction) + 1, {STARS[0]}), {STARS[-1]})) AS predicted_rating"
        predictions = self.learner.transform(self.encoder.encode(reviews))
        return predictions.selectExpr(*reviews.columns, rating_sql).withColumn(
            "model_name", F.lit(self.name)
        )

    def save(self, model_store: Warehouse) -> None:
        save_tasks = {
            "codes": partial(
                model_store.replace, "category_codes", self.encoder.category_codes
            ),
            "vectorizer": partial(
                self.encoder.vectorizer.write().overwrite().save,
                model_store.path("vectorizer"),
            ),
            "learner": partial(
                self.learner.write().overwrite().save, model_store.path("learner")
            ),
            "name": partial(
                write_text, model_store.spark, model_store.path("name.txt"), self.name
            ),
        }
        run_concurrently(model_store.spark, save_tasks)

    @classmethod
    def load(cls, model_store: Warehouse) -> RatingModel:
        encoder = FeatureEncoder(
            model_store.read("category_codes"),
            PipelineModel.load(model_store.path("vectorizer")),
        )
        return cls(
            read_text(model_store.spark, model_store.path("name.txt")),
            encoder,
            PipelineModel.load(model_store.path("learner")),
        )


def with_split(reviews: DataFrame) -> DataFrame:
    """Add `split`: 'test' for test reviews, and 'fit' or 'valid' (a stratified 20%) for rated training reviews."""
    rated = reviews.where(f"dataset = 'train' AND {_IS_RATED}").select(
        "review_id", "rating"
    )
    holdout_flags = stratified_holdout(
        rated, "rating", "review_id", VALIDATION_FRACTION
    ).drop("rating")
    split_sql = "CASE WHEN dataset = 'test' THEN 'test' WHEN held_out THEN 'valid' WHEN NOT held_out THEN 'fit' END"
    return (
        reviews.join(holdout_flags, "review_id", "left")
        .selectExpr(*reviews.columns, f"{split_sql} AS split")
        .where("split IS NOT NULL")
    )


@contextmanager
def _prepare_training_set(
    reviews: DataFrame, encoder: FeatureEncoder
) -> Iterator[DataFrame]:
    labeled = encoder.encode(reviews).selectExpr(
        "review_id", "features", "double(rating - 1) AS label"
    )
    with cache_training_set(labeled, "review_id") as examples:
        yield examples


def _compute_micro_f1(predictions: DataFrame) -> DataFrame:
    """Compute micro-F1 per model and split. With one label per review, it equals accuracy."""
    grouped = predictions.where(_IS_RATED).groupBy("model_name", "split")
    return grouped.agg(F.expr("avg(int(predicted_rating = rating)) AS micro_f1"))


def train_rating_model(
    reviews: DataFrame, master: MasterData, warehouse: Warehouse
) -> DataFrame:
    """Train on the 'fit' split, save the model that scores best on 'valid', then reload it to predict every split.

    Overwrites the `rating_model` directory and the `rating_model_score` and `rating_prediction` tables.
    Returns `rating_prediction`.
    """
    spark = warehouse.spark
    reviews = materialize(with_split(features.tokenize_reviews(reviews, master)))
    train_df = reviews.where("split = 'fit'")
    validation_df = reviews.where("split = 'valid'")
    if train_df.isEmpty():
        raise ValueError(
            "there is nothing to learn from: no training review has a rating from 1 to 5"
        )
    encoder = FeatureEncoder.fit(train_df, master)
    with _prepare_training_set(train_df, encoder) as examples:
        fitted_pipelines = run_concurrently(
            spark,
            {
                name: partial(pipeline.fit, examples)
                for name, pipeline in candidates().items()
            },
        )
    models = [
        RatingModel(name, encoder, pipeline)
        for name, pipeline in fitted_pipelines.items()
    ]

    validation_scores = materialize(
        _compute_micro_f1(
            union_by_name(*(model.predict(validation_df) for model in models))
        )
    )
    micro_f1 = dict(validation_scores.select("model_name", "micro_f1").collect())
    model_store = Warehouse(spark, warehouse.path("rating_model"))
    max(models, key=lambda model: micro_f1.get(model.name, 0)).save(model_store)

    predictions = RatingModel.load(model_store).predict(reviews)
    saved_predictions = warehouse.replace(
        "rating_prediction",
        predictions.select(
            "review_id", "split", "rating", "predicted_rating", "model_name"
        ),
    )
    warehouse.replace(
        "rating_model_score",
        union_by_name(
            validation_scores,
            _compute_micro_f1(saved_predictions.where("split = 'test'")),
        ),
    )
    return saved_predictions


def train_from_csv(
    inputs: Inputs, warehouse: Warehouse, train_csv: str, test_csv: str
) -> DataFrame:
    """Run `train_rating_model` on training and test CSV files that match `REVIEW_CSV_SCHEMA`."""
    datasets = (
        read_csv(inputs.spark, path, REVIEW_CSV_SCHEMA).withColumn(
            "dataset", F.lit(dataset)
        )
        for dataset, path in {"train": train_csv, "test": test_csv}.items()
    )
    return train_rating_model(union_by_name(*datasets), inputs.master(), warehouse)


def build_classification_report(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per rating on rated test reviews. Absent ratings get zeros."""
    is_rated_test = f"split = 'test' AND {_IS_RATED}"
    one_vs_rest = predictions.withColumn(
        "star", F.explode(F.lit(list(STARS)))
    ).selectExpr(
        "string(star) AS label",
        f"{is_rated_test} AND rating = star AS actual",
        f"{is_rated_test} AND predicted_rating = star AS predicted",
    )
    return classification_report(one_vs_rest)


def compute_feature_importance(reviews: DataFrame, master: MasterData) -> DataFrame:
    """Rank all features by impurity-based importance in a random forest fitted on the rated training reviews."""
    rated = features.tokenize_reviews(
        reviews.where(f"dataset = 'train' AND {_IS_RATED}"), master
    )
    encoder = FeatureEncoder.fit(rated, master)
    with _prepare_training_set(rated, encoder) as examples:
        importances = (
            candidates()["forest"]
            .fit(examples)
            .stages[0]
            .featureImportances.toArray()
            .tolist()
        )
    ranked = sorted(
        zip(encoder.feature_names(), importances),
        key=lambda entry: (-entry[1], entry[0]),
    )
    rows = [
        (rank, kind, name, importance)
        for rank, ((kind, name), importance) in enumerate(ranked, start=1)
    ]
    return reviews.sparkSession.createDataFrame(
        pd.DataFrame(rows), "rk int, kind string, feature string, importance double"
    )

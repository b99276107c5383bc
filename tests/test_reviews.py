"""Tests for the review rating and tagging models, evaluated on held-out reviews."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.plans.reviews import features, queries, ratings, tags
from cartload.sources.csv_files import write_csv
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse
from tests.builders import master, collect_sorted_rows


def make_review(
    review_id: int, text: str | None, dataset: str = "train", **fields
) -> dict:
    return {"review_id": review_id, "dataset": dataset, "review_text": text, **fields}


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory) -> Warehouse:
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("ratings")))
    ratings.train_rating_model(
        inputs.read("product_reviews"), inputs.master(), warehouse
    )
    return warehouse


def test_best_validation_model_beats_majority_class_baseline(trained):
    scores = {
        (split, name): score
        for split, name, score in collect_sorted_rows(
            trained.read("rating_model_score"), "split", "model_name", "micro_f1"
        )
    }
    predictions = trained.read("rating_prediction").collect()
    (best_model,) = {row.model_name for row in predictions}
    labeled_rows = [
        row
        for row in predictions
        if row.split == "test" and row.rating in ratings.STARS
    ]
    accuracy = sum(row.rating == row.predicted_rating for row in labeled_rows) / len(
        labeled_rows
    )

    assert scores["valid", best_model] == max(
        scores["valid", name] for name in ("logistic", "forest", "boosted_trees")
    )
    assert scores["test", best_model] == pytest.approx(accuracy)
    assert (
        accuracy
        >= max(Counter(row.rating for row in labeled_rows).values()) / len(labeled_rows)
        + 0.15
    )
    assert {row.predicted_rating for row in predictions} <= set(ratings.STARS)
    report = {
        row.label: row
        for row in ratings.build_classification_report(
            trained.read("rating_prediction")
        ).collect()
    }
    assert len(report) == 8
    assert (report["micro"].support, report["micro"].f1_score) == (
        len(labeled_rows),
        pytest.approx(accuracy),
    )


def test_validation_split_holds_out_20_percent_of_each_rating(trained):
    counts = Counter(
        collect_sorted_rows(trained.read("rating_prediction"), "split", "rating")
    )
    assert all(
        counts["valid", star]
        == round((counts["fit", star] + counts["valid", star]) / 5)
        for star in ratings.STARS
    )
    assert all(rating in ratings.STARS for split, rating in counts if split != "test")


def test_csv_training_reproduces_predictions_regardless_of_test_labels_and_row_order(
    spark, data_dir, trained, tmp_path
):
    inputs = Inputs(spark, data_dir)
    modified_df = (
        inputs.read("product_reviews")
        .withColumn("rating", F.expr("if(dataset = 'test', 1, rating)"))
        .repartition(5)
    )
    csv_columns = StructType.fromDDL(ratings.REVIEW_CSV_SCHEMA).names
    for dataset in ("train", "test"):
        write_csv(
            modified_df.filter(F.col("dataset") == dataset).select(*csv_columns),
            f"{tmp_path}/{dataset}",
        )
    predictions_df = ratings.train_from_csv(
        inputs,
        Warehouse(spark, f"{tmp_path}/out"),
        f"{tmp_path}/train",
        f"{tmp_path}/test",
    )
    columns = ("review_id", "split", "predicted_rating", "model_name")
    assert collect_sorted_rows(predictions_df, *columns) == collect_sorted_rows(
        trained.read("rating_prediction"), *columns
    )


def test_training_without_rated_reviews_raises_value_error(world):
    world.add(
        "product_reviews",
        make_review(1, "fine", rating=0),
        make_review(2, "fine", "test", rating=5),
    )
    with pytest.raises(ValueError, match="nothing to learn"):
        world.query(queries.rating_model_report)


def test_predictive_terms_have_highest_feature_importance(world):
    world.add(
        "product_reviews",
        *(
            make_review(
                n, f"the {('good', 'poor')[n % 2]} w{n % 7}", rating=(5, 1)[n % 2]
            )
            for n in range(140)
        ),
    )
    world.add("master_data", master("stop_word", "the"))
    ranking = collect_sorted_rows(world.query(queries.rating_feature_importance))
    assert {row[1:3] for row in ranking[:2]} == {("term", "good"), ("term", "poor")}
    assert len(ranking) == 9 + len(features.BASIC_FEATURES)
    assert sum(row[3] for row in ranking) == pytest.approx(1)


def test_tfidf_vectors_match_tfidf_table(spark):
    documents_df = spark.createDataFrame(
        [(1, ["a", "a", "b"]), (2, ["b", "c", "d"]), (3, [])],
        "review_id int, words array<string>",
    )
    vocabulary = features.fit_vocabulary(documents_df, "words", 3)
    stages = features.build_tfidf_stages(vocabulary, "words", "vector")
    vector_weights = {
        (row.review_id, stages[0].vocabulary[index]): weight
        for row in PipelineModel(stages).transform(documents_df).collect()
        for index, weight in zip(row.vector.indices, row.vector.values)
    }
    assert {term for _, term in vector_weights} == {"a", "b", "c"}
    assert vector_weights == pytest.approx(
        {
            row[:2]: row[3]
            for row in collect_sorted_rows(
                features.compute_tfidf(documents_df, vocabulary)
            )
        }
    )


def test_tagger_meets_micro_f1_threshold_on_held_out_reviews(spark, data_dir):
    report = {
        row.label: row for row in queries.review_tag_report(spark, data_dir).collect()
    }
    assert report["micro"].f1_score >= 0.75


@pytest.mark.parametrize(
    "learner", [tags.SPARSE_LOGISTIC, tags.RANDOM_FOREST], ids=["logistic", "forest"]
)
def test_tagger_handles_bigrams_mixed_case_and_null_or_unseen_tags(world, learner):
    examples = [
        ("very slow", ["Late", "any"]),
        ("slow very", [None, "any"]),
        (None, ["any"]),
    ] * 20
    world.add(
        "product_reviews",
        *(
            make_review(n, text, tags=labels)
            for n, (text, labels) in enumerate(examples)
        ),
        make_review(100, "untagged", tags=None),
        make_review(101, "VERY, slow!", "test", tags=["only in test", None]),
        make_review(102, "slow very", "test", tags=None),
    )
    tags.mine_tags(world.inputs, world.warehouse, learner)
    assert collect_sorted_rows(world.warehouse.read("tag_prediction")) == [
        (101, "Late", False, True),
        (101, "any", False, True),
        (102, "Late", None, False),
        (102, "any", None, True),
    ]


class EvenTagsLearnerStub(Transformer):
    """Stub estimator that predicts only even-numbered tags, used because fitting 1,000 real models takes minutes."""

    def __init__(self, **columns: str) -> None:
        super().__init__()
        self.column = columns["predictionCol"]

    def fit(self, train_df):
        return self

    def _transform(self, df):
        return df.selectExpr("*", f"{int(self.column[-1] in '02468')} AS {self.column}")


def test_tagger_supports_over_1000_tags(spark):
    tag_names = [f"tag{index:04}" for index in range(1001)]
    reviews_df = spark.createDataFrame(
        [(1, ["word"], tag_names)],
        "review_id bigint, words array<string>, tags array<string>",
    )
    predictions_df = tags.Tagger.fit(reviews_df, EvenTagsLearnerStub).predict(
        reviews_df
    )
    assert collect_sorted_rows(predictions_df, "tag", "predicted") == [
        (name, index % 2 == 0) for index, name in enumerate(tag_names)
    ]

"""Multi-label review tagging with shared TF-IDF features and one binary classifier per tag."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.joins import union_by_name
from cartload.operators.training import classification_report, cache_training_set
from cartload.plans.reviews import features
from cartload.session import run_concurrently
from cartload.sources.inputs import Inputs
from cartload.sources.storage import materialize, read_text, write_text
from cartload.sources.warehouse import Warehouse

TAG_VOCABULARY_SIZE = 5000
# Each classifier adds three columns to the query plan, so classifiers are applied in groups.
TAGS_PER_GROUP = 20

# A tag depends on only a few terms, which a sparse linear model learns with fewer rows and passes than a random forest.
SPARSE_LOGISTIC = partial(
    LogisticRegression,
    family="binomial",
    regParam=0.02,
    elasticNetParam=1.0,
    maxIter=30,
    tol=1e-4,
)
RANDOM_FOREST = partial(RandomForestClassifier, numTrees=100, maxDepth=20, seed=42)


def _with_terms(reviews: DataFrame) -> DataFrame:
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(reviews)
    return with_bigrams.withColumn("terms", F.concat("words", "pairs")).drop("pairs")


def _collect_tags(reviews: DataFrame) -> list[str]:
    distinct_tags = reviews.select(F.explode("tags").alias("tag")).dropna().distinct()
    return [row.tag for row in distinct_tags.orderBy("tag").collect()]


def _fit_tag_classifier(
    learner: Callable[..., Estimator], examples: DataFrame, tag: str, number: int
) -> Transformer:
    labeled = examples.withColumn(
        "label", F.array_contains(F.array_compact("tags"), tag).cast("double")
    )
    output_prefixes = {
        "predictionCol": "decision",
        "rawPredictionCol": "margin",
        "probabilityCol": "odds",
    }
    return learner(
        **{param: f"{prefix}_{number}" for param, prefix in output_prefixes.items()}
    ).fit(labeled)


@dataclass(frozen=True)
class Tagger:
    """Multi-label tag model. `vectorizer` computes TF-IDF; stage n of `classifiers` adds `decision_<n>` for tag n."""

    tags: Sequence[str]
    vectorizer: PipelineModel
    classifiers: PipelineModel

    @classmethod
    def fit(
        cls, reviews: DataFrame, learner: Callable[..., Estimator] = SPARSE_LOGISTIC
    ) -> Tagger:
        """Fit on tokenized reviews with a `tags` array column."""
        tags = _collect_tags(reviews)
        documents = _with_terms(reviews)
        vocabulary = features.fit_vocabulary(documents, "terms", TAG_VOCABULARY_SIZE)
        vectorizer = PipelineModel(
            features.build_tfidf_stages(vocabulary, "terms", "features")
        )
        encoded = vectorizer.transform(documents).select(
            "review_id", "features", "tags"
        )
        with cache_training_set(encoded, "review_id") as examples:
            fit_tasks = {
                tag: partial(_fit_tag_classifier, learner, examples, tag, index)
                for index, tag in enumerate(tags)
            }
            classifiers = run_concurrently(reviews.sparkSession, fit_tasks).values()
        return cls(tags, vectorizer, PipelineModel(list(classifiers)))

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Return one row per tokenized review and `tag`, with a boolean `predicted` column."""
        encoded = self.vectorizer.transform(_with_terms(reviews)).select(
            *reviews.columns, "features"
        )
        encoded, indexed_tags = materialize(encoded), list(enumerate(self.tags))

        def predict_group(group: slice) -> DataFrame:
            predictions = F.array(
                *(
                    F.struct(F.lit(tag), F.col(f"decision_{n}") > 0)
                    for n, tag in indexed_tags[group]
                )
            )
            exploded = F.inline(
                predictions.cast("array<struct<tag:string, predicted:boolean>>")
            )
            return (
                PipelineModel(self.classifiers.stages[group])
                .transform(encoded)
                .select(*reviews.columns, exploded)
            )

        group_starts = range(0, max(len(self.tags), 1), TAGS_PER_GROUP)
        return union_by_name(
            *(
                predict_group(slice(start, start + TAGS_PER_GROUP))
                for start in group_starts
            )
        )

    def save(self, model_store: Warehouse) -> None:
        self.vectorizer.write().overwrite().save(model_store.path("vectorizer"))
        self.classifiers.write().overwrite().save(model_store.path("classifiers"))
        write_text(
            model_store.spark,
            model_store.path("tags.json"),
            json.dumps(list(self.tags)),
        )

    @classmethod
    def load(cls, model_store: Warehouse) -> Tagger:
        tags = json.loads(read_text(model_store.spark, model_store.path("tags.json")))
        return cls(
            tags,
            *(
                PipelineModel.load(model_store.path(name))
                for name in ("vectorizer", "classifiers")
            ),
        )


def mine_tags(
    inputs: Inputs,
    warehouse: Warehouse,
    learner: Callable[..., Estimator] = SPARSE_LOGISTIC,
) -> None:
    """Train a tagger on the tagged training reviews, save it, then reload it to tag the test reviews.

    Overwrites the `tag_model` directory and the `tag_prediction` and `tag_report` tables.
    """
    eligible_reviews = inputs.read("product_reviews").filter(
        "dataset = 'test' OR (dataset = 'train' AND tags IS NOT NULL)"
    )
    reviews = features.tokenize_reviews(eligible_reviews, inputs.master())
    model_store = Warehouse(warehouse.spark, warehouse.path("tag_model"))
    Tagger.fit(reviews.filter("dataset = 'train'"), learner).save(model_store)
    predictions = Tagger.load(model_store).predict(reviews.filter("dataset = 'test'"))
    actual_sql = "array_contains(array_compact(tags), tag) AS actual"
    saved_predictions = warehouse.replace(
        "tag_prediction",
        predictions.selectExpr("review_id", "tag", actual_sql, "predicted"),
    )
    warehouse.replace(
        "tag_report",
        classification_report(
            saved_predictions.filter("actual IS NOT NULL").withColumnRenamed(
                "tag", "label"
            )
        ),
    )

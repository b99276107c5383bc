"""Product diagnosis: grades, value ratios, price bands and competitiveness against category benchmarks."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.amounts import extended_price, rounded_ratio
from cartload.functions.columns import first_match
from cartload.operators.joins import enrich
from cartload.operators.ordering import exact_percentiles
from cartload.sources.inputs import Inputs
from cartload.sources.warehouse import Warehouse

# Minimum platform score for each grade. Lower or null scores are graded D.
GRADE_THRESHOLDS = {"A": 85, "B": 70, "C": 50}
PRICE_BAND_EDGES = (0, 100, 500, 1000)
CORE_REVENUE_PERCENTILE = Decimal("0.8")

# Source column for each competitiveness index, and the index's default weight in the total score.
INDEX_MEASURES = {
    "traffic": "visit_count",
    "conversion": "conversion_rate",
    "service": "service_rating",
    "new_user": "new_user_count",
    "content": "content_engagement",
}
INDEX_WEIGHTS = {
    "traffic": 0.35,
    "conversion": 0.30,
    "service": 0.15,
    "new_user": 0.10,
    "content": 0.10,
}


def with_grade(products: DataFrame) -> DataFrame:
    """Add the `grade` and `total_amount` (revenue) columns."""
    grade = first_match(
        ((F.col("score") >= cutoff, name) for name, cutoff in GRADE_THRESHOLDS.items()),
        default="D",
    )
    return products.withColumns(
        {"grade": grade, "total_amount": extended_price("sales_volume", "price")}
    )


def with_price_band(products: DataFrame) -> DataFrame:
    price = F.col("price")
    max_edge = PRICE_BAND_EDGES[-1]
    bands = [
        (price < high, f"{low}-{high}") for low, high in pairwise(PRICE_BAND_EDGES)
    ]
    return products.withColumn(
        "price_band", first_match([*bands, (price >= max_edge, f"{max_edge}+")])
    )


def with_visit_conversion(products: DataFrame) -> DataFrame:
    """Add `visit_sales_rate`: units sold per visit, or 0 for products with zero visits."""
    rate = F.when(F.col("visit_count") == 0, 0).otherwise(
        rounded_ratio("sales_volume", "visit_count", 4)
    )
    return products.withColumn("visit_sales_rate", rate)


def compute_value_ratios(graded_products: DataFrame) -> DataFrame:
    """Return each product's revenue and its ratios of price and visits to units sold."""
    return graded_products.selectExpr(
        "product_id",
        "data_date",
        "category",
        "grade",
        "total_amount",
        "try_divide(double(price), sales_volume) AS price_sales_ratio",
        "try_divide(visit_count, sales_volume) AS visit_sales_ratio",
    )


def assign_value_tags(ratios: DataFrame) -> DataFrame:
    """Tag products as core (grade A, top revenue), potential (grade B, below-average visits per unit) or ordinary."""
    (revenue_threshold,) = exact_percentiles(
        ratios, ["total_amount"], [CORE_REVENUE_PERCENTILE]
    )["total_amount"]
    avg_visit_ratio = ratios.agg(F.avg("visit_sales_ratio")).scalar()
    is_core = (F.col("grade") == "A") & (F.col("total_amount") >= revenue_threshold)
    has_potential = (F.col("grade") == "B") & (
        F.col("visit_sales_ratio") < avg_visit_ratio
    )
    return ratios.withColumn(
        "value_tag",
        first_match([(is_core, "core"), (has_potential, "potential")], "ordinary"),
    )


def compute_category_benchmarks(products: DataFrame) -> DataFrame:
    """Average the five competitiveness metrics by category."""
    avg_exprs = (
        F.avg(measure).alias(f"avg_{measure}") for measure in INDEX_MEASURES.values()
    )
    return (
        products.dropna(subset=["product_id", "category"])
        .groupBy("category")
        .agg(*avg_exprs)
    )


def compute_competitiveness(
    products: DataFrame,
    benchmarks: DataFrame,
    weights: Mapping[str, float] = INDEX_WEIGHTS,
) -> DataFrame:
    """Divide each metric by its category average and add the weighted sum of these indexes as `total_score`."""
    indexes = enrich(
        products.filter("product_id IS NOT NULL"), benchmarks, "category", "inner"
    ).selectExpr(
        "product_id",
        "data_date",
        "category",
        *(
            f"try_divide({measure}, avg_{measure}) AS {index}_index"
            for index, measure in INDEX_MEASURES.items()
        ),
    )
    return indexes.withColumn(
        "total_score",
        sum(F.col(f"{index}_index") * weight for index, weight in weights.items()),
    )


def load_layered(
    inputs: Inputs, warehouse: Warehouse, weights: Mapping[str, float] = INDEX_WEIGHTS
) -> None:
    """Overwrite the diagnosis tables layer by layer, building each from the persisted upstream tables."""
    graded = warehouse.replace(
        "product_graded",
        with_grade(inputs.read("product_data").filter("product_id IS NOT NULL")),
    )
    intermediate = warehouse.replace_all(
        {
            "product_value_ratio": compute_value_ratios(graded),
            "category_benchmark": compute_category_benchmarks(graded),
        }
    )
    warehouse.replace_all(
        {
            "product_value_tag": assign_value_tags(intermediate["product_value_ratio"]),
            "product_competitiveness": compute_competitiveness(
                graded, intermediate["category_benchmark"], weights
            ),
        }
    )


def load_direct(
    inputs: Inputs, warehouse: Warehouse, weights: Mapping[str, float] = INDEX_WEIGHTS
) -> None:
    """Overwrite the dashboard tables directly from the input. The sorted tables keep rows with a null product ID."""
    products = inputs.read("product_data")
    metrics = with_visit_conversion(with_price_band(with_grade(products))).select(
        "product_id",
        "data_date",
        "grade",
        "total_amount",
        "price_band",
        "sales_volume",
        "visit_sales_rate",
    )
    band_floor = F.regexp_extract("price_band", r"\d+", 0).try_cast("int")
    scores = compute_competitiveness(
        products, compute_category_benchmarks(products), weights
    )
    # Break ties by product and date so that many rows with the same sort value can still be split across partitions.
    tiebreakers = ("product_id", "data_date")
    warehouse.replace_all(
        {
            "product_by_revenue": metrics.orderBy(F.desc("total_amount"), *tiebreakers),
            "product_by_price_band": metrics.orderBy(
                band_floor, F.desc("sales_volume"), *tiebreakers
            ),
            "product_by_conversion": metrics.orderBy(
                F.desc("visit_sales_rate"), *tiebreakers
            ),
            "product_competitiveness": scores,
        }
    )

"""Predict partner risk ratings with a model trained on the rated partners of all tenants."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from martloom.functions.names import name_array
from martloom.operators.frames import materialise, summarise
from martloom.schema import TENANT
from martloom.sources import SourceLike, open_source
from martloom.sources.tables import CATALOG, PARTNER

# The risk ratings, from lowest to highest.
RATINGS = ("Low", "Medium", "Significant", "High")

# Rated partners whose id is divisible by this value are held out as the test set.
HOLDOUT_MODULUS = 5

_CATEGORICAL_COLUMNS = ("partner_type", "cso_type", "type_of_assessment")
_FLAG_COLUMNS = ("vision_synced", "blocked", "hidden", "deleted_flag")
_AMOUNT_COLUMNS = ("total_ct_cp", "total_ct_cy")


def _feature_expressions() -> dict[str, str]:
    """Map feature names to SQL. Strings are categorical, with a category for null; the rest are numeric."""
    features = {
        f"{name}_kind": f"coalesce(lower(trim({name})), '')"
        for name in _CATEGORICAL_COLUMNS
    }
    features |= {
        f"{name}_kind": f"coalesce(string({name}), '')" for name in _FLAG_COLUMNS
    }
    for name in _AMOUNT_COLUMNS:
        features[f"{name}_sign"] = f"coalesce(string(sign({name})), '')"
        features[f"{name}_digits"] = (
            f"coalesce(round(2 * log10(1 + abs(double({name})))) / 2, 0)"
        )
    return features


def partner_rating_estimate(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return a ``predicted_rating`` and the model's ``confidence`` for every partner.

    ``split`` marks each partner as train, test or unrated. The model is a multinomial logistic
    regression. Amounts are binned on a log scale to limit the number of distinct feature vectors,
    so the optimiser iterates over those vectors, weighted by count, instead of individual partners.
    """
    features = _feature_expressions()
    ratings_sql = name_array(RATINGS)
    partners_df = (
        open_source(spark, source, CATALOG, PARTNER)
        .owned(PARTNER)
        .selectExpr("*", f"array_position({ratings_sql}, rating) - 1 AS label")
        .selectExpr(
            TENANT,
            "id AS partner_id",
            "rating",
            f"""CASE WHEN (label >= 0) IS NOT TRUE THEN 'unrated'
                WHEN id % {HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END AS split""",
            "label",
            *(f"{sql} AS {name}" for name, sql in features.items()),
        )
    )
    base_columns = [TENANT, "partner_id", "rating", "split"]
    train_df = summarise(
        partners_df.filter("split = 'train'"), [*features, "label"], weight="count(*)"
    )
    train_df = materialise(train_df.sortWithinPartitions(*features, "label"))
    if train_df.isEmpty():
        null_predictions = [
            "string(NULL) AS predicted_rating",
            "double(NULL) AS confidence",
        ]
        return partners_df.selectExpr(*base_columns, *null_predictions)

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=1 << 12
    )
    classifier = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=0.005, maxIter=50, tol=1e-4
    )
    scored_df = classifier.fit(hasher.transform(train_df)).transform(
        hasher.transform(partners_df)
    )
    return scored_df.withColumn("chances", vector_to_array("probability")).selectExpr(
        *base_columns,
        f"element_at({ratings_sql}, int(array_position(chances, array_max(chances)))) AS predicted_rating",
        # Round because the last digits depend on the optimiser's floating-point summation order.
        "round(array_max(chances), 6) AS confidence",
    )

"""SHAP feature attribution for a saved reorder model."""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.numbers import zero_if_null
from basketlake.gold.history import USER_PRODUCT_KEY
from basketlake.operators.frames import record
from basketlake.reorder.boosting import ReorderModel, model_inputs
from basketlake.reorder.tree_shapley import Leaf, Node, leaves, compute_shapley_values

TOP_FEATURES = 10

# MLlib's GBT margin is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2


def explain_rows(model: ReorderModel, model_path: str, df: DataFrame) -> DataFrame:
    """Decompose each row's ``log_odds`` into ``base_value`` and one SHAP value column per feature.

    ``model_path`` is needed because MLlib exposes per-node training row counts only in the saved model.
    """
    all_leaves = _load_leaves(df.sparkSession, model_path, model.trees.treeWeights)
    n_features = len(model.features)

    @F.arrow_udf("array<double>")
    def explain(inputs: pa.Array) -> pa.Array:
        shap_values = compute_shapley_values(
            inputs.flatten().to_numpy().reshape(-1, n_features), all_leaves
        )
        return pa.FixedSizeListArray.from_arrays(shap_values.ravel(), n_features).cast(
            pa.list_(pa.float64())
        )

    inputs = df.select(*USER_PRODUCT_KEY, model_inputs(model.features).alias("inputs"))
    explanations = model.trees.transform(
        inputs.withColumn("features", array_to_vector("inputs"))
    ).select(
        *USER_PRODUCT_KEY,
        (vector_to_array("rawPrediction")[1] * _LOG_ODDS_PER_MARGIN).alias("log_odds"),
        explain("inputs").alias("values"),
    )
    base_value = F.lit(float(sum(leaf.expected for leaf in all_leaves))).alias(
        "base_value"
    )
    shap_cols = [
        F.col("values")[i].alias(name) for i, name in enumerate(model.features)
    ]
    return explanations.select(*USER_PRODUCT_KEY, "log_odds", base_value, *shap_cols)


def _load_leaves(
    spark: SparkSession, model_path: str, tree_weights: Sequence[float]
) -> list[Leaf]:
    nodes = spark.read.parquet(f"{model_path}/trees/data").select(
        "treeID", "nodeData.*"
    )
    trees: dict[int, dict[int, Node]] = defaultdict(dict)
    for node in nodes.collect():
        trees[node.treeID][node.id] = Node(
            value=node.prediction * tree_weights[node.treeID] * _LOG_ODDS_PER_MARGIN,
            rows=node.rawCount,
            left=node.leftChild,
            right=node.rightChild,
            feature=node.split.featureIndex,
            threshold=next(iter(node.split.leftCategoriesOrThreshold), 0.0),
        )
    return [leaf for tree_id in sorted(trees) for leaf in leaves(trees[tree_id])]


def rank_features(explanations: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by mean absolute SHAP value."""

    def build_summary(name: str) -> Column:
        mean_abs_shap = zero_if_null(F.avg(F.abs(name)))
        return record(
            smaller=-mean_abs_shap,
            feature=name,
            mean_shap=zero_if_null(F.avg(name)),
            mean_abs_shap=mean_abs_shap,
        )

    stats = explanations.agg(
        F.sort_array(F.array(*map(build_summary, features))).alias("ranking"),
        F.count("*").alias("n_rows"),
        F.max("base_value").alias("base_value"),
        F.avg("log_odds").alias("mean_log_odds"),
    )
    return stats.select("*", F.posexplode("ranking").alias("place", "entry")).select(
        "entry.feature",
        "n_rows",
        "entry.mean_shap",
        "entry.mean_abs_shap",
        (F.col("place") + 1).alias("rank"),
        (F.col("place") < TOP_FEATURES).alias("in_top_10"),
        "base_value",
        "mean_log_odds",
    )

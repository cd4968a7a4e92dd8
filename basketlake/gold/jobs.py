"""Jobs that write the gold zone. Each overwrites its table and returns the stored result."""

import logging

from pyspark.sql import DataFrame

from basketlake.gold.history import interaction_matrix
from basketlake.gold.reorder_rows import ReorderRows
from basketlake.gold.vectors import product_vectors
from basketlake.silver.zone import Silver
from basketlake.sources.lake import GOLD, Lake
from basketlake.tables import PRODUCTS

log = logging.getLogger(__name__)

REORDER_FEATURES = "reorder_features"
TRAINING_FEATURES = "reorder_training_features"
CATEGORY_CODES = "category_codes"
INTERACTION_MATRIX = "interaction_matrix"
PRODUCT_VECTORS = "product_vectors"


def write_reorder_features(lake: Lake, rows: ReorderRows) -> DataFrame:
    """Write the model evaluation set: the twelve features and the label for each user's ``train`` order.

    Also writes the category code mapping, so that a model can be saved with the encoding it was trained on.
    """
    lake.replace(GOLD, CATEGORY_CODES, rows.category_codes())
    return lake.replace(GOLD, REORDER_FEATURES, rows.for_testing())


def write_training_features(lake: Lake, rows: ReorderRows) -> DataFrame:
    """Write the model training set: the same features and label for each user's last prior order."""
    return lake.replace(GOLD, TRAINING_FEATURES, rows.for_fitting())


def write_interaction_matrix(lake: Lake, silver: Silver) -> DataFrame:
    """Write purchase counts by user and product. An empty matrix is reported, since it is unusable for training."""
    stored = lake.replace(GOLD, INTERACTION_MATRIX, interaction_matrix(silver))
    n_pairs = lake.written_rows(GOLD, INTERACTION_MATRIX)
    if not n_pairs:
        log.warning("the interaction matrix is empty")
    lake.report(INTERACTION_MATRIX, {"pairs": n_pairs, "empty": not n_pairs})
    return stored


def write_product_vectors(lake: Lake, silver: Silver) -> DataFrame:
    """Write TF-IDF vectors for all products."""
    return lake.replace(
        GOLD, PRODUCT_VECTORS, product_vectors(silver.pin(PRODUCTS.name).products)
    )

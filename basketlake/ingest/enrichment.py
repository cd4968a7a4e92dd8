"""Enrich the catalog service's products by filling missing values from the CSV catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.text import normalize_label
from basketlake.operators.joins import lookup_join
from basketlake.sources.keyed import KeyedStore
from basketlake.sources.lake import GOLD, Lake
from basketlake.tables import DIMENSIONS, PRODUCTS

ENRICHED_CATALOG = "enriched_catalog"
_FIELDS = ("product_name", "aisle", "department")


def enriched_catalog(products: DataFrame, store: KeyedStore) -> DataFrame:
    """Full outer join silver and CSV products, listing the columns ``filled`` from CSV and those still ``missing``.

    Each column is coalesced independently, and a non-null silver value always takes precedence.
    """
    csv_products = store.read(PRODUCTS)
    for dimension in DIMENSIONS:
        labels = store.read(dimension).withColumn(
            dimension.text_column, normalize_label(dimension.text_column)
        )
        csv_products = lookup_join(csv_products, labels, list(dimension.key))
    joined = products.select("product_id", F.struct(*_FIELDS).alias("silver")).join(
        csv_products.select("product_id", F.struct(*_FIELDS).alias("file")),
        "product_id",
        "full",
    )
    silver, file = F.col("silver"), F.col("file")

    def get_null_silver_fields(filled: bool) -> Column:
        names = [
            F.when(silver[name].isNull() & (file[name].isNotNull() == filled), name)
            for name in _FIELDS
        ]
        return F.array_compact(F.array(*names))

    return joined.select(
        "product_id",
        F.when(file.isNull(), "silver")
        .when(silver.isNull(), "file")
        .otherwise("both")
        .alias("origin"),
        *[F.coalesce(silver[name], file[name]).alias(name) for name in _FIELDS],
        get_null_silver_fields(filled=True).alias("filled"),
        get_null_silver_fields(filled=False).alias("missing"),
    )


def write_enriched_catalog(
    lake: Lake, products: DataFrame, store: KeyedStore
) -> DataFrame:
    """Write the enriched catalog to gold and report the number of filled and missing values per column."""
    stored = lake.replace(GOLD, ENRICHED_CATALOG, enriched_catalog(products, store))
    counts = [
        F.struct(
            *[
                F.count_if(F.array_contains(status, name)).alias(status)
                for status in ("filled", "missing")
            ]
        ).alias(name)
        for name in _FIELDS
    ]
    lake.report(ENRICHED_CATALOG, stored.agg(*counts).first().asDict(recursive=True))
    return stored

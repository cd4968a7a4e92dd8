"""Market basket analysis: top co-purchased products per product, and frequent itemset mining."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.numbers import total
from basketlake.operators.frames import union_all, with_expensive_columns
from basketlake.operators.joins import broadcast_if_small, lookup_join
from basketlake.operators.ranking import top_k
from basketlake.operators.sparse_neighbours import sparse_neighbours
from basketlake.session import (
    get_fan_out_partitions,
    materialize,
    run_concurrently,
    store,
)

COMPANIONS_PER_PRODUCT = 10
CHUNK_SIZE = 256
LARGE_BASKET_THRESHOLD = 4_096
PAIRS_PER_TASK = 2_000_000
_SHARDS_PER_TASK = 4

MIN_SUPPORT_COUNT = 20
MIN_SUPPORT_DENOMINATOR = 2_000
_EXTENSIONS_PER_SALT = 32
_MAX_SALT_BUCKETS = 64


def bought_together(
    lines: DataFrame,
    k: int = COMPANIONS_PER_PRODUCT,
    chunk_size: int = CHUNK_SIZE,
    giant_size: int = LARGE_BASKET_THRESHOLD,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Return each product's top ``k`` co-purchased products, with exact counts, confidence and lift.

    ``lines`` has one row per order and product, and is scanned several times. Baskets of up to ``giant_size``
    products are expanded into pairs, chunk by chunk. Larger baskets are counted without enumerating their pairs:
    a product's top matches either share a regular basket with it or rank highest on large baskets alone. The
    latter come from a nearest-neighbour search over short vectors of large-basket membership.
    """
    lines = lines.select("order_id", "product_id")
    basket_sizes = lines.groupBy("order_id").agg(F.count("*").alias("size"))
    baskets_to_chunk, n_baskets = run_concurrently(
        lambda: materialize(basket_sizes.filter(F.col("size") > chunk_size)),
        basket_sizes.count,
    )
    sized_lines = lookup_join(lines, broadcast_if_small(baskets_to_chunk), "order_id")
    is_large_basket = F.col("size") > giant_size

    pair_counts = _count_pairs(
        sized_lines.filter(F.isnull("size") | ~is_large_basket),
        chunk_size,
        pairs_per_task,
    )
    if not baskets_to_chunk.filter(is_large_basket).isEmpty():
        pair_counts = _add_large_basket_counts(
            pair_counts,
            materialize(sized_lines.filter(is_large_basket).drop("size")),
            k,
        )

    basket_counts = broadcast_if_small(lines.groupBy("product_id").count())
    top_pairs = lookup_join(
        _get_top_pairs(pair_counts, k),
        basket_counts.toDF("product_id", "own_baskets"),
        "product_id",
        "inner",
    )
    top_pairs = lookup_join(
        top_pairs, basket_counts.toDF("other_id", "other_baskets"), "other_id", "inner"
    )
    confidence = F.col("n_together") / F.col("own_baskets")
    lift = (confidence * n_baskets / F.col("other_baskets")).alias("lift")
    return top_pairs.select(
        "product_id",
        "rank",
        "other_id",
        "n_together",
        confidence.alias("confidence"),
        lift,
    )


def _get_top_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, ["product_id"], [F.desc("n_together"), "other_id"], k)


def _count_pairs(lines: DataFrame, chunk_size: int, pairs_per_task: int) -> DataFrame:
    """Count co-occurrences (``n_together``) per ordered pair. Baskets with a non-null ``size`` are split into chunks.

    Basket chunks are shuffled by product, then exploded and aggregated within each partition, at about
    ``pairs_per_task`` pairs per task. Only skewed products are salted into shards, whose partial counts are summed.
    """
    chunk = F.pmod(F.xxhash64("product_id"), F.ceil(F.col("size") / chunk_size))
    baskets = (
        lines.withColumn("chunk", chunk)
        .repartition("order_id", "chunk")
        .groupBy("order_id", "chunk")
    )
    chunks = store(baskets.agg(F.collect_list("product_id").alias("items")))
    single_chunk_rows = chunks.filter(F.isnull("chunk")).withColumn(
        "product_id", F.explode("items")
    )
    split_baskets = chunks.filter(F.isnotnull("chunk"))
    cross_chunk_rows = (
        split_baskets.join(
            split_baskets.toDF("order_id", "own_chunk", "own_items"), "order_id"
        )
        .repartition(
            get_fan_out_partitions(lines.sparkSession), "order_id", "chunk", "own_chunk"
        )
        .select(*chunks.columns, F.explode("own_items").alias("product_id"))
    )
    product_chunks = single_chunk_rows.union(cross_chunk_rows)
    pairs_per_product = materialize(
        product_chunks.groupBy("product_id").agg(
            F.sum(F.array_size("items")).alias("n_pairs")
        )
    )
    n_shards = F.ceil(F.col("n_pairs") * _SHARDS_PER_TASK / pairs_per_task)
    skewed_products = broadcast_if_small(
        pairs_per_product.filter(n_shards > 1).select(
            "product_id", n_shards.alias("n_shards")
        )
    )
    product_chunks = lookup_join(
        product_chunks, skewed_products, "product_id"
    ).withColumn("shard", F.pmod(F.xxhash64("order_id", "chunk"), "n_shards"))
    n_total_pairs, n_sharded_pairs = pairs_per_product.agg(
        total("n_pairs"), total(F.when(n_shards > 1, F.col("n_pairs")))
    ).first()

    def count_pairs_by_shard(df: DataFrame, n_pairs: int) -> DataFrame:
        n_tasks = max(
            lines.sparkSession.sparkContext.defaultParallelism,
            ceil(n_pairs / pairs_per_task),
        )
        return (
            df.repartition(n_tasks, "product_id", "shard")
            .select("product_id", "shard", F.explode("items").alias("other_id"))
            .filter(F.col("product_id") != F.col("other_id"))
            .groupBy("product_id", "shard", "other_id")
            .agg(F.count("*").alias("n_together"))
            .drop("shard")
        )

    partial_counts = count_pairs_by_shard(
        product_chunks.filter(F.isnotnull("n_shards")), n_sharded_pairs
    )
    skewed_counts = partial_counts.groupBy("product_id", "other_id").agg(
        F.sum("n_together").alias("n_together")
    )
    return count_pairs_by_shard(
        product_chunks.filter(F.isnull("n_shards")), n_total_pairs - n_sharded_pairs
    ).union(skewed_counts)


def _add_large_basket_counts(
    together: DataFrame, large_basket_lines: DataFrame, k: int
) -> DataFrame:
    """Add large-basket co-occurrences to the pair counts, and merge in each product's top ``k`` from large baskets alone."""
    baskets_by_product = broadcast_if_small(
        large_basket_lines.groupBy("product_id").agg(F.collect_list("order_id"))
    )
    pairs = lookup_join(
        together, baskets_by_product.toDF("product_id", "own_giants"), "product_id"
    )
    pairs = lookup_join(
        pairs, baskets_by_product.toDF("other_id", "other_giants"), "other_id"
    )
    n_shared_baskets = F.coalesce(
        F.array_size(F.array_intersect("own_giants", "other_giants")), F.lit(0)
    )
    pair_counts = pairs.select(
        "product_id",
        "other_id",
        (F.col("n_together") + n_shared_baskets).alias("n_together"),
    )

    entries = large_basket_lines.select("product_id", "order_id", F.lit(1.0)).toDF(
        "item", "feature", "weight"
    )
    neighbours = sparse_neighbours(entries, k).select(
        "item", "other", F.col("score").cast("bigint")
    )
    candidates = _get_top_pairs(pair_counts, k).drop("rank").union(neighbours)
    return candidates.groupBy("product_id", "other_id").agg(
        F.max("n_together").alias("n_together")
    )


def find_frequent_itemsets(
    lines: DataFrame,
    fewest: int = MIN_SUPPORT_COUNT,
    support_denominator: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Find all itemsets of size 2 or more in at least ``fewest`` baskets, with support >= ``1 / support_denominator``.

    Itemsets grow by one product per iteration. Each basket tracks its frequent prefixes and their candidate
    extensions, pruned by the latest support counts. Only frequent products are collected per basket; their
    number is bounded by ``support_denominator`` times the mean basket size, regardless of table size.
    Candidates are generated twice, for counting and for pruning, so that only frequent itemsets are materialized.
    """
    n_baskets = lines.select("order_id").distinct().count()
    min_count = max(fewest, ceil(n_baskets / support_denominator))
    frequent_items = broadcast_if_small(
        lines.groupBy("product_id").count().filter(F.col("count") >= min_count)
    )
    items_by_frequency = F.sort_array(F.collect_list(F.struct("count", "product_id")))[
        "product_id"
    ]
    baskets = (
        lookup_join(lines, frequent_items, "product_id", "inner")
        .groupBy("order_id")
        .agg(items_by_frequency.alias("rest"))
    )
    baskets = baskets.groupBy("rest").agg(F.count("*").alias("copies"))
    salted = materialize(
        _salt_long_suffixes(baskets.withColumn("stem", F.array().cast("array<bigint>")))
    )

    levels = []
    while True:
        candidates = _extend_itemsets(salted)
        grouped = candidates.select(
            "stem", F.explode("rest").alias("next"), "copies"
        ).groupBy("stem", "next")
        itemsets = materialize(
            grouped.agg(F.sum("copies").alias("n_baskets")).filter(
                F.col("n_baskets") >= min_count
            )
        )
        levels.append(itemsets)
        extensions = (
            itemsets.groupBy("stem")
            .agg(F.collect_list("next").alias("viable"))
            .filter(F.array_size("viable") > 1)
        )
        if extensions.isEmpty():
            break
        extendable = lookup_join(
            candidates, broadcast_if_small(extensions), "stem", "inner"
        )
        salted = materialize(
            _salt_long_suffixes(
                with_expensive_columns(
                    extendable, rest=F.array_intersect("rest", "viable")
                )
            )
        )
    return union_all(levels).select(
        F.sort_array(F.array_append("stem", F.col("next"))).alias("product_ids"),
        (F.array_size("stem") + 1).alias("set_size"),
        "n_baskets",
        F.try_divide("n_baskets", F.lit(n_baskets)).alias("support"),
    )


def _salt_long_suffixes(candidates: DataFrame) -> DataFrame:
    """Replicate rows with a long suffix (``rest``) over a bounded number of salts to spread their extensions across tasks."""
    n_salts = F.least(
        F.ceil((F.array_size("rest") - 1) / _EXTENSIONS_PER_SALT),
        F.lit(_MAX_SALT_BUCKETS),
    ).cast("int")
    return (
        candidates.filter(F.array_size("rest") > 1)
        .select("stem", "rest", "copies", n_salts.alias("n_hands"))
        .withColumn("hand", F.explode(F.sequence(F.lit(0), F.col("n_hands") - 1)))
        .repartition(get_fan_out_partitions(candidates.sparkSession))
    )


def _extend_itemsets(salted: DataFrame) -> DataFrame:
    """Extend the prefix (``stem``) with each product in ``rest``, keeping the products after it as the new suffix."""
    exploded = salted.withColumn(
        "place", F.explode(F.sequence("hand", F.array_size("rest") - 2, "n_hands"))
    )
    prefix = F.array_append("stem", F.get("rest", "place"))
    return exploded.select(
        prefix.alias("stem"), _slice_after("rest", "place").alias("rest"), "copies"
    )


def _slice_after(items: str, index_col: str) -> Column:
    return F.slice(items, F.col(index_col) + 2, F.array_size(items))

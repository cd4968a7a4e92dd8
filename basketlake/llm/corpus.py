"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.llm.sparse_join import sparse_join
from basketlake.session import configure, new_scratch_path

_SMALL_TABLE_BYTES_PER_CORE = 32 << 20


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Configure the session for the corpus operators and read the Parquet table ``name`` from ``directory``."""
    # Reused Python workers retain their peak heaps. Sharing an allocator lets Arrow and NumPy reuse freed memory.
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    return configure(spark).read.parquet(f"{directory}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Return the row with the greatest ``order_col`` for each non-null ``key``.

    Checks for duplicates first, so only the key column is shuffled when all keys are unique.
    """
    non_null = df.filter(F.col(key).isNotNull())
    if (
        not non_null.groupBy(key)
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .count()
    ):
        return non_null
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.desc(order_col)))
    return (
        non_null.select(F.struct("*").alias("row"), rank.alias("rank"))
        .filter("rank = 1")
        .select("row.*")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it is small and has few files. Use before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    is_small = (
        size_bytes < cores * _SMALL_TABLE_BYTES_PER_CORE
        and len(df.inputFiles()) < cores
    )
    return df.repartition(cores) if is_small else df


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch directory and read it back.

    Like a checkpoint, it survives executor loss. It is also smaller, supports column pruning, and has a known size.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_annotation(
    documents: DataFrame, annotations: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join a ``(doc_id, value)`` table to the documents. Return the result and the value column's new name."""
    name = unique_column_name(documents, "note")
    return (
        sparse_join(documents, annotations.toDF("doc_id", name), ["doc_id"], "left"),
        name,
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``."""
    return sparse_join(documents, excluded.select("doc_id"), ["doc_id"], "left_anti")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]

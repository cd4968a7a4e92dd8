"""Read the raw clickstream, ingest it into bronze, and replay historical records."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketlake.functions.times import utc_day
from basketlake.session import new_scratch_path
from basketlake.sources.lake import BRONZE, Lake
from basketlake.tables import CLICK_RECORDS_SCHEMA, CLICKSTREAM

BATCH_BYTES = 4 << 30


def read_records(
    spark: SparkSession, source_path: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream records from the Parquet files at ``source_path``, a directory or glob.

    A backlog is read oldest file first, in micro-batches of about ``batch_bytes``, or all at once if ``None``.
    """
    reader = spark.readStream.schema(CLICK_RECORDS_SCHEMA)
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(source_path)


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set the trigger interval to ``every``, such as ``"1 minute"``, or use ``availableNow`` if it is ``None``."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_landing(
    lake: Lake,
    records: DataFrame,
    progress: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append unparsed records to ``bronze/clickstream``, partitioned by UTC arrival date.

    The checkpoint at ``progress`` and the file sink's metadata log ensure exactly-once writes across restarts.
    """
    writer = (
        records.withColumn("arrival_date", utc_day("arrived_at"))
        .writeStream.format("parquet")
        .options(
            compression="snappy",
            checkpointLocation=progress or lake.path("_streams", "landing"),
        )
        .partitionBy("arrival_date")
    )
    return with_trigger(writer, every).start(lake.path(BRONZE, CLICKSTREAM))


def replay(
    records_df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 2,
) -> None:
    """Backfill a streaming job from historical records, in arrival order and in batches of roughly equal size.

    ``start_query`` is called with the stream once per batch. Its query must process all available data and stop.
    """
    spark = records_df.sparkSession
    arrival_micros = F.unix_micros("arrived_at")
    source_path = new_scratch_path(spark, "inbox")
    upper_bounds = (
        records_df.agg(
            F.percentile_approx(
                arrival_micros, [(i + 1) / num_batches for i in range(num_batches)]
            )
        ).first()[0]
        or []
    )
    batch_id_expr = sum(
        ((arrival_micros > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
    for batch_id in range(num_batches):
        records_df.filter(batch_id_expr == batch_id).write.mode("append").parquet(
            source_path
        )
        start_query(
            read_records(spark, source_path, batch_bytes=None)
        ).awaitTermination()

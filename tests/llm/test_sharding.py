import zlib
from random import Random

import pandas as pd
from pyspark.sql import functions as F

from basketlake.llm.sharding import assign_shards, write_shards
from tests.helpers import rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)


def _generate_texts(count: int) -> list[str]:
    rng = Random(7)
    texts = [
        generate_prose(rng, int(rng.lognormvariate(3, 0.8)) + 1) for _ in range(count)
    ]
    return [text.replace(" ", "") if rng.random() < 0.3 else text for text in texts]


def _compute_shard_imbalance(assignments: pd.DataFrame) -> pd.Series:
    loads = (
        assignments.assign(rows=1).groupby("shard")[["size", "tokens", "rows"]].sum()
    )
    return (loads.max() - loads.min()) / loads.mean()


def test_shards_balance_bytes_tokens_and_rows_regardless_of_partitioning(spark):
    docs_df = documents(spark, _generate_texts(9000) + EDGE_CASE_TEXTS)
    assignments_df = assign_shards(docs_df, 8, lane_groups=500)
    assert _compute_shard_imbalance(assignments_df.toPandas()).max() < 0.02
    assert rows(assignments_df) == rows(
        assign_shards(docs_df.repartition(5), 8, lane_groups=500)
    )


def test_duplicate_texts_are_colocated_and_bytes_balanced_under_skew(spark):
    texts = _generate_texts(2000) * 2 + [None] * 2000 + EDGE_CASE_TEXTS
    assignments = (
        assign_shards(documents(spark, texts), 8).toPandas().sort_values("doc_id")
    )
    encoded = [(text or "").encode() for text in texts]
    assert assignments["size"].tolist() == [len(data) + 1 for data in encoded]
    assert assignments["text_crc32"].tolist() == [zlib.crc32(data) for data in encoded]
    assert (
        assignments.assign(text=encoded).groupby("text")["shard"].nunique().max() == 1
    )
    assert all(
        slots.tolist() == list(range(len(slots)))
        for _, slots in assignments.groupby("shard")["slot"]
    )
    assert _compute_shard_imbalance(assignments)["size"] < 0.02


def test_written_shards_contain_all_documents_and_colocate_custom_groups(
    spark, tmp_path
):
    docs_df = documents(spark, _generate_texts(60)).withColumn(
        "site", F.col("doc_id") % 6
    )
    write_shards(
        docs_df,
        assign_shards(docs_df, 3, group=F.col("site")),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_by_doc_id(written_df, "text") == collect_by_doc_id(docs_df, "text")
    assert sorted(shard for shard, _ in set(rows(written_df, "shard", "site"))) == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]

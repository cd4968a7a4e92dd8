from random import Random

import pytest

from basketlake.llm.components import connected_components
from basketlake.llm.simhash import cluster_fingerprints, near_duplicates
from tests.helpers import rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    reference_components,
    reference_fingerprint,
    generate_prose,
)


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = Random(1)
    originals = [generate_prose(rng, 300) for _ in range(15)]
    variants = [text.replace(text.split()[50], "Changed", 1) for text in originals]
    texts = [
        *originals,
        *variants,
        *[originals[0]] * 20,
        originals[1].title(),
        *EDGE_CASE_TEXTS,
        "a b",
        generate_prose(rng, 70_000),
    ]
    actual = collect_by_doc_id(
        near_duplicates(documents(spark, texts)), "fingerprint", "component_id"
    )
    expected = [reference_fingerprint(text) for text in texts]
    assert [fingerprint % (1 << 64) for fingerprint, _ in actual] == expected
    assert [component for _, component in actual] == reference_components(expected, 4)


@pytest.mark.parametrize(("max_distance", "block_size"), [(4, 4), (1, 1000), (7, 1000)])
def test_clustering_matches_brute_force_with_dense_buckets(
    spark, max_distance, block_size
):
    rng = Random(max_distance)
    fingerprints = [
        0,
        (1 << 64) - 1,
        1 << 63,
        *(rng.getrandbits(64) for _ in range(30)),
    ]
    for _ in range(400):
        bits = rng.sample(
            range(rng.choice([20, 64])), rng.randint(max_distance, max_distance + 2)
        )
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64))
        for doc_id, value in enumerate(fingerprints)
    ]
    clusters_df = cluster_fingerprints(
        spark.createDataFrame(signed_rows, "doc_id long, fingerprint long"),
        max_distance,
        block_size,
    )
    assert collect_by_doc_id(clusters_df, "component_id") == reference_components(
        fingerprints, max_distance
    )


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
    ]
    actual = rows(
        connected_components(spark.createDataFrame(edges, "one long, other long"))
    )
    assert actual == [(node, 0) for node in range(1, 100)] + [
        (node, 1000) for node in range(1001, 2001)
    ]

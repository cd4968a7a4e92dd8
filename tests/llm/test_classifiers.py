from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.classifiers import sample_labelled_texts
from basketlake.llm.quality import fit_quality
from basketlake.llm.toxicity import fit_toxicity
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)

# The toxic sentences in these tests are synthetic, generated from these words.
INSULTS = ["nitwit", "blockhead", "dimwit", "numbskull", "buffoon"]


def _make_labels(spark, labels: list) -> DataFrame:
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, label int")


def _score_texts(spark, model, texts: list) -> list[float]:
    return collect_by_doc_id(
        documents(spark, texts).withColumn("score", model.score(F.col("text"))), "score"
    )


def _generate_low_quality_text(rng: Random) -> str:
    words = generate_prose(rng, 60).split()
    repetitive_text = " ".join(word for word in words[:8] for _ in range(12))
    return rng.choice([" | ".join(words), "!! ".join(words).upper(), repetitive_text])


def test_quality_model_classifies_unseen_documents_using_full_text(spark):
    rng = Random(11)
    texts = [
        generate_prose(rng, 60) if i % 4 else _generate_low_quality_text(rng)
        for i in range(400)
    ]
    labels = [int(i % 4 > 0) for i in range(400)]
    model = fit_quality(
        documents(spark, texts[:300] + EDGE_CASE_TEXTS),
        _make_labels(spark, labels[:300] + [None, 1, 0]),
    )
    assert [
        int(score >= 0.3) for score in _score_texts(spark, model, texts[300:])
    ] == labels[300:]

    junk_after_prose = generate_prose(rng, 3000) + " ".join(
        _generate_low_quality_text(rng) for _ in range(2000)
    )
    scores = _score_texts(spark, model, [junk_after_prose, *EDGE_CASE_TEXTS])
    assert (
        scores[0] < 0.3
        and scores[1] == scores[2] == scores[3]
        and all(0 <= score <= 1 for score in scores)
    )


@pytest.mark.parametrize("sentences_per_text", [1, 15])
def test_toxicity_model_detects_obfuscated_insults(spark, sentences_per_text):
    rng = Random(12)

    def make_sentence(word: str = "") -> str:
        return f"{generate_prose(rng, 4)} {word} {generate_prose(rng, 4)}."

    def make_text(is_toxic: bool) -> str:
        insults = rng.choices(INSULTS, k=3) if is_toxic else []
        return " ".join(
            make_sentence(word)
            for word in (insults + [""] * sentences_per_text)[:sentences_per_text]
        )

    labels = [int(i % 4 == 0) for i in range(400)]
    model = fit_toxicity(
        documents(spark, [*map(make_text, labels), *EDGE_CASE_TEXTS]),
        _make_labels(spark, labels + [1, 0, None]),
    )

    obfuscated_insults = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "b l o c k h e a d",
        "blockxhead",
        "diimwit",
        "numb-skull",
        "buf7foon",
    ]
    toxic_texts = [
        *map(make_sentence, obfuscated_insults),
        f"{generate_prose(rng, 50_000)} buffoon nitwit, dimwit",
    ]
    assert min(_score_texts(spark, model, toxic_texts)) >= 0.7
    assert (
        max(
            _score_texts(
                spark,
                model,
                [
                    *(make_text(False) for _ in range(50)),
                    generate_prose(rng, 50_000),
                    *EDGE_CASE_TEXTS,
                ],
            )
        )
        < 0.3
    )

    long_toxic_texts = [
        f"{generate_prose(rng, 2000)} {make_sentence(word)} {generate_prose(rng, 2000)}"
        for word in [*INSULTS, "n.i.t.w.i.t"]
    ]
    assert min(_score_texts(spark, model, long_toxic_texts)) >= 0.7


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_model_predicts_smoothed_prior_when_a_class_is_missing(spark, fit):
    docs_df = documents(spark, ["a b", "c", None])
    assert _score_texts(
        spark, fit(docs_df, _make_labels(spark, [])), EDGE_CASE_TEXTS
    ) == [0.5] * len(EDGE_CASE_TEXTS)
    assert _score_texts(
        spark, fit(docs_df, _make_labels(spark, [1, 1, 1, 0])), ["x", None]
    ) == pytest.approx([3.5 / 4] * 2)
    blank_text_model = fit(documents(spark, [None, " "]), _make_labels(spark, [0, 1]))
    assert _score_texts(spark, blank_text_model, [None, ""]) == pytest.approx(
        [0.5] * 2, abs=0.01
    )


def test_sampling_respects_size_limits_and_preserves_class_prior(spark):
    docs_df = documents(spark, [f"{i:010}" for i in range(1000)])
    labels_df = _make_labels(spark, [int(i % 10 == 0) for i in range(1000)])
    row_limited = sample_labelled_texts(
        docs_df, labels_df, most_rows=40, most_bytes=10_000, seed=1
    )
    byte_limited = sample_labelled_texts(
        docs_df.repartition(7), labels_df, most_rows=40, most_bytes=100, seed=1
    )
    assert (
        len(row_limited.labels),
        row_limited.labels.sum(),
        len(byte_limited.labels),
    ) == (40, 20, 10)
    assert set(byte_limited.texts.to_pylist()) < set(row_limited.texts.to_pylist())
    assert row_limited.prior == pytest.approx(-2.193, abs=0.001)

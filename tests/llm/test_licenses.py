import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from basketlake.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from basketlake.llm.licenses import (
    STOP_WORDS,
    find_embedded_notices,
    find_notices,
    scan_licenses,
)
from tests.helpers import get_final_plan, rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)


def _comment_out(text: str) -> str:
    return "\n".join(f"# {line}" for line in text.split("\n"))


def test_files_use_own_notice_or_inherit_from_nearest_license_file(spark):
    # The copyright holders are fictional.
    apache_header = _comment_out(
        f"Copyright 2020 Acme. All rights reserved.\n\n{TEMPLATES['Apache-2.0'][-1]}"
    )
    bsd_text = "Copyright (c) 2001 Jo Bloggs\n\n" + TEMPLATES["BSD-3-Clause"][
        -1
    ].replace(". ", ".\n\n")
    cases = [
        (
            "app/LICENSE",
            f"Copyright (c) Acme\n\n{TEMPLATES['MIT'][-1]}",
            ("MIT", False, 0),
        ),
        ("app/src/deep/main.py", "print()", ("MIT", True, 0)),
        ("app/src/own.py", f"{apache_header}\nimport os", ("Apache-2.0", False, 2)),
        ("app/vendor/COPYING.txt", bsd_text, ("BSD-3-Clause", False, 3)),
        ("./app//vendor/lib/x.c", None, ("BSD-3-Clause", True, 3)),
        ("app/vendored/y.c", "", ("MIT", True, 0)),
        ("app/docs/LICENCE", "Ask us about a licence.", ("MIT", True, 0)),
        (
            "other/notes.txt",
            "The fishing license expires under version 2.0 of the rules.",
            (None, None, None),
        ),
        (
            "other/essay.txt",
            f"{generate_prose(Random(5), 20_000)}\nLicenced under CC BY-NC 4.0.",
            ("CC-BY-NC-4.0", False, 8),
        ),
        (None, "All rights reserved.", (ALL_RIGHTS_RESERVED, False, 9)),
        (None, "Komm doch. Mit.", (None, None, None)),
        ("dual/LICENSE-MIT", "Released under the MIT License.", ("MIT", False, 11)),
        (
            "dual/LICENSE-GPL",
            "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nPreamble",
            ("GPL-2.0", False, 12),
        ),
        ("dual/z.rs", "fn main() {}", ("GPL-2.0", True, 12)),
        (
            "poem",
            "This work is licensed under the GNU General Public License, version 3.",
            ("GPL-3.0", False, 14),
        ),
    ]
    files_df = spark.createDataFrame(
        [(i, *case[:2]) for i, case in enumerate(cases)], ["doc_id", "path", "text"]
    )
    assert collect_by_doc_id(
        scan_licenses(files_df), "license", "inherited", "stated_in"
    ) == [case[2] for case in cases]


def test_cosine_similarity_matches_brute_force_without_python_udfs(spark):
    templates = {
        "A": ["red green green blue", "red cyan"],
        "B": ["blue of yellow black white"],
    }
    rng = Random(6)
    vocabulary = "red green blue cyan yellow black white of ash elm oak fir".split()
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 9))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    named_templates = [(name, text) for name in templates for text in templates[name]]

    def compute_tfidf(text: str) -> dict[str, float]:
        term_freq = Counter(word for word in text.split() if word not in STOP_WORDS)
        doc_freq = {
            word: sum(word in template.split() for _, template in named_templates)
            for word in term_freq
        }
        weights = {
            word: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freq[word])))
            for word, n in term_freq.items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    similarities = [
        (
            doc_id,
            name,
            sum(
                weight * compute_tfidf(template).get(word, 0)
                for word, weight in compute_tfidf(text or "").items()
            ),
        )
        for doc_id, text in enumerate(texts)
        for name, template in named_templates
        if len(compute_tfidf(template).keys() & compute_tfidf(text or "").keys()) > 1
    ]
    expected = sorted(row for row in similarities if row[2] >= 0.6)
    notices_df = find_notices(
        documents(spark, texts).withColumn("path", F.lit("file")), templates, 0.6
    ).distinct()
    assert rows(notices_df) == [
        (doc_id, name, pytest.approx(cosine)) for doc_id, name, cosine in expected
    ]
    assert not re.search("Python|Arrow|Pandas", get_final_plan(notices_df))


def test_detects_embedded_and_multi_paragraph_notices(spark):
    # The products and the copyright holder are fictional.
    bsd_texts = {
        name: TEMPLATES[name][-1].replace(". ", ".\n\n")
        for name in ("BSD-2-Clause", "BSD-3-Clause")
    }
    agpl_mention = "You may combine it with a work licensed under version 3 of the GNU Affero General Public License too."
    cases = [
        ("This package is licensed under the MIT License.", "MIT"),
        ("Foo is licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        (
            "This article is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        (
            "This source code is licensed under the MIT license found in the\nLICENSE file in the root directory.",
            "MIT",
        ),
        *(
            (_comment_out(f"Copyright Acme\n\n{text}") + "\nimport os", name)
            for name, text in bsd_texts.items()
        ),
        (
            f"GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n{agpl_mention}",
            "GPL-3.0",
        ),
        (
            "The bar is licensed under the rules of the town, and its license hangs by the door.",
            None,
        ),
    ]
    licenses_df = scan_licenses(
        documents(spark, [text for text, _ in cases]).withColumn(
            "path", F.lit("main.py")
        )
    )
    assert collect_by_doc_id(licenses_df, "license", "cosine") == [
        (name, name and pytest.approx(1)) for _, name in cases
    ]


def test_sliding_windows_and_paragraph_spans_match_brute_force_without_python_udfs(
    spark,
):
    templates = {
        "A": "red green green blue".split(),
        "B": "blue yellow black white cyan".split(),
    }
    rng = Random(7)
    vocabulary = "red green blue cyan yellow black white ash elm oak fir".split()
    texts = [
        [rng.choices(vocabulary, k=rng.randint(1, 5)) for _ in range(rng.randint(1, 5))]
        for _ in range(300)
    ]

    def compute_tfidf(terms: list[str]) -> dict[str, float]:
        idf = {
            term: 1
            + math.log(
                3 / (1 + sum(term in template for template in templates.values()))
            )
            for term in terms
        }
        weights = {
            term: (1 + math.log(n)) * idf[term] for term, n in Counter(terms).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def compute_max_similarity(
        paragraphs: list[list[str]], template: list[str]
    ) -> float:
        terms = sum(paragraphs, [])
        template_vector = compute_tfidf(template)
        spans = [
            terms[start : start + len(template)]
            for start in range(len(terms) - len(template) + 1)
        ]
        spans += [
            sum(paragraphs[start:end], [])
            for end in range(len(paragraphs) + 1)
            for start in range(end)
        ]
        vectors = [
            compute_tfidf(span)
            for span in spans
            if len(span) <= len(template) and len(template_vector.keys() & span) > 1
        ]
        return max(
            (
                sum(vector[term] * template_vector.get(term, 0) for term in vector)
                for vector in vectors
            ),
            default=0,
        )

    similarities = [
        (i, name, compute_max_similarity(text, template))
        for i, text in enumerate(texts)
        for name, template in templates.items()
    ]
    files_df = documents(
        spark, ["\n\n".join(map(" ".join, text)) for text in texts] + EDGE_CASE_TEXTS
    )
    notices_df = find_embedded_notices(
        files_df,
        {name: [" ".join(template)] for name, template in templates.items()},
        0.6,
    )
    assert rows(notices_df) == [
        (i, name, pytest.approx(cosine))
        for i, name, cosine in similarities
        if cosine >= 0.6
    ]
    assert not re.search("Python|Arrow|Pandas", get_final_plan(notices_df))

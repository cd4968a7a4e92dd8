"""Detect the license of every file in a directory tree, using only built-in Spark functions.

Passages are matched to templates by the cosine similarity of sparse TF-IDF vectors. A notice can appear at the start
or end of a file, so every sentence and paragraph is treated as a passage, as is the full text of a license file.
To catch notices that are diluted by surrounding text or split across passages, each template is also compared with
every sliding window of the same length in terms, and with every shorter run of adjacent paragraphs.
A file without a notice inherits from the license file in its nearest ancestor directory.

IDF is computed over the templates. Corpus-level IDF would down-weight the terms of common licenses and make a file's
result depend on the other files.
"""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.llm.corpus import deduplicate_by_key, let, repartition_if_small, stored
from basketlake.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from basketlake.operators.frames import create_literal_df, record
from basketlake.operators.joins import broadcast_if_small, lookup_join
from basketlake.operators.ranking import top_k

MIN_COSINE = 0.75
# One shared term is not enough for a match, however high its IDF: "mit" is also a German word.
MIN_SHARED_TERMS = 2

# English function words and generic nouns for the licensed work. Neither helps identify the license.
STOP_WORDS = """a an and are as at be by for from if in is it its of on or that the this to was with
content document library project repository work""".split()

_LICENSE_FILE_PATTERN = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([-._][^/]*)?$"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK_PATTERN = r"\n|[.!?] "
_TERM_PATTERN = r"\d+\.\d+|[\p{L}\p{N}]+"
# Maximum of (1 + ln n)^2 / n: the most a term adds to a squared norm per occurrence, relative to occurring once.
_MAX_SQUARED_TF_PER_OCCURRENCE = 4 / math.e
_PASSAGE_KEY = ["doc_id", "passage"]
# Cosines are rounded to nine decimal places, so bounds on their squares need this tolerance.
_ROUNDING_TOLERANCE = 1e-8
_TEMPLATE_LIST_SCHEMA = "array<struct<license: string, length: int, fewest: int, weights: map<string, double>>>"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return ``license``, ``cosine``, ``inherited`` and ``stated_in`` for each file (``doc_id``, ``path``, ``text``).

    ``stated_in`` is the id of the file containing the notice. All four are null if no license applies. When a file has
    several notices, or a directory has several license files, any license ranks above "All rights reserved". Ties are
    broken by highest cosine, passage over window match, license name and smallest id, in that order. A file without
    a path does not inherit a license.
    """
    files = deduplicate_by_key(files.select("doc_id", "path", "text"))
    passage_matches = find_notices(files, templates, min_cosine).withColumn(
        "is_window", F.lit(False)
    )
    window_matches = find_embedded_notices(files, templates, min_cosine).withColumn(
        "is_window", F.lit(True)
    )
    file_licenses = stored(
        _select_best_match(
            passage_matches.union(window_matches).withColumn(
                "stated_in", F.col("doc_id")
            ),
            "doc_id",
        ),
        "own",
    )
    paths = files.select("doc_id", "path", _directory_parts("path").alias("directory"))
    directory_licenses = _select_best_match(
        paths.filter(F.col("path").rlike(_LICENSE_FILE_PATTERN)).join(
            file_licenses, "doc_id"
        ),
        "directory",
    )

    match_struct = F.struct("license", "cosine", "stated_in")
    inherited_licenses = _find_nearest_ancestor_licenses(
        paths.select("directory").distinct(), directory_licenses
    )
    joined = lookup_join(
        paths.join(
            file_licenses.select("doc_id", match_struct.alias("own")), "doc_id", "left"
        ),
        inherited_licenses.select("directory", match_struct.alias("passed_down")),
        "directory",
    )
    resolved = joined.withColumn("found", F.coalesce("own", "passed_down"))
    is_inherited = F.when(F.isnotnull("found"), F.isnull("own")).alias("inherited")
    return resolved.select(
        "doc_id",
        "path",
        "found.license",
        "found.cosine",
        is_inherited,
        "found.stated_in",
    )


def find_notices(
    files: DataFrame, templates: Mapping[str, Sequence[str]], min_cosine: float
) -> DataFrame:
    """Return ``doc_id``, ``license`` and ``cosine`` for each matching passage-template pair.

    A pair matches if it shares at least ``MIN_SHARED_TERMS`` terms and scores at least ``min_cosine``.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must lie above 0 and at most at 1")
    postings, oov_idf = _build_template_vectors(files.sparkSession, templates)
    idf_lookup = broadcast_if_small(postings.select("term", "idf").distinct())
    vocabulary = [row.term for row in idf_lookup.select("term").collect()]

    passages = F.filter(
        _tokenize_passages(),
        lambda terms: _can_reach_min_cosine(terms, vocabulary, min_cosine),
    )
    terms = repartition_if_small(files).select(
        "doc_id", F.posexplode(passages).alias("passage", "terms")
    )
    term_counts = (
        terms.select(*_PASSAGE_KEY, F.explode("terms").alias("term"))
        .groupBy(*_PASSAGE_KEY, "term")
        .count()
    )
    vectors = _to_unit_vectors(
        lookup_join(term_counts, idf_lookup, "term").fillna({"idf": oov_idf}),
        _PASSAGE_KEY,
    )
    template_weights = broadcast_if_small(
        postings.select(
            "term", "template", "license", F.col("weight").alias("expected")
        )
    )
    pairs = lookup_join(vectors, template_weights, "term", "inner").groupBy(
        *_PASSAGE_KEY, "template", "license"
    )
    cosine = F.round(F.sum(F.col("weight") * F.col("expected")), 9)
    scores = pairs.agg(F.when(F.count("*") >= MIN_SHARED_TERMS, cosine).alias("cosine"))
    return scores.filter(F.col("cosine") >= min_cosine).select(
        "doc_id", "license", "cosine"
    )


def find_embedded_notices(
    files: DataFrame, templates: Mapping[str, Sequence[str]], min_cosine: float
) -> DataFrame:
    """Return ``doc_id``, ``license`` and the maximum ``cosine`` for each file-template pair reaching ``min_cosine``.

    The maximum is taken over all sliding windows of the template's length and all shorter runs of whole paragraphs.
    Each file is scored within its own row to avoid shuffling windows.
    """
    vectors, oov_idf = _build_template_vectors(files.sparkSession, templates)
    postings = vectors.collect()
    idf = {row.term: row.idf for row in postings}
    min_cosine_sq = min_cosine**2 - _ROUNDING_TOLERANCE
    template_array = _typed_literal(
        _build_template_list(postings, min_cosine_sq), _TEMPLATE_LIST_SCHEMA
    )

    def find_candidate_templates(known_terms: Column) -> Column:
        overlapping = F.filter(
            template_array,
            lambda template: _has_min_overlap(known_terms, template, min_cosine_sq),
        )
        return F.when(F.size(known_terms) >= MIN_SHARED_TERMS, overlapping)

    def annotate_term(term: Column, position: Column) -> Column:
        weight = F.when(
            term.isin(list(idf)), _typed_literal(idf, "map<string, double>")[term]
        ).otherwise(oov_idf)
        return F.struct(
            term.alias("term"), weight.alias("idf"), (position == 0).alias("opens")
        )

    known_terms = F.filter(
        F.regexp_extract_all(_normalize_text("text"), F.lit(_TERM_PATTERN), 0),
        lambda term: term.isin(list(idf)),
    )
    nonempty_candidates = F.filter(
        F.array(let(F.array_distinct(known_terms), find_candidate_templates)),
        lambda candidates: F.size(candidates) > 0,
    )
    candidate_files = repartition_if_small(files).select(
        "doc_id", "text", F.explode(nonempty_candidates).alias("templates")
    )
    paragraphs = F.split(_normalize_text("text"), _PARAGRAPH_BREAK_PATTERN)
    terms = F.flatten(
        F.transform(
            paragraphs, lambda text: F.transform(_tokenize(text), annotate_term)
        )
    )

    def score_templates(terms: Column) -> Column:
        return F.transform(
            "templates",
            lambda template: F.struct(
                template["license"].alias("license"),
                _max_cosine(terms, template, min_cosine_sq).alias("cosine"),
            ),
        )

    return candidate_files.select(
        "doc_id", F.inline(let(terms, score_templates))
    ).filter(F.col("cosine") >= min_cosine)


def _typed_literal(value: list | dict, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _build_template_list(postings: list[Row], min_cosine_sq: float) -> list[dict]:
    """Return each template's weights, length in terms, and minimum shared term count to reach ``min_cosine_sq``."""
    entries = []
    for _, group in groupby(
        sorted(postings, key=lambda row: (row.template, -row.weight)),
        lambda row: row.template,
    ):
        rows = list(group)
        min_terms = 1 + sum(
            overlap < min_cosine_sq
            for overlap in accumulate(row.weight**2 for row in rows)
        )
        length = sum(row["count"] for row in rows)
        weights = {row.term: row.weight for row in rows}
        entries.append(
            {
                "license": rows[0].license,
                "length": length,
                "fewest": min_terms,
                "weights": weights,
            }
        )
    return entries


def _total(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))
    )


def _has_min_overlap(terms: Column, template: Column, min_cosine_sq: float) -> Column:
    """Check whether ``terms`` overlap the template enough for a match to be possible.

    The squared cosine is at most the fraction of the template's squared norm contributed by the shared terms.
    """

    def meets_threshold(shared_terms: Column) -> Column:
        overlap = _total(
            F.transform(shared_terms, lambda term: template["weights"][term] ** 2)
        )
        return (
            F.size(shared_terms)
            >= F.greatest(template["fewest"], F.lit(MIN_SHARED_TERMS))
        ) & (overlap >= min_cosine_sq)

    return let(
        F.filter(
            F.map_keys(template["weights"]), lambda term: F.array_contains(terms, term)
        ),
        meets_threshold,
    )


def _max_cosine(terms: Column, template: Column, min_cosine_sq: float) -> Column:
    """Return the template's maximum cosine over windows and paragraph runs, skipping those with too little overlap."""
    n_terms = F.size(terms)
    window_size = template["length"]
    min_terms = template["fewest"]

    def find_window_starts(hit_positions: Column) -> Column:
        """Return the start offsets of windows containing at least ``min_terms`` of ``hit_positions``."""

        def get_starts_for_hit(first_hit: Column, i: Column) -> Column:
            last_hit = F.get(hit_positions, i + min_terms - 1)
            min_start = F.greatest(
                last_hit - window_size + 1, F.get(hit_positions, i - 1) + 1, F.lit(0)
            )
            return F.when(
                last_hit - first_hit < window_size, F.sequence(min_start, first_hit)
            ).otherwise(F.array())

        return F.flatten(F.transform(hit_positions, get_starts_for_hit))

    def score_span(span: Column) -> Column:
        cosine = let(
            F.sort_array(span),
            lambda sorted_terms: _cosine(sorted_terms, template["weights"]),
        )
        return F.when(
            let(
                span["term"],
                lambda span_terms: _has_min_overlap(
                    span_terms, template, min_cosine_sq
                ),
            ),
            cosine,
        )

    def get_max_score_at(start: Column) -> Column:
        def is_valid_span(width: Column) -> Column:
            ends_paragraph = F.coalesce(
                F.get(terms, start + width)["opens"], F.lit(True)
            )
            return (width == window_size) | (terms[start]["opens"] & ends_paragraph)

        widths = F.filter(
            F.sequence(F.lit(1), F.least(window_size, n_terms - start)), is_valid_span
        )
        return F.array_max(
            F.transform(
                widths, lambda width: let(F.slice(terms, start + 1, width), score_span)
            )
        )

    hit_positions = F.transform(
        terms,
        lambda entry, position: F.when(
            F.map_contains_key(template["weights"], entry["term"]), position
        ),
    )
    return F.array_max(
        F.transform(
            let(
                F.filter(hit_positions, lambda position: position.isNotNull()),
                find_window_starts,
            ),
            get_max_score_at,
        )
    )


def _cosine(sorted_terms: Column, template_weights: Column) -> Column:
    """Compute the cosine similarity between sorted terms, each with its ``idf``, and a template's unit vector."""

    def is_first_occurrence(position: Column) -> Column:
        return ~F.get(sorted_terms, position - 1)["term"].eqNullSafe(
            sorted_terms[position]["term"]
        )

    def build_vector(term_starts: Column) -> Column:
        def build_entry(start: Column, i: Column) -> Column:
            count = F.coalesce(F.get(term_starts, i + 1), F.size(sorted_terms)) - start
            weight = (1 + F.log(count)) * sorted_terms[start]["idf"]
            return F.struct(
                weight.alias("weight"),
                template_weights[sorted_terms[start]["term"]].alias("expected"),
            )

        return F.transform(term_starts, build_entry)

    def compute_cosine(entries: Column) -> Column:
        dot_product = _total(
            F.transform(entries, lambda entry: entry["weight"] * entry["expected"])
        )
        return F.round(
            dot_product
            / F.sqrt(_total(F.transform(entries, lambda entry: entry["weight"] ** 2))),
            9,
        )

    return let(
        let(
            F.filter(
                F.sequence(F.lit(0), F.size(sorted_terms) - 1), is_first_occurrence
            ),
            build_vector,
        ),
        compute_cosine,
    )


def _tokenize(lowered: Column) -> Column:
    return F.filter(
        F.regexp_extract_all(lowered, F.lit(_TERM_PATTERN), 0),
        lambda term: ~term.isin(STOP_WORDS),
    )


def _normalize_text(text_column: str) -> Column:
    return F.replace(F.lower(text_column), F.lit("licenc"), F.lit("licens"))


def _tokenize_passages() -> Column:
    """Return a term array for each sentence, each paragraph and, for license files, the full text."""
    paragraphs = F.transform(
        F.split(_normalize_text("text"), _PARAGRAPH_BREAK_PATTERN),
        lambda text: F.transform(F.split(text, _SENTENCE_BREAK_PATTERN), _tokenize),
    )

    def build_passages(nested_terms: Column) -> Column:
        whole_file = F.when(
            F.col("path").rlike(_LICENSE_FILE_PATTERN),
            F.array(F.flatten(F.flatten(nested_terms))),
        ).otherwise(F.array())
        return F.concat(
            F.flatten(nested_terms),
            F.transform(nested_terms, lambda sentences: F.flatten(sentences)),
            whole_file,
        )

    return let(paragraphs, build_passages)


def _can_reach_min_cosine(
    terms: Column, vocabulary: list[str], min_cosine: float
) -> Column:
    """Return false only for passages that cannot match any template, so they can be pruned before the shuffle.

    Out-of-vocabulary terms have the highest IDF and add nothing to the dot product. The cosine is therefore at most
    the fraction of the passage's norm that in-vocabulary terms can contribute.
    """

    def bound_meets_threshold(known_terms: Column) -> Column:
        max_known_norm_sq = _MAX_SQUARED_TF_PER_OCCURRENCE * F.size(known_terms)
        min_oov_norm_sq = F.size(F.array_except(terms, known_terms))
        return (F.size(known_terms) > 0) & (
            max_known_norm_sq >= min_cosine**2 * (max_known_norm_sq + min_oov_norm_sq)
        )

    return let(
        F.filter(terms, lambda term: term.isin(vocabulary)), bound_meets_threshold
    )


def _build_template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, float]:
    """Return the templates' unit vectors with each term's ``idf``, and the IDF for out-of-vocabulary terms."""
    texts = [(name, text) for name, variants in templates.items() for text in variants]
    rows = [
        record(template=template_id, license=name, text=text)
        for template_id, (name, text) in enumerate(texts)
    ]
    templates_df = create_literal_df(
        spark, rows, "template: int, license: string, text: string"
    )
    terms = templates_df.select(
        "template",
        "license",
        F.explode(_tokenize(_normalize_text("text"))).alias("term"),
    )
    oov_idf = 1 + math.log(1 + len(texts))
    idf = oov_idf - F.log1p(F.count("*").over(Window.partitionBy("term")))
    term_counts = (
        terms.groupBy("template", "license", "term").count().withColumn("idf", idf)
    )
    return stored(_to_unit_vectors(term_counts, ["template"]), "templates"), oov_idf


def _to_unit_vectors(term_counts: DataFrame, key: list[str]) -> DataFrame:
    weight = (1 + F.log("count")) * F.col("idf")
    return term_counts.withColumn(
        "weight", weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*key)))
    )


def _select_best_match(matches: DataFrame, key: str) -> DataFrame:
    order_by = [
        F.col("license") == ALL_RIGHTS_RESERVED,
        F.desc("cosine"),
        "is_window",
        "license",
        "stated_in",
    ]
    return top_k(matches, [key], order_by, 1).select(
        key, "license", "cosine", "is_window", "stated_in"
    )


def _directory_parts(path_column: str) -> Column:
    """Return the directory components of a file path, or an empty array for a file at the root."""
    return F.filter(
        F.split(F.regexp_extract(path_column, "(?s)^(.*)/", 1), "/"),
        lambda name: ~name.isin("", "."),
    )


def _find_nearest_ancestor_licenses(
    directories: DataFrame, directory_licenses: DataFrame
) -> DataFrame:
    """For each directory, return the match from its nearest ancestor (including itself) with a license file."""
    depths = directories.select(
        "directory",
        F.explode(F.sequence(F.lit(0), F.array_size("directory"))).alias("depth"),
    )
    ancestors = depths.withColumn("ancestor", F.slice("directory", 1, F.col("depth")))
    candidates = lookup_join(
        ancestors,
        directory_licenses.withColumnRenamed("directory", "ancestor"),
        "ancestor",
        "inner",
    )
    return top_k(candidates, ["directory"], [F.desc("depth")], 1)

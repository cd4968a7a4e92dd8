"""Packs tokenised documents, ordered by id, into training sequences with minimal padding.

Dynamic programming selects the cuts that minimise padding plus a penalty for every cut inside a document. Cuts fall
on document or sentence boundaries. Only very long sentences may be cut mid-sentence, at a higher penalty.

The corpus is partitioned into runs: contiguous id ranges of similar byte size, each packed optimally by one task.
This adds at most one partially filled sequence per run. The texts are shuffled once and tokenised once.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.arrays import split_bytes, lists, ranges
from basketlake.llm.corpus import deduplicate_by_key
from basketlake.llm.token_encoder import TokenEncoder
from basketlake.operators.joins import broadcast_if_small
from basketlake.operators.ranking import with_running_total
from basketlake.session import get_fan_out_partitions

RUN_BYTES = 4 << 20
SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
# Documents whose ids differ only in these low bits share a run, which keeps the run lookup table small.
_COHORT_BITS = 6
_RUN_SHIFT = 32


@dataclass(frozen=True)
class CutPenalties:
    """Penalties for cutting inside a document, measured in padding tokens.

    A sentence longer than ``long_sentence`` tokens may be cut after every ``stride`` tokens.
    """

    between_sentences: int = 16
    inside_sentence: int = 64
    long_sentence: int = 128
    stride: int = 16


def pack_sequences(
    documents: DataFrame,
    tokenizer_file: str,
    window: int,
    end_id: int,
    penalties: CutPenalties = CutPenalties(),
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Return one row per sequence of at most ``window`` tokens, with its unpadded ``ids`` and source ``pieces``.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text yields only that token.
    ``ids`` holds little-endian uint32 values. A piece is ``length`` tokens from ``start`` in its document, placed at
    ``offset`` in the sequence. Sequence ids increase with document ids, have gaps between runs, and are independent of
    input partitioning. ``tokenizer_file`` is a ``tokenizers`` JSON file whose content is broadcast to the executors.
    """
    if window < 1:
        raise ValueError("window must be positive")
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        # Python workers cache broadcast values across tasks, so the encoder and its cache are reused too.
        tokenizer_broadcast = spark.sparkContext.broadcast({"definition": file.read()})

    def pack(run: pa.Table) -> pa.Table:
        worker_cache = tokenizer_broadcast.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = TokenEncoder(worker_cache["definition"])
        return _pack_run(
            run.sort_by("doc_id"), worker_cache["encoder"], window, end_id, penalties
        )

    texts = deduplicate_by_key(
        documents.select(F.col("doc_id").cast("long"), "text")
    ).withColumns(
        {
            "text": F.coalesce("text", F.lit("")),
            "cohort": F.shiftright("doc_id", _COHORT_BITS),
        }
    )
    runs = texts.join(broadcast_if_small(_runs(texts, run_bytes)), "cohort")
    runs = runs.select("run", "doc_id", F.make_valid_utf8("text").alias("text"))
    return (
        runs.repartitionById(get_fan_out_partitions(spark), "run")
        .groupBy("run")
        .applyInArrow(pack, SEQUENCE_SCHEMA)
    )


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with the piece's ``ids`` and their CRC-32."""

    def with_ids(piece: Column) -> Column:
        start_byte = (4 * piece["offset"] + 1).cast("int")
        n_bytes = (4 * piece["length"]).cast("int")
        return piece.withField("ids", F.substring("ids", start_byte, n_bytes))

    pieces = sequences.select("sequence_id", F.inline(F.transform("pieces", with_ids)))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Select the cuts from the ascending ``positions`` that minimise padding plus penalties.

    The first and last positions are always included. The token count is fixed, so charging each sequence the full
    ``window`` minimises padding. The best preceding cut is then a sliding-window minimum, which a monotonic queue
    provides in amortised constant time.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while position - queue[0][1] > window:
            queue.popleft()
        cost, _, predecessors[index] = queue[0]
        cost += window + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _runs(texts: DataFrame, run_bytes: int) -> DataFrame:
    sizes = texts.groupBy("cohort").agg(
        F.sum(F.octet_length("text") + 1).alias("bytes")
    )
    totals = with_running_total(sizes, ["cohort"], "bytes")
    return totals.select(
        "cohort",
        F.expr(f"(running_total - bytes) DIV {run_bytes:d}").cast("int").alias("run"),
    )


def _pack_run(
    run: pa.Table,
    encoder: TokenEncoder,
    window: int,
    end_id: int,
    penalties: CutPenalties,
) -> pa.Table:
    ids, bounds = encoder.encode(run["text"].combine_chunks())
    ends_sentence = np.insert(encoder.ends_sentence(ids), bounds[1:], True)
    ids, bounds = np.insert(ids, bounds[1:], end_id).astype(
        "<u4", copy=False
    ), bounds + np.arange(len(bounds))
    positions, costs = _find_candidate_cuts(
        np.append(0, np.flatnonzero(ends_sentence) + 1), bounds, window, penalties
    )
    cuts = np.array(find_optimal_cuts(positions.tolist(), costs.tolist(), window))

    piece_bounds = np.union1d(cuts, bounds)
    doc_index, sequence_index = (
        np.searchsorted(starts, piece_bounds[:-1], "right") - 1
        for starts in (bounds, cuts)
    )
    pieces = {
        "doc_id": run["doc_id"].to_numpy()[doc_index],
        "start": piece_bounds[:-1] - bounds[doc_index],
        "length": np.diff(piece_bounds),
        "doc_tokens": np.diff(bounds)[doc_index],
        "offset": piece_bounds[:-1] - cuts[sequence_index],
    }
    return pa.table(
        {
            "sequence_id": (run["run"][0].as_py() << _RUN_SHIFT)
            + np.arange(len(cuts) - 1),
            "n_tokens": np.diff(cuts),
            "ids": split_bytes(ids, cuts * ids.itemsize).cast(pa.binary()),
            "pieces": lists(
                np.searchsorted(piece_bounds, cuts),
                pa.record_batch(pieces).to_struct_array(),
            ),
        }
    )


def _find_candidate_cuts(
    sentence_bounds: np.ndarray,
    doc_bounds: np.ndarray,
    window: int,
    penalties: CutPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate cut positions, at most ``window`` apart, and the penalty of each."""
    costs = np.full(len(sentence_bounds), penalties.between_sentences)
    costs[np.searchsorted(sentence_bounds, doc_bounds)] = 0
    lengths = np.diff(sentence_bounds)
    stride = min(penalties.stride, window)
    n_inner_cuts = np.where(
        lengths > min(penalties.long_sentence, window), (lengths - 1) // stride, 0
    )
    inner_cuts = np.repeat(sentence_bounds[:-1], n_inner_cuts) + stride * ranges(
        1, n_inner_cuts
    )
    insert_at = np.searchsorted(sentence_bounds, inner_cuts)
    return np.insert(sentence_bounds, insert_at, inner_cuts), np.insert(
        costs, insert_at, penalties.inside_sentence
    )

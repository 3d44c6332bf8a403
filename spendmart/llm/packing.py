"""Pack tokenized documents into as few training sequences as possible, using minimum bin slack.

Pieces of equal length are interchangeable, so the packing plan is computed from a histogram of
piece lengths, which has at most ``capacity`` entries regardless of corpus size. Spark then assigns
row numbers ordered by length and joins them to the plan to get each piece's placement.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)

from spendmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
)
from spendmart.llm.frames import add_row_numbers
from spendmart.llm.token_ids import CHUNK_BYTES, TextEncoder, read_tokenizer_json
from spendmart.sources.literals import literal_table
from spendmart.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"
_PLACEMENT_SCHEMA = (
    "length bigint, first_row bigint, end_row bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split: the first piece holds the remainder and the rest are full length.
    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in
    the document), ``length``, ``ids_crc32`` (checksum of the ids as little-endian 32-bit words),
    ``sequence_id``, ``offset`` (in the sequence, contiguous from 0) and ``ids``.

    Null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and
    rows with a null id. Pieces of equal length are placed in document id order. Empty input
    returns an empty result, and other input columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = read_tokenizer_json(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json)
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                yield _tokenize_and_split(batch[chunk_slice], encoder, capacity, end_id)

    texts = documents.select(
        col(id_column).cast("bigint").alias("doc_id"),
        make_valid_utf8(text_column).alias("text"),
    )
    keyed_pieces = texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA).withColumn(
        "key", monotonically_increasing_id()
    )
    pieces = materialize(keyed_pieces, "pieces")
    return pieces.join(_place_pieces(pieces.drop("ids"), capacity), "key").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        flatten(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) with the number of bins that use it.

    Following Fleszar and Hindi, each bin is seeded with the longest remaining piece and filled with
    the combination of other pieces that minimizes slack. Subsequent bins would use the same
    pattern while enough pieces remain, so they are all allocated in one step.
    """
    available = dict(sorted(histogram.items(), reverse=True))
    while available:
        longest = next(iter(available))
        remaining = available | {longest: available[longest] - 1}
        pattern = Counter([longest]) + solve_subset_sum(remaining, capacity - longest)
        n_bins = min(available[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            available[length] -= count * n_bins
            if not available[length]:
                del available[length]
        yield pattern, n_bins


def solve_subset_sum(available: Mapping[int, int], max_sum: int) -> Counter:
    """Return the multiset of lengths with the largest sum up to ``max_sum``.

    Ties favor lengths listed first. Bit ``s`` of ``reachable_sums`` is set if some subset of the
    pieces processed so far sums to ``s``.
    """
    reachable_sums, sum_mask = 1, (2 << max_sum) - 1
    history: list[tuple[int, int]] = []
    for length, count in available.items():
        if length > max_sum:
            continue
        for _ in range(min(count, max_sum // length)):
            history.append((length, reachable_sums))
            reachable_sums |= (reachable_sums << length) & sum_mask
        if reachable_sums >> max_sum:
            break

    selected = Counter()
    remaining_sum = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> remaining_sum & 1:
            selected[length] += 1
            remaining_sum -= length
    return selected


def _tokenize_and_split(
    batch: pa.RecordBatch, encoder: TextEncoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype("<i4", copy=False)
    n_ids = np.diff(offsets) + 1
    n_pieces = -(-n_ids // capacity)
    row_idx = np.repeat(np.arange(len(batch)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    end = n_ids[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    piece_offsets = lengths_to_offsets(end - start)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids_crc32": [
                zlib.crc32(ids[low:high]) for low, high in pairwise(piece_offsets)
            ],
            "ids": to_list_array(ids, piece_offsets),
        }
    )


def _place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece, identified by ``key``."""
    histogram = dict(pieces.groupBy("length").count().collect())
    placements = literal_table(
        pieces.sparkSession, _plan_placements(histogram, capacity), _PLACEMENT_SCHEMA
    )
    numbered_pieces, _ = add_row_numbers(
        pieces, ["length", "doc_id", "piece", "ids_crc32", "key"]
    )
    relative_row = col("row_number") - col("first_row")
    relative_sequence = call_function("div", relative_row, col("per_sequence"))
    return (
        numbered_pieces.join(broadcast(placements), "length")
        .where((relative_row >= 0) & (col("row_number") < col("end_row")))
        .select(
            "key",
            (col("first_sequence") + relative_sequence).alias("sequence_id"),
            (
                col("first_offset") + relative_row % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def _plan_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the packing plan as row number ranges over the pieces sorted by length."""
    lengths = sorted(histogram)
    next_row = dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=0)))
    sequence_id = 0
    for pattern, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            first_row = next_row[length]
            next_row[length] += count * n_bins
            yield length, first_row, next_row[length], count, sequence_id, offset
            offset += count * length
        sequence_id += n_bins

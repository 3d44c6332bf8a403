"""Exact substring deduplication: remove passages that already occur in an earlier document.

A *window* is a substring of ``min_bytes`` bytes within one document, whose id is its *owner*. It is
*fresh* if no document with a smaller id contains it, and a duplicate otherwise. Every byte covered
by a duplicate window is removed.

Documents are hash-partitioned into small shards. Within a shard, a suffix array and an LCP array
group identical windows. Merging every pair of shards would be quadratic, so all occurrences of a
window are routed to a single *home* shard:

1. A window's *anchor* is its minimizer, the smallest hash among its shorter substrings, so
   identical windows have the same anchor. Anchors are counted across all shards, and those that
   occur in several shards are assigned a home shard.
2. Each shard sends passages with a remote home to that shard. Identical passages are reduced to
   their earliest document before the shuffle, so a heavily duplicated passage is sent only once.
3. Each shard builds suffix arrays for its local text and the passages it received, merges the two
   by binary search, and reports the fresh windows back to their source shards.
4. Each shard removes the duplicate spans from its documents.

Hashes only determine where bytes are compared, so collisions cannot change the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, when, xxhash64
from pyspark.sql.types import StructType

from spendmart.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    ranges_to_mask,
    find_run_offsets,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    mix64,
    find_true_runs,
)
from spendmart.llm.frames import unwrap_rows
from spendmart.llm.suffix_arrays import (
    compute_lcp_array,
    search,
    suffix_array,
    sliding_windows,
)

# An anchor with at most this many occurrences is routed to the first shard that contains it, so a
# duplicated text is sent as a single passage. More frequent anchors are spread over all shards.
FEW_OCCURRENCES = 6
# Above this count, each window is routed by its own hash to avoid skew.
MANY_OCCURRENCES = 4096

_SHARDS_PER_BUCKET = 16
_MIN_BUCKETS = 64
_NEEDLES_AT_ONCE = 1 << 17
_BY_WINDOW = -1
_NO_OWNER = np.iinfo(np.int64).max

_ANCHORS = "bucket int, shard int, fingerprints array<int>, occurrences array<tinyint>"
_HOMES = "shard int, anchors array<bigint>, homes array<int>"
_PASSAGES = "home int, passage binary, owner bigint, shard int, starts array<bigint>"
_FRESH = "shard int, start bigint, end bigint"
_RESULTS = (
    "text binary, removed_spans array<struct<start: bigint, end: bigint>>, kept binary"
)


def remove_duplicate_substrings(
    documents: DataFrame,
    *,
    min_bytes: int = 50,
    whole_characters: bool = False,
    shard_bytes: int = 1 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate substrings across documents, adding ``removed_spans`` and ``kept_bytes``.

    The spans are the maximal removed ranges, as UTF-8 byte offsets with an exclusive end, and
    ``kept_bytes`` is the remaining text. Windows are matched against the original input and never
    cross documents. With ``whole_characters``, spans are extended to character boundaries so that
    the remainder can be cast to a string. A task needs about 100 bytes of memory per shard byte.
    A shard holds about ``shard_bytes`` of whole documents, but always all rows with the same id.

    A null text has no spans and null ``kept_bytes``; texts shorter than a window are unchanged.
    Rows that share an id are never deduplicated against each other, so duplicate rows get identical
    results. A row with a null id is excluded from matching and left unchanged. Empty input gives an
    empty result, and input columns with the same names as the output columns are overwritten.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    doc_id = col(id_column).cast("bigint")
    text = col(text_column).cast("binary")
    total_bytes = documents.agg(F.sum(octet_length(text))).first()[0] or 1
    job = _SubstringDedupJob(min_bytes, n_shards=-(-total_bytes // shard_bytes))

    # Every step groups this same DataFrame, so Spark shuffles the texts once and reuses the output.
    shard_hash = when(doc_id.isNull(), xxhash64(text)).otherwise(xxhash64(doc_id))
    sharded = documents.select(
        pmod(shard_hash, lit(job.n_shards)).cast("int").alias("shard"),
        doc_id.alias("owner"),
        text.alias("text"),
        struct("*").withField(text_column, lit("")).alias("row"),
    )
    shards = sharded.groupBy("shard")

    anchors = shards.applyInArrow(lambda docs: job.list_anchors(docs), _ANCHORS)
    home_shards = anchors.groupBy("bucket").applyInArrow(
        lambda bucket: job.choose_homes(bucket), _HOMES
    )
    passages = shards.cogroup(home_shards.groupBy("shard")).applyInArrow(
        lambda docs, routes: job.send_passages(docs, routes), _PASSAGES
    )
    unique_passages = (
        passages.groupBy("home", "passage")
        .agg(F.min(struct("owner", "shard", "starts")).alias("earliest"))
        .select("home", "passage", "earliest.*")
    )
    fresh_ranges = shards.cogroup(unique_passages.groupBy("home")).applyInArrow(
        lambda docs, received: job.find_fresh(docs, received), _FRESH
    )
    deduped = shards.cogroup(fresh_ranges.groupBy("shard")).applyInArrow(
        lambda docs, ranges: job.cut(docs, ranges, whole_characters),
        StructType([sharded.schema["row"], *StructType.fromDDL(_RESULTS)]),
    )
    restored_row = col("row").withField(text_column, col("text").cast("string"))
    return unwrap_rows(
        deduped.withColumn("row", restored_row),
        removed_spans=col("removed_spans"),
        kept_bytes=when(col("text").isNotNull(), col("kept")),
    )


class _ConcatenatedTexts:
    """Texts concatenated into one buffer. ``is_window`` marks the offsets where a window starts."""

    def __init__(self, texts: pa.ChunkedArray, owners: pa.ChunkedArray, min_bytes: int):
        self.min_bytes = min_bytes
        self.data, self.offsets = flatten_bytes(texts)
        self.owners = np.asarray(owners.fill_null(_NO_OWNER))
        lengths = np.diff(self.offsets)
        n_windows = np.maximum(lengths - min_bytes + 1, 0) * np.asarray(
            owners.is_valid()
        )
        run_lengths = np.column_stack((n_windows, lengths - n_windows)).ravel()
        self.is_window = np.repeat(np.tile([True, False], len(lengths)), run_lengths)

    def row_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, places, "right") - 1


class _WindowIndex:
    """A suffix array grouped into classes of identical windows, each with its minimum known id."""

    def __init__(self, texts: _ConcatenatedTexts):
        self.texts = texts
        self.order = suffix_array(texts.data, depth=texts.min_bytes)
        is_class_start = (
            compute_lcp_array(texts.data, self.order, texts.min_bytes) < texts.min_bytes
        )
        self.first_slots = np.flatnonzero(is_class_start)
        self.class_of_slot = np.cumsum(is_class_start, dtype=np.int32) - 1
        owner_by_offset = np.repeat(texts.owners, np.diff(texts.offsets))
        owner_by_offset[~texts.is_window] = _NO_OWNER
        self.owner_of_slot = owner_by_offset[self.order]
        self.earliest = np.full(len(self.first_slots), _NO_OWNER)
        np.minimum.at(self.earliest, self.class_of_slot, self.owner_of_slot)

    def merge(self, other: _WindowIndex) -> None:
        """Update both indexes with the minimum document id of each window they share."""
        if not len(self.order):
            return
        width = self.texts.min_bytes
        windows = sliding_windows(self.texts.data, f"S{width}")
        other_windows = sliding_windows(other.texts.data, f"S{width}")
        valid_classes = other.class_of_slot[other.texts.is_window[other.order]]
        valid_classes = valid_classes[find_run_offsets(valid_classes)[:-1]]
        for other_classes in np.array_split(
            valid_classes, len(valid_classes) // _NEEDLES_AT_ONCE + 1
        ):
            patterns = other_windows[other.order[other.first_slots[other_classes]]]
            slots = search(self.texts.data, self.order, patterns, "right") - 1
            positions = self.order[slots]
            found = (windows[positions] == patterns) & (
                positions + width <= len(self.order)
            )
            classes = self.class_of_slot[slots[found]]
            other_classes = other_classes[found]
            min_owners = np.minimum(
                self.earliest[classes], other.earliest[other_classes]
            )
            self.earliest[classes] = other.earliest[other_classes] = min_owners

    def is_fresh(self) -> np.ndarray:
        mask = self.texts.is_window.copy()
        mask[self.order[self.earliest[self.class_of_slot] < self.owner_of_slot]] = False
        return mask


@dataclass(frozen=True)
class _SubstringDedupJob:
    """Arrow UDFs for each step. Byte offsets refer to a shard's texts concatenated in id order."""

    min_bytes: int
    n_shards: int

    def list_anchors(self, docs: pa.Table) -> pa.Table:
        """Count the occurrences of each anchor in a shard, returning one row per bucket."""
        _, anchors = self._anchor_runs(self._load(docs)[1])
        anchors, occurrences = np.unique(anchors[anchors >= 0], return_counts=True)
        offsets = find_run_offsets(anchors >> 32)
        return pa.table(
            {
                "bucket": (anchors[offsets[:-1]] >> 32).astype(np.int32),
                "shard": pa.repeat(docs["shard"][0], len(offsets) - 1),
                "fingerprints": to_list_array(anchors.astype(np.int32), offsets),
                "occurrences": to_list_array(
                    np.minimum(occurrences, 127).astype(np.int8), offsets
                ),
            }
        )

    def choose_homes(self, bucket: pa.Table) -> pa.Table:
        """Assign home shards to a bucket's anchors and return each shard's remote routes."""
        fingerprints, lengths = flatten_lists(bucket["fingerprints"])
        sort_order = np.argsort(fingerprints)
        fingerprints = fingerprints[sort_order].view(np.uint32)
        shards = np.repeat(np.asarray(bucket["shard"]), lengths)[sort_order]
        offsets = find_run_offsets(fingerprints)
        run_starts = offsets[:-1]
        shard_counts = np.diff(offsets)
        occurrences = np.diff(
            lengths_to_offsets(flatten_lists(bucket["occurrences"])[0][sort_order])[
                offsets
            ]
        )
        home_shards = np.select(
            [
                (shard_counts == 1) | (occurrences <= FEW_OCCURRENCES),
                occurrences <= MANY_OCCURRENCES,
            ],
            [
                np.minimum.reduceat(shards, run_starts),
                fingerprints[run_starts] % self.n_shards,
            ],
            _BY_WINDOW,
        ).repeat(shard_counts)

        remote_idx = np.flatnonzero(home_shards != shards)
        remote_idx = remote_idx[np.argsort(shards[remote_idx])]
        offsets = find_run_offsets(shards[remote_idx])
        anchors = bucket["bucket"][0].as_py() << 32 | fingerprints[remote_idx].astype(
            np.int64
        )
        return pa.table(
            {
                "shard": shards[remote_idx[offsets[:-1]]],
                "anchors": to_list_array(anchors, offsets),
                "homes": to_list_array(
                    home_shards[remote_idx].astype(np.int32), offsets
                ),
            }
        )

    def send_passages(self, docs: pa.Table, routes: pa.Table) -> pa.Table:
        """Return the passages routed to other shards, with their start offsets per document.

        An extra sentinel row with a null passage is routed back to this shard. Its ``starts`` holds
        the start offsets, then the end offsets, of the window ranges that other shards will check.
        """
        shard = docs["shard"][0].as_py()
        texts = self._load(docs)[1]
        home_by_offset = self._homes_of_windows(texts, routes, shard)
        offsets = find_run_offsets(home_by_offset)
        is_remote = home_by_offset[offsets[:-1]] != shard
        starts = offsets[:-1][is_remote]
        ends = offsets[1:][is_remote]
        lengths = ends - starts + self.min_bytes - 1
        occurrences = pa.table(
            {
                "home": home_by_offset[starts],
                "passage": _extract_substrings(texts.data, starts, lengths),
                "owner": texts.owners[texts.row_at(starts)],
                "shard": np.full(len(starts), shard, np.int32),
                "start": starts,
            }
        )
        group_keys = ["home", "passage", "owner", "shard"]
        passages = (
            occurrences.group_by(group_keys, use_threads=False)
            .aggregate([("start", "list")])
            .rename_columns({"start_list": "starts"})
        )
        remote_bounds = np.concatenate(find_true_runs(home_by_offset != shard))
        sentinel_row = {"home": shard, "shard": shard, "starts": remote_bounds}
        return pa.concat_tables(
            [passages, pa.Table.from_pylist([sentinel_row], passages.schema)]
        )

    def find_fresh(self, docs: pa.Table, received: pa.Table) -> pa.Table:
        """Check the windows routed to this shard and return the fresh ranges by source shard."""
        passages = received.filter(received["passage"].is_valid())
        remote_bounds, _ = flatten_lists(
            received.filter(received["passage"].is_null())["starts"]
        )
        local_index = _WindowIndex(self._load(docs)[1])
        received_index = _WindowIndex(
            _ConcatenatedTexts(passages["passage"], passages["owner"], self.min_bytes)
        )
        local_index.merge(received_index)

        is_remote = ranges_to_mask(*np.split(remote_bounds, 2), len(local_index.order))
        local_starts, local_ends = find_true_runs(local_index.is_fresh() & ~is_remote)
        local_shards = np.full(len(local_starts), received["home"][0].as_py(), np.int32)

        starts, ends = find_true_runs(received_index.is_fresh())
        passage_idx = received_index.texts.row_at(starts)
        source_starts, n_occurrences = flatten_lists(
            passages["starts"].take(passage_idx)
        )
        run_idx = np.repeat(np.arange(len(starts)), n_occurrences)
        shift = source_starts - received_index.texts.offsets[passage_idx[run_idx]]
        return pa.table(
            {
                "shard": np.concatenate(
                    (local_shards, np.asarray(passages["shard"])[passage_idx[run_idx]])
                ),
                "start": np.concatenate((local_starts, starts[run_idx] + shift)),
                "end": np.concatenate((local_ends, ends[run_idx] + shift)),
            }
        )

    def cut(
        self, docs: pa.Table, fresh_ranges: pa.Table, whole_characters: bool
    ) -> pa.Table:
        """Remove the bytes covered by duplicate windows, i.e. those not in ``fresh_ranges``."""
        docs, texts = self._load(docs)
        size = len(texts.data)
        is_fresh = ranges_to_mask(
            np.asarray(fresh_ranges["start"]), np.asarray(fresh_ranges["end"]), size
        )
        starts, ends = find_true_runs(texts.is_window & ~is_fresh)
        ends = ends + self.min_bytes - 1
        row_idx = texts.row_at(starts)
        if whole_characters:
            is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
            is_continuation[texts.offsets] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]

        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = (starts[1:] > ends[:-1]) | (row_idx[1:] != row_idx[:-1])
        starts = starts[is_gap[:-1]]
        ends = ends[is_gap[1:]]
        row_idx = row_idx[is_gap[:-1]]
        spans = pa.StructArray.from_arrays(
            [starts - texts.offsets[row_idx], ends - texts.offsets[row_idx]],
            ["start", "end"],
        )
        span_offsets = np.searchsorted(row_idx, np.arange(len(docs) + 1))
        kept_offsets = texts.offsets - lengths_to_offsets(ends - starts)[span_offsets]
        return pa.table(
            {
                "row": docs["row"],
                "text": docs["text"],
                "removed_spans": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    texts.data[~ranges_to_mask(starts, ends, size)], kept_offsets
                ),
            }
        )

    def _load(self, docs: pa.Table) -> tuple[pa.Table, _ConcatenatedTexts]:
        sorted_docs = docs.sort_by([("owner", "ascending"), ("text", "ascending")])
        return sorted_docs, _ConcatenatedTexts(
            sorted_docs["text"], sorted_docs["owner"], self.min_bytes
        )

    def _anchor_runs(self, texts: _ConcatenatedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Run-length encode the anchor at each offset as ``(lengths, anchors)``.

        An anchor packs a bucket number into its high 32 bits and a fingerprint into its low 32.
        It is -1 at offsets where no window starts.
        """
        size = len(texts.data)
        n_words = max(1, self.min_bytes // 16)
        word_hashes = mix64(sliding_windows(texts.data, "<u8", extra=self.min_bytes))
        n_candidates = self.min_bytes - 8 * n_words + 1
        minimizers = np.zeros(size + n_candidates - 1, np.uint64)
        for i in range(n_words):
            minimizers += word_hashes[8 * i : 8 * i + len(minimizers)]
            minimizers *= GOLDEN_RATIO_64
        n_covered = 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered += step

        minimizers |= np.uint64(1)
        minimizers *= texts.is_window
        offsets = find_run_offsets(minimizers)
        hashes = (mix64(minimizers[offsets[:-1]]) >> np.uint64(1)).astype(np.int64)
        n_buckets = min(
            self.n_shards, max(_MIN_BUCKETS, self.n_shards // _SHARDS_PER_BUCKET)
        )
        anchors = np.where(
            texts.is_window[offsets[:-1]], hashes % (n_buckets << 32), -1
        )
        return np.diff(offsets), anchors

    def _homes_of_windows(
        self, texts: _ConcatenatedTexts, routes: pa.Table, shard: int
    ) -> np.ndarray:
        lengths, anchors = self._anchor_runs(texts)
        routed_anchors, _ = flatten_lists(routes["anchors"])
        home_shards = np.append(flatten_lists(routes["homes"])[0], shard).astype(
            np.int32
        )
        route_idx = pc.index_in(anchors, pa.array(routed_anchors)).fill_null(
            len(routed_anchors)
        )
        home_by_offset = np.repeat(home_shards[np.asarray(route_idx)], lengths)

        skewed_offsets = np.flatnonzero(home_by_offset == _BY_WINDOW)
        words = sliding_windows(texts.data, "<u8")
        hashes = np.zeros(len(skewed_offsets), np.uint64)
        for offset in [*range(0, self.min_bytes - 8, 8), self.min_bytes - 8]:
            hashes = mix64(hashes + words[skewed_offsets + offset])
        home_by_offset[skewed_offsets] = mix64(hashes) % np.uint64(self.n_shards)
        return home_by_offset


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    buffer = data.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array(
        (buffer[start:end] for start, end in bounds), pa.binary(), size=len(starts)
    )

"""Exact substring deduplication across the whole corpus, using suffix arrays.

A *window* is a substring of ``length`` bytes within one document. It is a repeat if it also occurs
earlier: in a document with a smaller id, or at a lower offset in the same one. Every byte covered
by a repeat is removed (Lee et al., "Deduplicating Training Data Makes Language Models Better",
2022).

A single suffix array over the corpus would run as one task, so the corpus is partitioned into
shards such that no match crosses them. Each window has an *anchor* (its minimizer, the substring
with the smallest hash), and equal windows have equal anchors. A *segment* is the text of
consecutive windows with the same anchor, and is assigned to that anchor's shard. Hashes are only
used for partitioning: every removal is verified by comparing bytes.

Three steps keep shards small and balanced without missing a match. Segments with a unique anchor
are never shuffled. Identical segments are deduplicated before the shuffle, keeping the earliest.
Segments with a hot anchor are split into shorter ones with longer anchors, down to single windows.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.llm import corpus, spill
from shoptrail.llm.arrays import changes, flatten, mix64
from shoptrail.llm.corpus import DOCUMENT_KEY
from shoptrail.llm.induced_sort import suffix_array
from shoptrail.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    map_slices,
    slice_batches,
)
from shoptrail.operators.bitmaps import IdSet
from shoptrail.operators.skew import SaltingPlan

POSITION_KEY = [*DOCUMENT_KEY, "start"]
SPANS_SCHEMA = "doc_id long, variant int, start long, end long"

# Null ``content`` marks a known duplicate. ``lead`` is the anchor's offset within the segment.
SEGMENTS_SCHEMA = f"{SPANS_SCHEMA}, lead int, anchor long, content binary"
Segment = tuple[int, int, int, int, bytes]

# Maximum number of windows per segment at each split level. Each is a power of two.
WIDTHS = [64, 8, 1]

# An anchor needs more than this many distinct segments to count as a hot key.
HOT_SEGMENTS = 256

# Windows hashed per batch, few enough to fit in the CPU cache.
WINDOWS_PER_BATCH = 1 << 15

# Suffix array alphabet: the sentinel, the segment separator, then the 256 byte values.
SENTINEL, SEPARATOR, FIRST_BYTE = range(3)


def find_repeated_spans(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = 128 << 20,
    block: int = 1 << 15,
) -> DataFrame:
    """Return ``(doc_id, variant, spans)`` for documents that contain repeats.

    ``spans`` holds sorted, maximal ``(start, end)`` byte ranges. Each shard holds up to roughly
    ``shard_bytes`` bytes and is sorted ``block`` suffixes at a time.
    """
    if length < 1:
        raise ValueError("a window has at least one byte")
    texts = corpus.documents(docs)
    width = min(WIDTHS[0], 1 << max(1, 2 * length // 3).bit_length() - 1)
    locations = corpus.saved(
        _find_shared_anchors(texts, length, width), "shared-anchors"
    )
    # Materialize the segments to release the texts' shuffle data before the next shuffle.
    levels = [
        _deduplicate_across_batches(
            corpus.saved(
                _extract_segments(texts, locations, length, width), "cut-segments"
            )
        )
    ]

    non_hot_dfs = []
    deduped = levels[0].dropna(subset="content")
    for split_width in (w for w in WIDTHS if w < width):
        salting_plan = SaltingPlan(deduped, ["anchor"], HOT_SEGMENTS)
        if not salting_plan.is_needed:
            break
        non_hot_dfs.append(deduped.filter(~salting_plan.is_hot))
        levels.append(
            _deduplicate_across_batches(
                _split_segments(
                    deduped.filter(salting_plan.is_hot), length, split_width
                )
            )
        )
        deduped = levels[-1].dropna(subset="content")

    spans = _sort_shards(
        reduce(DataFrame.union, non_hot_dfs, deduped), length, shard_bytes, block
    )
    duplicate_dfs = (
        df.filter(F.col("content").isNull()).select(spans.columns) for df in levels
    )
    return (
        reduce(DataFrame.union, duplicate_dfs, spans)
        .groupBy(DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
        .withColumn("spans", _merged(F.col("spans")))
    )


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    whole_characters: bool = False,
    **shard_options: int,
) -> DataFrame:
    """Remove repeated passages, returning ``(doc_id, row, spans, n_removed, kept)``.

    ``row`` holds the input columns and ``kept`` the remaining bytes. With ``whole_characters``,
    partial characters at span boundaries are also dropped. Repeats are detected in the original
    input, not in the remaining text. Nothing is removed from null, empty or short texts. Rows with
    a null id are dropped. Rows with the same id and text do not count as repeats of each other, and
    each gets the same result.
    """

    def remove_spans(data: bytes, starts: list[int], ends: list[int]) -> bytes:
        parts = [
            data[end:start] for end, start in zip([0, *ends], [*starts, len(data)])
        ]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        columns = (column.to_pylist() for column in (texts, starts, ends))
        return pa.array(map(remove_spans, *columns), pa.binary())

    repeated_spans = corpus.saved(
        find_repeated_spans(docs, length, **shard_options), "spans"
    )
    rows = _with_spans(corpus.to_keyed_rows(docs), repeated_spans)
    data = F.coalesce(F.col("row.text").cast("string"), F.lit("")).cast("binary")
    spans = F.coalesce("spans", F.array())
    has_repeats = F.col("spans").isNotNull()
    n_removed = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    # Only send texts that contain repeats to the Python UDF.
    deduped_text = remove_spans_udf(
        F.when(has_repeats, data).otherwise(b""), spans.start, spans.end
    )
    return rows.select(
        "doc_id",
        "row",
        spans.alias("spans"),
        n_removed.alias("n_removed"),
        F.when(has_repeats, deduped_text).otherwise(data).alias("kept"),
    )


def _with_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join ``spans``. If the affected id set is small, other documents bypass the shuffle."""
    affected_ids = IdSet(spans, "doc_id")
    if not affected_ids.is_small:
        return rows.join(spans, DOCUMENT_KEY, "left")
    joined = affected_ids.inside(rows).join(spans, DOCUMENT_KEY, "left")
    return joined.unionByName(affected_ids.outside(rows), allowMissingColumns=True)


def _find_shared_anchors(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Return each document's segments with a non-unique anchor, bit-packed in ``places``."""

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        doc_idx, locations, anchors = _find_segments(
            *flatten(batch["text"]), length, width
        )
        # Only an anchor's first occurrence in a batch needs to be co-located with other batches.
        # Re-key the rest by document hash to avoid skew.
        codes = pa.array(anchors).dictionary_encode().indices.to_numpy()
        is_duplicate = ~changes(np.maximum.accumulate(codes))
        is_shared = np.bincount(codes)[codes] > 1
        doc_ids = batch["doc_id"].to_numpy()[doc_idx]
        anchors[is_duplicate] = mix64(doc_ids[is_duplicate])
        return (
            doc_ids,
            batch["variant"].take(doc_idx),
            locations,
            anchors.view(np.int64),
            is_shared,
        )

    # Sort so that a retried task produces the same batches.
    sorted_texts = texts.sortWithinPartitions(DOCUMENT_KEY)
    schema = "doc_id long, variant int, place long, anchor long, shared boolean"
    return (
        map_slices(sorted_texts, extract_anchors, schema)
        .withColumn("uses", F.count("*").over(Window.partitionBy("anchor")))
        .filter(F.col("shared") | (F.col("uses") > 1))
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_set("place").alias("places"))
    )


def _find_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's document index, location and anchor hash.

    A location bit-packs the start offset, window count and anchor offset into one integer.
    """
    n_windows = max(0, len(data) - length + 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.maximum(offsets - length + 1, 0)] = True
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for chunk_start in range(0, n_windows, WINDOWS_PER_BATCH):
        chunk = data[chunk_start : chunk_start + WINDOWS_PER_BATCH + length - 1]
        hashes = _rolling_hashes(chunk, length - width + 1)
        # Store the position in the low bits so that ties go to the leftmost hash.
        minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        for step in 1 << np.arange(width.bit_length() - 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        starts = np.flatnonzero(
            changes(minimizers)
            | is_boundary[chunk_start : chunk_start + len(minimizers)]
        )
        anchor_pos = minimizers[starts].astype(np.uint32)
        results.append((chunk_start + starts, anchor_pos - starts, hashes[anchor_pos]))

    starts, anchor_offsets, anchors = map(np.concatenate, zip(*results))
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    locations = (
        (starts - offsets[doc_idx]) << 16
        | np.diff(starts, append=n_windows) << 8
        | anchor_offsets
    )
    in_bounds = starts + length <= offsets[doc_idx + 1]
    return doc_idx[in_bounds], locations[in_bounds], anchors[in_bounds]


def _rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes, doubling the hashed length on each pass."""
    codes = mix64(np.arange(256))
    hashes, hashed_len = codes[data], 1
    while hashed_len < size:
        step = min(hashed_len, size - hashed_len)
        hashes = hashes[:-step] * (codes[hashed_len.bit_length()] | 1) + hashes[step:]
        hashed_len += step
    return hashes


def _extract_segments(
    texts: DataFrame, locations: DataFrame, length: int, width: int
) -> DataFrame:
    def iter_segments(batch: pa.RecordBatch) -> Iterator[Segment]:
        for doc_id, variant, data, packed_locations in zip(*batch.to_pydict().values()):
            prev_end = 0
            # Duplicate rows may have been segmented differently, so trim any overlap.
            for loc in sorted(packed_locations):
                start = loc >> 16
                end = (loc >> 16) + (loc >> 8 & 255)
                anchor_offset = loc & 255
                if end > prev_end:
                    new_start, prev_end = max(start, prev_end), end
                    content = data[new_start : end + length - 1]
                    yield doc_id, variant, new_start, anchor_offset - (
                        new_start - start
                    ), content

    joined = (
        corpus.select_rows_by_key(texts, locations)
        .withColumn("text", F.col("text").cast("binary"))
        .join(locations, DOCUMENT_KEY)
        .sortWithinPartitions(DOCUMENT_KEY)
    )
    return map_slices(
        joined,
        lambda batch: _deduplicate_segments(iter_segments(batch), length, width),
        SEGMENTS_SCHEMA,
    )


def _split_segments(hot_segments: DataFrame, length: int, width: int) -> DataFrame:
    """Split segments where the old anchor's offset in the window crosses a multiple of ``width``.

    The new anchor is the substring shared by all windows between two split points. Its offset
    depends only on the old offset, so equal windows still have equal anchors.
    """

    def iter_segments(batch: pa.RecordBatch) -> Iterator[Segment]:
        for doc_id, variant, start, anchor_offset, content in zip(
            *batch.to_pydict().values()
        ):
            pos = 0
            while pos + length <= len(content):
                new_anchor_offset = (anchor_offset - pos) % width
                subsegment = content[pos : pos + new_anchor_offset + length]
                yield doc_id, variant, start + pos, new_anchor_offset, subsegment
                pos += new_anchor_offset + 1

    def split_and_deduplicate(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "content", 1 << 20):
            yield _deduplicate_segments(iter_segments(batch), length, width)

    sorted_segments = hot_segments.select(
        *POSITION_KEY, "lead", "content"
    ).sortWithinPartitions(POSITION_KEY)
    return map_partitions(sorted_segments, split_and_deduplicate, SEGMENTS_SCHEMA)


def _deduplicate_segments(
    segments: Iterable[Segment], length: int, width: int
) -> Columns:
    """Deduplicate segments given in corpus order, returning ``SEGMENTS_SCHEMA`` columns.

    Consecutive duplicates are merged into a single span with null content.
    """
    seen, rows, span = set(), [], [None] * 4
    for doc_id, variant, start, anchor_offset, content in segments:
        end = start + len(content)
        if content not in seen:
            seen.add(content)
            anchor = (
                xxhash.xxh3_64_intdigest(
                    content[anchor_offset : anchor_offset + length - width + 1]
                )
                >> 1
            )
            rows.append((doc_id, variant, start, end, anchor_offset, anchor, content))
        elif span[0] == doc_id and span[1] == variant and span[3] == start + length - 1:
            span[3] = end
        else:
            rows.append(span := [doc_id, variant, start, end, None, None, None])
    return list(zip(*rows)) or [[]] * 7


def _deduplicate_across_batches(segments: DataFrame) -> DataFrame:
    """Mark duplicates across batches by nulling their content, and materialize the result."""
    salted_key = F.xxhash64(
        "content", F.when(F.col("content").isNull(), F.col("doc_id"))
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy(salted_key, "content").orderBy(POSITION_KEY)
        )
        == 1
    )
    masked_columns = {
        name: F.when(is_first, F.col(name)) for name in ("lead", "anchor", "content")
    }
    return corpus.saved(segments.withColumns(masked_columns), "segments")


def _sort_shards(
    segments: DataFrame, length: int, shard_bytes: int, block: int
) -> DataFrame:
    n_bytes = segments.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    n_shards = max(
        settings.shuffle_partitions(segments.sparkSession), ceil(n_bytes / shard_bytes)
    )
    candidates = (
        segments.withColumn("uses", F.count("*").over(Window.partitionBy("anchor")))
        .filter(F.col("uses") > 1)
        .select(
            *POSITION_KEY, "content", F.pmod("anchor", F.lit(n_shards)).alias("shard")
        )
    )
    return map_groups(
        candidates,
        "shard",
        n_shards,
        POSITION_KEY,
        lambda _, rows: find_shard_repeats(rows, length, block),
        SPANS_SCHEMA,
    )


def find_shard_repeats(segments: Batches, length: int, block: int) -> Iterator[Columns]:
    """Yield repeated spans as ``SPANS_SCHEMA`` columns. ``segments`` must be in corpus order."""
    text, index = _concat_segments(segments, block)
    is_repeat = spill.zeros(len(text), bool, block)

    # Adjacent suffixes with a common prefix of at least ``length`` form a run, in which every
    # position except the earliest is a repeat.
    earliest = len(text) - 1
    for rows in suffix_array(text, length, block):
        positions = np.append(earliest, rows[:, 0])
        run_starts = np.flatnonzero(np.append(True, rows[:, 1] < length))
        min_positions = np.minimum.reduceat(positions, run_starts)
        is_later = positions != np.repeat(
            min_positions, np.diff(run_starts, append=len(positions))
        )
        is_repeat[positions[is_later]] = True
        earliest = min_positions[-1]

    batch_size = max(1, block // length)
    for i in range(0, len(index), batch_size):
        doc_ids, variants, doc_offsets, segment_starts, segment_ends = index[
            i : i + batch_size
        ].T
        repeat_pos = segment_starts[0] + np.flatnonzero(
            is_repeat[segment_starts[0] : segment_ends[-1]]
        )
        segment_idx = np.searchsorted(segment_starts, repeat_pos, "right") - 1
        in_bounds = repeat_pos + length <= segment_ends[segment_idx]
        repeat_pos = repeat_pos[in_bounds]
        segment_idx = segment_idx[in_bounds]
        run_starts = np.flatnonzero(changes(repeat_pos - np.arange(len(repeat_pos))))
        segment_idx = segment_idx[run_starts]
        n_windows = np.diff(run_starts, append=len(repeat_pos))
        start = (
            doc_offsets[segment_idx]
            + repeat_pos[run_starts]
            - segment_starts[segment_idx]
        )
        yield doc_ids[segment_idx], variants[
            segment_idx
        ], start, start + n_windows + length - 1


def _concat_segments(segments: Batches, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate a shard's segments into a symbol array and build a segment index.

    Each index row holds a segment's ``POSITION_KEY`` values and its start and end in the array.
    """
    text = spill.SpillBuffer(np.uint16, block)
    index = spill.SpillBuffer((np.int64, 5), block)
    for batch in segments:
        data, offsets = flatten(batch["content"])
        bounds = text.size + offsets + np.arange(len(offsets))
        key_columns = (batch[name].to_numpy() for name in POSITION_KEY)
        index.append(np.column_stack([*key_columns, bounds[:-1], bounds[1:] - 1]))
        text.append(np.insert(data + np.uint16(FIRST_BYTE), offsets[1:], SEPARATOR))
    text.append(np.array([SENTINEL]))
    return text.finish(), index.finish()


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, which must be sorted by start.

    No window belongs to two spans, so their ends are sorted too.
    """
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > F.get(spans, i - 1).end)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (F.get(spans, i + 1).start > span.end),
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda a, b: F.struct(a.start.alias("start"), b.end.alias("end")),
    )

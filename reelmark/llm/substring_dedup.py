"""Exact substring deduplication: remove every long passage that is repeated in a corpus, using suffix arrays.

A single suffix array over the corpus would have to fit on one machine. Instead, Spark buckets pieces of
text by anchor, which co-locates all occurrences of a window, and builds one suffix array per bucket.
Anchors are only used for partitioning, so a hash collision never causes bytes to be removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.llm.anchors import split_by_anchor
from reelmark.llm.arrays import flatten_bytes, find_runs
from reelmark.llm.frames import (
    join_results,
    salted_lookup,
    document_key_columns,
    named,
    short_lived_shuffles,
    split_batch,
)
from reelmark.llm.suffix_array import build_suffix_arrays
from reelmark.operators.joins import lookup
from reelmark.operators.partitions import rebatch
from reelmark.sources.scratch import materialize, materialize_with_metrics, release

PASSAGE_BYTES = 200
BUCKET_BYTES = 16_384
_PIECES_PER_SORT = 2_000
_COMPARED_BYTES = 1 << 21
# Identifies a text: either a whole document or a piece starting ``offset`` bytes into one.
_TEXT_KEY = ["id", "checksum", "offset"]


def remove_duplicate_substrings(
    docs_df: DataFrame,
    length: int = PASSAGE_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, within or across documents, including overlapping ones. Adds ``removed``
    (the maximal removed byte ranges, end-exclusive), ``kept`` (the remaining bytes) and ``kept_text`` (the
    remaining text, with truncated characters replaced by U+FFFD). Existing columns with these names are
    overwritten; all other columns are preserved.

    Null text is treated as empty. Every row is a separate document, even if its id is null or duplicated,
    so duplicate rows count as repeated text. ``bucket_bytes`` limits the size of each suffix array and
    does not affect the result.
    """
    if length < 1:
        raise ValueError("A repeated passage must have at least one byte")
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts_df = docs_df.select(
        *named(document_key_columns(id_col, text_col)),
        F.lit(0).cast("long").alias("offset"),
        data.alias("data"),
    )
    with short_lived_shuffles(docs_df.sparkSession):
        range_dfs = list(_find_duplicate_ranges(texts_df, length, bucket_bytes))
        spans_df = materialize(
            _merged(reduce(DataFrame.unionByName, range_dfs).filter(F.isnull("data")))
        )
        release(*range_dfs)
    # Use a sort-merge join: the spans grow with the corpus, and on-disk size is a poor estimate of memory use.
    joined_df = join_results(
        docs_df, spans_df.hint("merge"), document_key_columns(id_col, text_col)
    )
    deduped_df = joined_df.withColumns(
        {
            "removed": F.coalesce("removed", F.array()),
            "kept": F.when(F.col("removed").isNull(), data).otherwise(
                _remove_spans(data, F.col("removed"))
            ),
        }
    )
    return deduped_df.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _find_duplicate_ranges(
    texts_df: DataFrame, length: int, bucket_bytes: int
) -> Iterator[DataFrame]:
    """Yield materialized byte ranges. Together, the rows with null ``data`` cover exactly the duplicate windows.

    Identical pieces in a bucket are collapsed into one row with a count. A bucket that is still too large,
    such as the boundary of a common passage that appears in many contexts, is sorted in parts. Each part
    carries over one occurrence of each window, as ranges with ``data``, to be split again by wider anchors.
    The widest anchor is the window itself, so windows in the last round are bucketed by their full content.
    """
    for width in sorted({max(length // 4, 1), length - length // 8, length}):
        pieces_df = _find_candidate_pieces(texts_df, length, width)
        variants_df = materialize(
            pieces_df.groupBy("anchor", "data")
            .agg(F.count("*").alias("rows"), F.min(F.struct(*_TEXT_KEY)).alias("place"))
            .select("anchor", "data", "rows", "place.*")
        )
        yield materialize(_get_duplicate_piece_ranges(pieces_df, variants_df))
        with_parts_df = (
            _add_part_counts(variants_df, bucket_bytes)
            if width < length
            else variants_df.withColumn("parts", F.lit(1))
        )
        ranges_df, carryover_metrics = materialize_with_metrics(
            _find_suffix_array_ranges(with_parts_df, length), ranges=F.count("data")
        )
        yield ranges_df
        release(pieces_df, variants_df)
        if not carryover_metrics["ranges"]:
            return
        texts_df = (
            ranges_df.dropna(subset="data")
            .withColumnRenamed("start", "offset")
            .select(*_TEXT_KEY, "data")
        )


def _add_part_counts(variants_df: DataFrame, bucket_bytes: int) -> DataFrame:
    """Add the number of ``parts`` that each piece's bucket must be split into for sorting."""
    num_parts = F.ceil(F.sum(F.length("data")) / bucket_bytes).alias("parts")
    oversized_df = materialize(
        variants_df.groupBy("anchor")
        .agg(F.count("*").alias("rows"), num_parts)
        .filter(F.col("parts") > 1)
    )
    return salted_lookup(variants_df, oversized_df, "anchor", "left").fillna(
        {"parts": 1}
    )


def _find_candidate_pieces(texts_df: DataFrame, length: int, width: int) -> DataFrame:
    """Materialize the pieces whose anchor occurs more than once. Only these can contain duplicates."""

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_batch(batch):
                row_indices, columns = split_by_anchor(part["data"], length, width)
                yield pa.record_batch(
                    {name: part[name].take(row_indices) for name in _TEXT_KEY} | columns
                )

    schema = f"{texts_df.select(_TEXT_KEY).schema.toDDL()}, anchor long, first long, windows long, places long"
    metadata_df = texts_df.mapInArrow(split_into_pieces, schema)
    shared_anchors_df = materialize(
        metadata_df.groupBy("anchor")
        .agg(F.sum("places").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    candidates_df = (
        salted_lookup(
            metadata_df.drop("places"), shared_anchors_df, "anchor", "left_semi"
        )
        .groupBy(_TEXT_KEY)
        .agg(F.collect_set(F.struct("first", "windows", "anchor")).alias("pieces"))
    )
    exploded_df = lookup(texts_df, candidates_df, _TEXT_KEY).select(
        *_TEXT_KEY, "data", F.inline(F.sort_array("pieces"))
    )
    pieces_df = materialize(
        exploded_df.select(
            "anchor",
            "id",
            "checksum",
            (F.col("offset") + F.col("first")).alias("offset"),
            F.substring(
                "data", F.col("first") + 1, F.col("windows") + (length - 1)
            ).alias("data"),
        )
    )
    release(shared_anchors_df)
    return pieces_df


def _get_duplicate_piece_ranges(
    pieces_df: DataFrame, variants_df: DataFrame
) -> DataFrame:
    """Return the full byte range of each piece that was collapsed with an exact duplicate before sorting."""
    digest = F.unhex(F.sha2("data", 256)).alias("digest")
    end = (F.col("offset") + F.length("data")).alias("end")
    ranges_df = pieces_df.select(
        digest, "id", "checksum", F.col("offset").alias("start"), end
    )
    duplicates_df = variants_df.filter(F.col("rows") > 1).select(digest, "rows")
    matched_df = salted_lookup(ranges_df, duplicates_df, "digest", "left_semi")
    return matched_df.drop("digest").withColumn("data", F.lit(None).cast("binary"))


def _find_suffix_array_ranges(variants_df: DataFrame, length: int) -> DataFrame:
    """Find ranges with per-bucket suffix arrays, skipping unsplit buckets whose pieces are all exact duplicates."""

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in _iter_complete_buckets(batches):
            yield from _find_bucket_ranges(buckets, length).to_batches()

    bucket_key = F.xxhash64("anchor", F.pmod(F.xxhash64("data"), F.col("parts")))
    by_bucket = Window.partitionBy("bucket")
    # Sort similarly sized buckets together so that they finish in about the same number of steps.
    unresolved_df = (
        variants_df.select(
            bucket_key.alias("bucket"),
            (F.col("parts") > 1).alias("is_part"),
            "rows",
            *_TEXT_KEY,
            "data",
        )
        .repartition("bucket")
        .withColumns(
            {
                "bytes": F.sum(F.length("data")).over(by_bucket),
                "fewest": F.min("rows").over(by_bucket),
            }
        )
        .filter(F.col("is_part") | (F.col("fewest") == 1))
        .sortWithinPartitions("bytes", "bucket")
    )
    doc_key_ddl = variants_df.select("id", "checksum").schema.toDDL()
    return unresolved_df.mapInArrow(
        sort_buckets, f"{doc_key_ddl}, start long, end long, data binary"
    )


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending = []
    for table in rebatch(batches, _PIECES_PER_SORT):
        table = pa.concat_tables([*pending, table])
        last_bucket_start = (
            find_runs(table["bucket"].to_numpy())[0][-1]
            if len(table) >= _PIECES_PER_SORT
            else 0
        )
        pending = [table.slice(last_bucket_start)]
        if last_bucket_start:
            yield table.slice(0, last_bucket_start)
    yield from pending


def _find_bucket_ranges(pieces: pa.Table, length: int) -> pa.Table:
    """Return the buckets' duplicate ranges, plus the ranges (with ``data``) that split buckets carry over."""
    data, bounds = flatten_bytes(pieces["data"].combine_chunks())
    run_starts, counts = find_runs(pieces["bucket"].to_numpy())
    suffixes = build_suffix_arrays(
        data, bounds[run_starts + counts] - bounds[run_starts]
    )
    piece_ids = np.arange(len(pieces)).repeat(np.diff(bounds))
    suffixes = suffixes[suffixes + length <= bounds[piece_ids[suffixes] + 1]]

    def to_ranges(windows: np.ndarray, with_data: bool) -> pa.Table:
        windows = np.sort(windows)
        first_indices, sizes = find_runs(
            windows - np.arange(len(windows)), piece_ids[windows]
        )
        starts, sizes, row_indices = (
            windows[first_indices],
            sizes + length - 1,
            piece_ids[windows[first_indices]],
        )
        offsets = (
            pieces["offset"].to_numpy()[row_indices] + starts - bounds[row_indices]
        )
        contents = [
            data[start:][:size].tobytes() if with_data else None
            for start, size in zip(starts, sizes)
        ]
        doc_keys = {name: pieces[name].take(row_indices) for name in ("id", "checksum")}
        return pa.table(
            doc_keys
            | {
                "start": offsets,
                "end": offsets + sizes,
                "data": pa.array(contents, pa.binary()),
            }
        )

    run_starts, occurrences = find_runs(_assign_prefix_ids(data, suffixes, length))
    duplicates = suffixes[occurrences.repeat(occurrences) > 1]
    earliest = np.minimum.reduceat(suffixes, run_starts)
    carryover = earliest[pieces["is_part"].to_numpy()[piece_ids[earliest]]]
    return pa.concat_tables(
        [to_ranges(duplicates, with_data=False), to_ranges(carryover, with_data=True)]
    )


def _assign_prefix_ids(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Assign ids to sorted suffixes so that adjacent suffixes with the same ``length``-byte prefix share an id."""
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    is_new_prefix = np.zeros(len(suffixes), bool)
    step = _COMPARED_BYTES // length + 1
    for start in range(1, len(suffixes), step):
        prefixes = windows[suffixes[start - 1 : start + step]]
        is_new_prefix[start : start + step] = (prefixes[1:] != prefixes[:-1]).any(
            axis=1
        )
    return is_new_prefix.cumsum()


def _merged(ranges_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges.

    Starts and ends are sorted independently; a gap exists wherever a start exceeds the previous end.
    """
    starts, ends = F.col("starts"), F.col("ends")
    span_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    span_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    spans = F.zip_with(
        span_starts,
        span_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return (
        ranges_df.groupBy("id", "checksum")
        .agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
        .withColumns(
            {"starts": F.sort_array("ranges.start"), "ends": F.sort_array("ranges.end")}
        )
        .select("id", "checksum", spans.alias("removed"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans, via hex encoding because ``array_join`` only supports strings."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(data).cast("long"))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.hex(F.substring(data, start + 1, end - start)),
    )
    return F.unhex(F.array_join(gaps, ""))

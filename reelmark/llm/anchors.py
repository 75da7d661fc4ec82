"""Split texts into segments so that identical windows always fall into segments with the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash among its substrings of a
given width. It depends only on the window's bytes, and adjacent windows usually share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelmark.llm.arrays import flatten_bytes, find_runs, mix64

_CHUNK_WINDOWS = 1 << 15
# A periodic text has the same anchor throughout, so its segments are also split after this many windows.
_PERIODIC_WINDOWS = 256


def split_by_anchor(
    texts: pa.Array, window_size: int, anchor_size: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Group each text's windows of ``window_size`` bytes into runs that share an anchor of ``anchor_size`` bytes.

    Returns each run's row index in ``texts``, and columns with its ``anchor``, first window offset
    (``first``), window count (``windows``) and number of anchor positions (``places``). Two windows in
    a run can only be identical if the run has multiple anchor positions.
    """
    data, offsets = flatten_bytes(texts)
    if len(data) < window_size:
        empty = np.zeros(0, np.int64)
        return empty, dict.fromkeys(("anchor", "first", "windows", "places"), empty)
    change_offsets, anchors = map(
        np.concatenate,
        zip(*_find_anchor_changes(data, window_size, anchor_size), strict=True),
    )
    starts = np.sort(np.concatenate([change_offsets, offsets[offsets < len(data)]]))
    starts = starts[find_runs(starts)[0]]
    rows = offsets.searchsorted(starts, "right") - 1
    start_limits = offsets[1:] - window_size + 1
    in_bounds = starts < start_limits[rows]
    starts, rows = starts[in_bounds], rows[in_bounds]
    anchors = anchors[change_offsets.searchsorted(starts, "right") - 1]

    run_starts, run_lengths = find_runs(rows, anchors)
    run_starts, run_lengths = find_runs(
        rows,
        anchors,
        (starts - starts[run_starts].repeat(run_lengths)) // _PERIODIC_WINDOWS,
    )
    starts = starts[run_starts]
    rows = rows[run_starts]
    ends = np.minimum(np.append(starts, len(data))[1:], start_limits[rows])
    return rows, {
        "anchor": anchors[run_starts].view(np.int64),
        "first": starts - offsets[rows],
        "windows": ends - starts,
        "places": run_lengths,
    }


def _find_anchor_changes(
    data: np.ndarray, window_size: int, anchor_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk, yield the window offsets at which the anchor position changes, and the new anchors."""
    position_mask = np.uint64((1 << (_CHUNK_WINDOWS + window_size).bit_length()) - 1)
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK_WINDOWS):
        hashes = data[
            chunk_start : chunk_start + _CHUNK_WINDOWS + window_size - 1
        ].astype(np.uint64)
        for shift in _doubling_shifts(anchor_size):
            hashes = mix64(hashes[:-shift]) + hashes[shift:]
        hashes = mix64(hashes)
        minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        for shift in _doubling_shifts(window_size - anchor_size + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        change_offsets, _ = find_runs(minimizers)
        yield chunk_start + change_offsets, hashes[
            minimizers[change_offsets] & position_mask
        ]


def _doubling_shifts(span: int) -> Iterator[int]:
    """Yield the shifts that extend a sliding-window aggregate from one position to ``span`` by doubling."""
    covered = 1
    while covered < span:
        yield min(covered, span - covered)
        covered *= 2

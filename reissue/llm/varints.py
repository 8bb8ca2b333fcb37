"""LEB128 varint encoding of integer lists: seven bits per byte, with a continuation bit on all but the last byte."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reissue.llm.ragged import RaggedArray, sizes_to_bounds


def pack_varints(lists: RaggedArray) -> pa.Array:
    """Encode each list as one binary value. Integers must be between 0 and 2**63 - 1."""
    remaining = lists.values.astype(np.int64)
    sizes = np.ones(len(remaining), np.uint8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << shift
    bounds = sizes_to_bounds(sizes)
    data = np.empty(bounds[-1], np.uint8)
    offsets = bounds[:-1]
    while len(remaining):
        has_more = remaining > 0x7F
        data[offsets] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = remaining[has_more] >> 7
        offsets = offsets[has_more] + 1
    return RaggedArray(data, bounds[lists.bounds]).to_binary()


def unpack_varints(packed: pa.Array | pa.ChunkedArray) -> RaggedArray:
    data = RaggedArray.from_binary(packed)
    last_byte_offsets = np.flatnonzero(data.values < 0x80)
    values = data.values[last_byte_offsets].astype(np.int64)
    sizes = np.diff(last_byte_offsets, prepend=-1)
    for bytes_read in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > bytes_read)
        values[pending] = (
            values[pending] << 7
            | data.values[last_byte_offsets[pending] - bytes_read] & 0x7F
        )
    return RaggedArray(values, np.searchsorted(last_byte_offsets, data.bounds))


def pack_sparse(lists: RaggedArray) -> pa.Array:
    """Like ``pack_varints``, for mostly-zero integers below 2**60. The low three bits count the skipped zeros."""
    is_stored = lists.values != 0
    is_stored[::8] = is_stored[lists.bounds[1:][lists.sizes > 0] - 1] = True
    indices = np.flatnonzero(is_stored)
    codes = lists.values[indices] << 3 | np.diff(indices, prepend=-1) - 1
    return pack_varints(RaggedArray(codes, np.searchsorted(indices, lists.bounds)))


def unpack_sparse(packed: pa.Array | pa.ChunkedArray) -> RaggedArray:
    codes = unpack_varints(packed)
    ends = sizes_to_bounds((codes.values & 7) + 1)
    values = np.zeros(ends[-1], np.int64)
    values[ends[1:] - 1] = codes.values >> 3
    return RaggedArray(values, ends[codes.bounds])

"""Delta encoding for sets of 64-bit ids: the smallest id, then deltas at the minimum byte width that fits them all."""

import struct

import numpy as np

# The smallest id and the byte width of each delta.
_HEADER_FORMAT = "<qB"


def packed_ids(ids: np.ndarray) -> bytes:
    """Delta-encode a non-empty array of ids, which need not be sorted."""
    ids = np.sort(ids).astype("<i8", copy=False)
    deltas = (ids[1:] - ids[:-1]).view("<u8")
    width = max(1, (int(deltas.max(initial=0)).bit_length() + 7) // 8)
    return (
        struct.pack(_HEADER_FORMAT, ids[0], width)
        + deltas.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
    )


def unpacked_ids(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`packed_ids` into ids in ascending order."""
    min_id, width = struct.unpack_from(_HEADER_FORMAT, packed)
    delta_bytes = np.frombuffer(packed, np.uint8)[
        struct.calcsize(_HEADER_FORMAT) :
    ].reshape(-1, width)
    deltas = np.zeros(len(delta_bytes) + 1, "<i8")
    deltas[0], deltas.view(np.uint8).reshape(-1, 8)[1:, :width] = min_id, delta_bytes
    return deltas.cumsum()

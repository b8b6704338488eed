"""Compressed serialization of 64-bit integer arrays, for rows that each store a table chunk."""

import numpy as np
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Compress each byte plane as a separate block, so that small integers compress well."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Delta-encode and compress unsigned keys that are sorted in ascending order."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed).view(np.uint64))

"""Directly addressable codes: non-negative integers in byte levels, each reachable without decoding others.

A number's lowest byte is on the first level, the next on the second, and so on. A bitmap per
level marks the numbers that continue, and a rank directory counts its ones before every 512
bits, so the place of a number on the next level takes one look-up and a few popcounts.
"""

from __future__ import annotations

import struct

import numpy as np

_RANK_BYTES = 64


class AddressableCodes:
    """An immutable sequence of numbers below 2**32."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels  # (bytes, continuation bitmap, ones before each directory step)

    @classmethod
    def encode(cls, values: np.ndarray) -> AddressableCodes:
        levels, rest = [], np.asarray(values, np.uint32)
        while len(rest) or not levels:
            more = rest > 255
            bitmap = np.packbits(more, bitorder="little")
            ones = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), _RANK_BYTES), dtype=np.uint32) if len(bitmap) else np.zeros(0, np.uint32)
            levels.append((rest.astype(np.uint8), bitmap, np.cumsum(ones, dtype=np.uint32) - ones))
            rest = rest[more] >> np.uint32(8)
        return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """The number at position ``i``."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for shift, (chunk, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunk[i]) << 8 * shift
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            first = (i >> 3) // _RANK_BYTES
            within = int.from_bytes(bitmap[first * _RANK_BYTES:(i >> 3) + 1].tobytes(), "little") & (1 << i - 8 * first * _RANK_BYTES) - 1
            i = int(ranks[first]) + within.bit_count()
        return value

    def decode(self) -> np.ndarray:
        """All numbers."""
        values = np.zeros(0, np.uint32)
        for chunk, bitmap, _ in reversed(self.levels):
            more = np.unpackbits(bitmap, count=len(chunk), bitorder="little").astype(bool)
            whole = chunk.astype(np.uint32)
            whole[more] |= values << np.uint32(8)
            values = whole
        return values

    def to_bytes(self) -> bytes:
        """The level count and sizes, then each level's bytes, bitmap and rank directory (little-endian)."""
        parts = [struct.pack("<I", len(self.levels)), *(struct.pack("<Q", len(chunk)) for chunk, _, _ in self.levels)]
        for chunk, bitmap, ranks in self.levels:
            parts += [chunk.tobytes(), bitmap.tobytes(), ranks.astype("<u4").tobytes()]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> AddressableCodes:
        """Reads what ``to_bytes`` wrote, without copying the levels."""
        (count,) = struct.unpack_from("<I", data)
        at, levels = 4 + 8 * count, []
        for size in struct.unpack_from(f"<{count}Q", data, 4):
            bitmap_size = -(-size // 8)
            steps = -(-bitmap_size // _RANK_BYTES)
            levels.append((np.frombuffer(data, np.uint8, size, at), np.frombuffer(data, np.uint8, bitmap_size, at + size),
                           np.frombuffer(data, "<u4", steps, at + size + bitmap_size)))
            at += size + bitmap_size + 4 * steps
        return cls(levels)

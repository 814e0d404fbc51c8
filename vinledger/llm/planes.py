"""Byte-plane and bit-plane compression for blocks of token ids.

A plane holds the same byte, or the same bit, of every id in a block. Frequent tokens have small
ids, so the high-order planes have far lower entropy than the low-order ones. Each plane is
compressed as a separate zstandard frame with its own statistics.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard


@dataclass(frozen=True)
class PlaneCodec:
    """A codec that splits `id_bytes`-byte ids into planes of `plane_bits` (1 or 8), lowest first."""

    id_bytes: int
    plane_bits: int

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8):
            raise ValueError("a plane takes either 1 or 8 bits of each id")

    @property
    def planes(self) -> int:
        return self.id_bytes * 8 // self.plane_bits

    def compress(self, ids: np.ndarray) -> list[bytes]:
        """Compress a block of ids into one checksummed frame per plane."""
        byte_matrix = (
            ids.astype(f"<u{self.id_bytes}").view(np.uint8).reshape(-1, self.id_bytes)
        )
        planes = np.ascontiguousarray(byte_matrix.T)
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        compressor = zstandard.ZstdCompressor(write_checksum=True)
        return [compressor.compress(plane.tobytes()) for plane in planes]

    def decompress(self, frames: Sequence[bytes], num_ids: int) -> np.ndarray:
        """Decompress a block's frames into its `num_ids` token ids."""
        decompressor = zstandard.ZstdDecompressor()
        planes = np.stack(
            [np.frombuffer(decompressor.decompress(f), np.uint8) for f in frames]
        )
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=num_ids)
            planes = np.packbits(bits, axis=0, bitorder="little")
        return (
            np.stack(list(planes), axis=1).view(f"<u{self.id_bytes}").reshape(num_ids)
        )

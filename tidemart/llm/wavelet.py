"""A wavelet matrix over token ids, supporting access, rank and select queries.

Based on Claude, Navarro and Ordóñez, "The wavelet matrix" (2015). Each bit plane holds one bit of
every token's code, with the tokens stably sorted by the planes above it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BLOCK_BYTES = 64
_BLOCK_BITS = 8 * _BLOCK_BYTES
_WORD_OFFSETS = np.arange(0, _BLOCK_BITS, 64)

# Batch queries to limit memory use, since each one unpacks a block.
_QUERY_BATCH_SIZE = 2**13


class BitPlane:
    """A packed bit vector with a cumulative popcount per 512-bit block."""

    def __init__(self, packed: bytes, size: int) -> None:
        self.packed, self.size = packed, size
        padded = packed.ljust((size // _BLOCK_BITS + 1) * _BLOCK_BYTES, b"\0")
        self._blocks = np.frombuffer(padded, "<u8").reshape(-1, len(_WORD_OFFSETS))
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = size - int(popcounts.sum())

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        return cls(np.packbits(bits, bitorder="little").tobytes(), len(bits))

    def bits(self) -> np.ndarray:
        packed = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed, count=self.size, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offsets = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(offsets[:, None] - _WORD_OFFSETS, 0, 64).astype(np.uint64)
        masked = self._blocks[block] & ~(~np.uint64(0) << mask_widths)
        return self._ones_before[block] + np.bitwise_count(masked).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        prefix_counts = self._ones_before
        if not bit:
            prefix_counts = np.arange(len(prefix_counts)) * _BLOCK_BITS - prefix_counts
        block = np.searchsorted(prefix_counts, ranks, side="right") - 1
        bits = np.unpackbits(
            self._blocks[block].view(np.uint8), axis=1, bitorder="little"
        )
        counts = np.cumsum(bits == bit, axis=1, dtype=np.int16)
        return block * _BLOCK_BITS + np.argmax(
            counts > (ranks - prefix_counts[block])[:, None], axis=1
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bits to the next plane, where zeros sort before ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)

    def ascend(self, positions: np.ndarray, bit: int) -> np.ndarray:
        """Map positions in the next plane back to this one; the inverse of :meth:`descend`."""
        return self.select(bit, positions - bit * self.zeros)


class WaveletMatrix:
    """A token sequence stored as bit planes.

    ``alphabet`` maps codes to tokens, most frequent first, which keeps the top planes sparse.
    """

    def __init__(self, alphabet: np.ndarray, planes: Sequence[BitPlane]) -> None:
        self.alphabet, self.planes = alphabet, planes

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = token_to_code[tokens], []
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = (codes & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet.astype(tokens.dtype), planes)

    def __len__(self) -> int:
        return self.planes[0].size

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by undoing each plane's sort from the bottom up."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            restored = np.empty_like(codes)
            restored[np.flatnonzero(~bits)] = codes[: plane.zeros]
            restored[np.flatnonzero(bits)] = codes[plane.zeros :] | (1 << shift)
            codes = restored
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError("position outside the sequence")
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.descend(positions, bits)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count occurrences of ``token`` in ``[start, end)``, using two rank queries per plane."""
        low, high = self._run_of(token, start, len(self) if end is None else end)
        return high - low

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order; each costs one select per plane."""
        low, high = self._run_of(token, 0, len(self))
        positions = np.arange(low, high)
        for offset in range(0, len(positions), _QUERY_BATCH_SIZE):
            batch = positions[offset : offset + _QUERY_BATCH_SIZE]
            for plane, bit in reversed(self._path_of(token)):
                batch[:] = plane.ascend(batch, bit)
        return positions

    def _path_of(self, token: int) -> list[tuple[BitPlane, int]]:
        """Return ``(plane, bit)`` pairs for the token's code, or an empty list if it is absent."""
        codes = np.flatnonzero(self.alphabet == token)
        bits = f"{codes[0]:0{len(self.planes)}b}" if len(codes) else ""
        return list(zip(self.planes, map(int, bits)))

    def _run_of(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Map the token's occurrences in ``[start, end)`` to a contiguous bottom-level range."""
        path = self._path_of(token)
        bounds = np.array([start, end] if path else [0, 0])
        for plane, bit in path:
            bounds = plane.descend(bounds, bit)
        return int(bounds[0]), int(bounds[1])

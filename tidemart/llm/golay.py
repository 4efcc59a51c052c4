"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect (23, 12, 7) Golay code.

A fingerprint is split into three segments, and each decodes to the 12-bit index of its nearest
codeword. Flipping one or two bits of a segment can reach only a few other codewords. For any two
fingerprints, some pair of segments contains at most two thirds of the differing bits.

Each fingerprint is therefore indexed under one *home* key per segment pair, built from the two
codeword indices, and *probes* the keys of all codewords reachable within that flip budget. Any two
fingerprints within the Hamming distance collide: each has a probe that is a home key of the other.

Two indices give 24 bits, too few to separate billions of fingerprints. *Wide* keys add bits that
must match by the same pigeonhole argument: a segment with no flips, or else one of several parts
of the third segment. They find the same matches with more probes and far fewer false positives.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, product

import numpy as np

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
LENGTH, INDEX_BITS, CHECK_BITS = 23, 12, 11

SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))
_SEGMENT_PAIRS = ((0, 1), (1, 2), (2, 0))
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def _bit_patterns(num_bits: int, weight: int) -> np.ndarray:
    """Return all integers below ``2**num_bits`` with exactly ``weight`` bits set."""
    return np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in combinations(range(num_bits), weight)
        ]
    )


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial; zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (
            ((words >> (shift + CHECK_BITS)) & 1) * (GENERATOR_POLYNOMIAL << shift)
        )
    return words


def _errors_by_syndrome() -> np.ndarray:
    """Index the 2048 errors of up to three bits by syndrome, which is unique in a perfect code."""
    errors = np.concatenate([_bit_patterns(LENGTH, weight) for weight in range(4)])
    return errors[np.argsort(_syndromes(errors))]


_ERRORS = _errors_by_syndrome()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit word."""
    return (words ^ _ERRORS[_syndromes(words)]) >> CHECK_BITS


def _flip_budgets(max_distance: int) -> set[tuple[int, int]]:
    """Return the flip counts of the least-flipped segment pair for every distribution of flips."""
    distributions = (
        s for s in product(range(max_distance + 1), repeat=3) if sum(s) <= max_distance
    )
    return {
        min((s[i] + s[j], s[i], s[j]) for i, j in _SEGMENT_PAIRS)[1:]
        for s in distributions
    }


def _shells(max_flips: int) -> list[np.ndarray]:
    """Return, per flip count and syndrome, the index XOR deltas unreachable with fewer flips.

    The code is linear, so the deltas depend only on a word's syndrome. Rows are padded with -1.
    """
    rows = np.arange(len(_ERRORS))[:, None]
    seen = np.zeros((len(_ERRORS), 1 << INDEX_BITS), bool)
    shells = []
    for flips in range(max_flips + 1):
        deltas = np.sort(
            decode(_ERRORS[:, None] ^ _bit_patterns(len(SEGMENTS[0]), flips))
        )
        is_new = ~seen[rows, deltas] & (np.diff(deltas, prepend=-1) > 0)
        seen[rows, deltas] = True
        padded = -np.sort(-np.where(is_new, deltas, -1))
        shells.append(padded[:, : is_new.sum(axis=1).max()].astype(np.int16))
    return shells


def _mask(bits: Iterable[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def _segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [(fingerprints >> bits.start) & ((1 << len(bits)) - 1) for bits in SEGMENTS]


def _salt(fingerprints: np.ndarray, mask: np.int64) -> np.ndarray:
    """Hash the mask of bits that must match together with their values; 0 for an empty mask."""
    return (((fingerprints & mask) * _HASH_MULTIPLIER) ^ mask) * _HASH_MULTIPLIER


def _key(
    pair: int, first: np.ndarray, second: np.ndarray, salt: np.ndarray
) -> np.ndarray:
    return ((pair << 2 * INDEX_BITS) | (first << INDEX_BITS) | second) + salt


class GolayKeys:
    """Key generator for a ``max_distance``. Methods return parallel (fingerprints, keys) arrays."""

    def __init__(self, max_distance: int, wide: bool = False) -> None:
        if not 0 <= max_distance <= 6:
            raise ValueError("the distance must be from 0 to 6 bits")

        def get_exact_match_bits(pair: int, a: int, b: int) -> list[range]:
            (i, j), num_parts = _SEGMENT_PAIRS[pair], max_distance - a - b + 1
            if a and b:
                return [
                    SEGMENTS[3 - i - j][part::num_parts] for part in range(num_parts)
                ]
            return [SEGMENTS[j if a else i]]

        budgets = _flip_budgets(max_distance)
        self._shells = _shells(max(map(max, budgets)))
        self._searches = {
            (pair, _mask(bits), *shells)
            for pair, (a, b) in product(range(len(_SEGMENT_PAIRS)), budgets)
            for bits in (get_exact_match_bits(pair, a, b) if wide else [()])
            for shells in product(range(a + 1), range(b + 1))
        }

    def homes(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys under which each fingerprint is indexed."""
        indices = list(map(decode, _segments(fingerprints)))
        keys = [
            _key(
                pair,
                *(indices[segment] for segment in _SEGMENT_PAIRS[pair]),
                _salt(fingerprints, mask),
            )
            for pair, mask in sorted({search[:2] for search in self._searches})
        ]
        return np.tile(fingerprints, len(keys)), np.concatenate(keys)

    def probes(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lookup keys for neighbours within ``max_distance`` of each fingerprint."""
        segments = _segments(fingerprints)
        indices = list(map(decode, segments))
        syndromes = list(map(_syndromes, segments))
        queries, keys = [], []
        for pair, mask, a, b in sorted(self._searches):
            i, j = _SEGMENT_PAIRS[pair]
            deltas_i = self._shells[a][syndromes[i]]
            deltas_j = self._shells[b][syndromes[j]]
            row, x, y = np.nonzero(
                (deltas_i >= 0)[:, :, None] & (deltas_j >= 0)[:, None, :]
            )
            queries.append(fingerprints[row])
            probe_indices = (
                indices[i][row] ^ deltas_i[row, x],
                indices[j][row] ^ deltas_j[row, y],
            )
            keys.append(_key(pair, *probe_indices, _salt(queries[-1], mask)))
        return np.concatenate(queries), np.concatenate(keys)

"""Inputs for the toxicity model: sliding windows of words and hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemart.llm.batches import as_bytes, lengths_to_offsets, concat_ranges

# Each character is hashed with up to this many preceding characters of the same word.
CHARACTER_CONTEXT = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256))
# Latin-1, general and CJK punctuation and spaces.
_WIDE_SEPARATORS = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(29))


@dataclass(frozen=True)
class WordInputs:
    """A batch of texts with dictionary-encoded words. Word id 0 is a placeholder for blank texts.

    ``entries`` concatenates the word ids of all texts, with offsets in ``text_bounds``. Each word
    id has one hash in ``word_hashes`` and a slice of ``char_hashes`` delimited by ``char_bounds``.
    """

    entries: np.ndarray
    text_bounds: np.ndarray
    word_hashes: np.ndarray
    char_hashes: np.ndarray
    char_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordInputs:
        """Lowercase texts and tokenize on whitespace and punctuation. Texts must be non-null."""
        lowered = pc.replace_substring_regex(
            pc.utf8_lower(texts), _WIDE_SEPARATORS, " "
        )
        cleaned = [
            b"_",
            *(text.translate(_WORD_BYTES).strip() for text in as_bytes(lowered)),
        ]
        words = pc.ascii_split_whitespace(
            pa.array([text or b"_" for text in cleaned], pa.string())
        )
        encoded = words.flatten().dictionary_encode()

        # A trailing space marks the end of each word, so that suffixes get their own n-grams.
        joined_words = " ".join(encoded.dictionary.to_pylist()) + " "
        codepoints = np.frombuffer(joined_words.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        bounds = np.append(0, np.flatnonzero(codepoints == ord(" ")) + 1)
        offsets = concat_ranges(np.zeros(len(bounds) - 1, int), np.diff(bounds))
        ngrams = codepoints
        for lag in range(1, CHARACTER_CONTEXT + 1):
            ngrams = ngrams * _HASH_MULTIPLIER + np.roll(codepoints, lag) * (
                offsets >= lag
            )
        char_hashes = _mix_hashes(ngrams)
        word_hashes = np.add.reduceat(
            _mix_hashes(char_hashes + offsets.view(np.uint64)), bounds[:-1]
        )
        return cls(
            encoded.indices.to_numpy()[1:],
            lengths_to_offsets(words.value_lengths().to_numpy()[1:]),
            word_hashes.view(np.int64),
            char_hashes.view(np.int64),
            bounds,
        )

    def windows(self, length: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows over all word ids, one per column, and each text's window offsets.

        A text's last window wraps around to its start, so the model cannot learn from padding.
        """
        sizes = np.diff(self.text_bounds)
        counts = 1 + -(-np.maximum(sizes - length, 0) // stride)
        text_ids = np.repeat(np.arange(len(sizes)), counts)
        offsets = (
            stride * concat_ranges(np.zeros_like(counts), counts)
            + np.arange(length)[:, None]
        )
        return self.entries[
            self.text_bounds[text_ids] + offsets % sizes[text_ids]
        ], lengths_to_offsets(counts)

    def characters_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' indices into ``char_hashes`` and the character count of each word."""
        starts = self.char_bounds[word_ids]
        lengths = self.char_bounds[word_ids + 1] - starts
        return concat_ranges(starts, lengths), lengths

    def text_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct word and character n-gram hashes and their document frequencies."""
        hashes = []
        for word_ids in map(np.unique, np.split(self.entries, self.text_bounds[1:-1])):
            word_ids = word_ids[word_ids > 0]
            ngrams = np.sort(self.char_hashes[self.characters_of(word_ids)[0]])
            hashes += [
                self.word_hashes[word_ids],
                ngrams[np.diff(ngrams, prepend=0) != 0],
            ]
        return np.unique(np.concatenate(hashes), return_counts=True)

"""Encode texts as token ids, stored in DataFrames as packed little-endian uint32 values."""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tidemart.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    join_buffer,
    concat_ranges,
    split_buffer,
)

ID_TYPE = np.dtype("<u4")

# Maximum total size of the distinct fragments whose token ids an encoder caches.
_REMEMBERED_BYTES = 10 * 2**20
_CACHE_SLOTS = 2**22

# Tabulation hashing: a random number for each byte value at each position in a fragment.
_BYTE_HASHES = np.random.default_rng(0).integers(
    _CACHE_SLOTS, size=2**16, dtype=np.uint32
)

# The ``tokenizers`` library is fastest on texts of about this many words.
_FRAGMENTS_PER_CALL = 64


def _byte_set(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER = _byte_set(string.ascii_letters.encode())
_ENDS_WORD = _byte_set(b".,;:!?\n")
# Control characters, space, and the UTF-8 lead byte of every other whitespace character.
_MAY_BE_BLANK = _byte_set(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")


def _find_fragment_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where byte-level BPE starts a new token regardless of context.

    These are the start of a text, a space before a visible character, both sides of a line feed
    before a visible character, and word-ending punctuation or a line feed after a letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[:-1] < ord("A"))
    candidate_bytes = data[candidates]
    next_is_visible = ~_MAY_BE_BLANK.take(data[candidates + 1])
    line_feeds = candidates[(candidate_bytes == ord("\n")) & next_is_visible]
    is_boundary[candidates] = (candidate_bytes == ord(" ")) & next_is_visible
    is_boundary[line_feeds] = is_boundary[line_feeds + 1] = True
    last_positions = offsets[1:][np.diff(offsets) > 0] - 1
    is_boundary[last_positions[_MAY_BE_BLANK[data[last_positions]]]] = False
    terminators = candidates[_ENDS_WORD.take(candidate_bytes)]
    is_boundary[terminators[_LETTER[data[terminators - 1]]]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _hash_fragments(fragments: pa.Array) -> np.ndarray:
    """Hash each fragment to a slot below ``_CACHE_SLOTS``. Fragments must be non-empty."""
    data, offsets = join_buffer(fragments)
    positions = concat_ranges(np.zeros(len(fragments), int), np.diff(offsets)).astype(
        np.uint16
    )
    return np.bitwise_xor.reduceat(
        _BYTE_HASHES.take((positions << 8) | data), offsets[:-1]
    )


def _supports_fragment_encoding(config: dict) -> bool:
    """Check whether encoding fragments separately gives the same ids as encoding the whole text."""

    def is_fragment_safe(token: dict) -> bool:
        data = np.frombuffer(f"a{token['content']}a".encode(), np.uint8)
        is_single_fragment = (
            len(_find_fragment_starts(data, lengths_to_offsets([len(data)]))) == 2
        )
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return (
            is_single_fragment
            and token["content"].isascii()
            and not is_context_sensitive
        )

    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and all(map(is_fragment_safe, config["added_tokens"]))
    )


class Encoder:
    """Encodes texts as token ids, appending ``end_id`` to each.

    Most words recur, so when given ``token_bytes`` (the length of each token of a byte-level
    tokenizer), it caches ids per fragment and calls the tokenizer only on cache misses. Caching
    does not change the output.
    """

    def __init__(
        self, tokenizer_json: str, token_bytes: np.ndarray | None, end_id: int
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = token_bytes
        self._end_id = end_id
        # Each slot indexes the last fragment cached in it, initially a sentinel that never matches.
        self._known = pa.array([b""], pa.binary())
        self._known_ids = pa.array([[]], pa.large_list(pa.uint32()))
        self._known_in_slot = np.zeros(_CACHE_SLOTS, np.int32)

    @classmethod
    def of(cls, vocabulary: Broadcast) -> Encoder:
        """Get or create the encoder for a broadcast :class:`Vocabulary`.

        It is stored on the worker's copy of the broadcast, so later tasks reuse its warm cache.
        """
        worker_state = vocabulary.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = cls(*worker_state["arguments"])
        return worker_state["encoder"]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        use_fragments = self._token_bytes is not None
        ids, offsets = (
            self._by_fragment(texts) if use_fragments else self._by_text(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = list(map(self._ids, as_bytes(texts)))
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        return ids, lengths_to_offsets(list(map(len, encoded)))

    def _by_fragment(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = join_buffer(texts)
        starts = _find_fragment_starts(data, text_offsets)
        fragments = split_buffer(data, starts).dictionary_encode()
        ids_per_fragment = self._encode_distinct(fragments.dictionary).take(
            fragments.indices
        )
        id_offsets = ids_per_fragment.offsets.to_numpy()[
            np.searchsorted(starts, text_offsets)
        ]
        return ids_per_fragment.values.to_numpy(), id_offsets

    def _encode_distinct(self, fragments: pa.Array) -> pa.Array:
        """Return each fragment's token ids. A cache hit requires an exact byte match."""
        slots = _hash_fragments(fragments)
        cache_indices = self._known_in_slot[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._known.take(cache_indices), fragments)
        ).to_numpy()
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        uncached = fragments.take(misses)
        id_lookup = pa.concat_arrays([self._known_ids, self._encode_new(uncached)])
        if self._known.nbytes + uncached.nbytes <= _REMEMBERED_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                id_lookup,
            )
            self._known_in_slot[slots[misses]] = cache_indices[misses]
        return id_lookup.take(cache_indices)

    def _encode_new(self, fragments: pa.Array) -> pa.Array:
        """Encode fragments, batching those that start with a space and a visible character."""
        data, offsets = join_buffer(fragments)
        first_bytes = data[offsets[:-1]]
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        is_batchable = (first_bytes == ord(" ")) & ~_MAY_BE_BLANK[second_bytes]
        order = np.argsort(~is_batchable, kind="stable")
        n_batchable = is_batchable.sum()

        data, offsets = join_buffer(fragments.take(order))
        batch_offsets = np.append(
            offsets[:n_batchable:_FRAGMENTS_PER_CALL], offsets[n_batchable:]
        )
        ids, _ = self._by_text(split_buffer(data, batch_offsets))
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(id_offsets, ids).take(np.argsort(order))


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON file and the end-of-document token id.

    A relative ``path`` is resolved against the ``TOKENIZER_DIR`` environment variable.
    """

    path: str = "byte_bpe_50k.json"
    end_id: int = 2

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the vocabulary for :meth:`Encoder.of`, so executors do not need the file."""
        tokenizer_path = Path(os.environ.get("TOKENIZER_DIR", ""), self.path)
        tokenizer_json = tokenizer_path.read_text(encoding="utf-8")
        config = json.loads(tokenizer_json)
        token_bytes = None
        if _supports_fragment_encoding(config):
            added_tokens = {
                token["content"]: token["id"] for token in config["added_tokens"]
            }
            token_to_id = config["model"]["vocab"] | added_tokens
            # A byte-level vocabulary represents each byte as one character.
            token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
            token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        return spark.sparkContext.broadcast(
            {"arguments": (tokenizer_json, token_bytes, self.end_id)}
        )

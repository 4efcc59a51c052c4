"""Encoding, wavelet matrices, shards and packing, against the tokenizer's own output."""

import math
import os
import zlib
from collections import Counter
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, edge_case_rows, generate_prose
from tests.support import collect_dicts, collect_sorted_tuples
from tidemart.llm.jobs import packing_plan, read_table, token_shard_checksums
from tidemart.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from tidemart.llm.shards import Shard, TokenShards
from tidemart.llm.tokens import Encoder, Vocabulary
from tidemart.llm.wavelet import WaveletMatrix

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u1680\u2003\u3000.,!'a1é日🙂",
    "  ",
    "'s",
    "he",
    "<|endoftext|>",
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def expected_token_ids(text, name="byte_bpe_50k.json"):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def expected_pieces(doc_id, text, size):
    ids = expected_token_ids(text)
    ends = sorted(range(len(ids), 0, -size))
    for piece, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, piece, start, end - start, packed(ids[start:end])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_the_encoder_gives_the_ids_of_whole_texts(spark, name):
    encoder = Encoder.of(Vocabulary(name).broadcast(spark))

    @settings(max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def agree(texts):
        ids, bounds = encoder.encode(pa.array(texts))
        found = [some.tolist() for some in np.split(ids, bounds[1:-1])]
        assert found == [expected_token_ids(text, name) for text in texts]

    agree()


@pytest.mark.parametrize(
    "setting, value",
    [("_BYTE_HASHES", np.zeros(2**16, np.uint32)), ("_REMEMBERED_BYTES", 200)],
)
def test_colliding_slots_and_a_full_memory_change_no_id(
    spark, monkeypatch, setting, value
):
    monkeypatch.setattr(f"tidemart.llm.tokens.{setting}", value)
    encoder = Encoder.of(Vocabulary().broadcast(spark))
    for length in [*range(6), 2]:
        texts = list(
            map("".join, product(["\n", " ", ".", "a", "'s", "\xa0"], repeat=length))
        )
        ids, _ = encoder.encode(pa.array(texts))
        assert ids.tolist() == [
            token for text in texts for token in expected_token_ids(text)
        ]


@pytest.mark.parametrize(
    "size, symbols", [(1, 1), (512, 2), (1500, 256), (3000, 257), (20_000, 2)]
)
def test_the_matrix_answers_like_a_plain_array(size, symbols):
    tokens = (np.random.default_rng(size).integers(symbols, size=size) * 300).astype(
        "<u4"
    )
    matrix = WaveletMatrix.of(tokens)
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(size)).tolist()
        == tokens.tolist()
    )
    for token in {*tokens[:20], 7}:
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )
        assert matrix.count(token, size // 3) == (tokens[size // 3 :] == token).sum()
    with pytest.raises(IndexError):
        matrix.access(np.array([size]))


def test_a_damaged_file_is_refused():
    tokens = np.array(expected_token_ids(generate_prose("file", 4000)), "<u4")
    content = Shard(
        pa.array([1]), np.array([0, len(tokens)]), WaveletMatrix.of(tokens)
    ).to_bytes()
    assert len(content) < 2 * len(tokens)
    for damaged in (content[1:], content[:-5], content[:-9] + b"?" + content[-8:]):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            Shard.from_bytes(damaged)


def test_shards_return_every_document_and_find_its_tokens(spark, tmp_path):
    rows = [
        *((40 - n, generate_prose(n, 10 * n)) for n in range(40)),
        *edge_case_rows(),
    ]
    shards = TokenShards(spark, f"{tmp_path}/a b").write(
        documents(spark, rows), shard_tokens=999
    )
    found = collect_sorted_tuples(shards.documents(), "start", "doc_id", "ids")
    assert Counter(row[1:] for row in found) == Counter(
        (i, packed(expected_token_ids(t))) for i, t in rows
    )
    order = [-1 if doc_id is None else doc_id for _, doc_id, _ in found]
    assert order == sorted(order) and shards.manifest().count() > 10

    stream = np.frombuffer(b"".join(ids for *_, ids in found), "<u4").tolist()
    assert (
        collect_sorted_tuples(shards.tokens(500, 4000))
        == list(enumerate(stream))[500:4000]
    )
    assert collect_sorted_tuples(shards.counts([13, 2, 60_000])) == [
        (t, stream.count(t)) for t in (2, 13, 60_000)
    ]
    ends = [
        (start + len(ids) // 4 - 1, doc_id, len(ids) // 4 - 1)
        for start, doc_id, ids in found
    ]
    assert collect_sorted_tuples(shards.occurrences(2)) == ends
    assert [end + 1 for end, *_ in ends] == [
        *(start for start, *_ in found[1:]),
        len(stream),
    ]
    with pytest.raises(FileExistsError):
        shards.write(documents(spark, rows))


def test_empty_tables_give_no_shards_and_no_pieces(spark, tmp_path):
    empty = documents(spark, [])
    assert (
        TokenShards(spark, str(tmp_path / "none")).write(empty).documents().count() == 0
    )
    assert pack_documents(empty).count() == 0


def test_best_fit_worked_by_hand():
    def bins(lengths, **rules):
        return pack_best_fit(np.array(lengths), PackingConfig(tokens=10, **rules))[
            0
        ].tolist()

    assert bins([6, 7, 3]) == [0, 1, 1]
    assert bins([6, 7, 3], score="dot") == [0, 1, 0]
    assert bins([6, 7, 3], attention=50) == [0, 1, 0]
    assert bins([9, 1], attention=50) == [0, 1]
    assert bins([2, 2, 2], documents=2) == [0, 0, 2]
    assert bins([7, 4, 4, 2], weights=(1, 0, 0)) == [0, 1, 1, 1]
    assert bins([7, 4, 4, 2], weights=(0, 0, 1)) == [0, 1, 1, 0]


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_packing_keeps_every_token_and_every_limit(spark, score):
    rows = [*((n, generate_prose(n, n % 40)) for n in range(200)), *edge_case_rows()]
    rules = PackingConfig(
        tokens=64, documents=4, attention=2000, score=score, group_pieces=60
    )
    placed = pack_documents(documents(spark, rows), rules)
    expected = Counter(piece for row in rows for piece in expected_pieces(*row, 64))
    assert (
        Counter(
            collect_sorted_tuples(placed, "doc_id", "piece", "start", "length", "ids")
        )
        == expected
    )

    sequences = {
        row["sequence_id"]: row for row in collect_dicts(assemble_sequences(placed))
    }
    for lengths in (row["lengths"] for row in sequences.values()):
        assert sum(lengths) <= 64 and len(lengths) <= 4
        assert len(lengths) == 1 or sum(n**2 for n in lengths) <= 2000
    for row in collect_dicts(placed):
        assert sequences[row["sequence_id"]]["ids"][4 * row["offset"] :].startswith(
            row["ids"]
        )


def test_the_sample_corpus_is_stored_whole_and_packed_tightly(spark, sample_data):
    folder = str(sample_data / "sf0.001")
    rows = collect_sorted_tuples(
        read_table(spark, folder, "documents"), "doc_id", "text"
    )
    expected, total = [], 0
    for doc_id, text in rows:
        ids = expected_token_ids(text)
        expected.append((doc_id, total, len(ids), zlib.crc32(packed(ids))))
        total += len(ids)
    assert collect_sorted_tuples(token_shard_checksums(spark, folder)) == expected

    plan = collect_sorted_tuples(packing_plan(spark, folder))
    pieces = [
        (*p[:4], zlib.crc32(p[4])) for row in rows for p in expected_pieces(*row, 1024)
    ]
    assert [row[:5] for row in plan] == pieces
    assert len({row[5] for row in plan}) <= 1.04 * math.ceil(total / 1024)

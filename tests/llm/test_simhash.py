"""Test SimHash fingerprints, Golay keys and clustering against all-pairs comparison."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import documents, edge_case_rows, generate_prose, table
from tests.support import collect_sorted_tuples
from tidemart.llm import golay, simhash
from tidemart.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    cluster_fingerprints,
)


def to_int64(number):
    return (number + 2**63) % 2**64 - 2**63


def flip_bits(number, bits):
    return to_int64(number ^ sum(1 << bit for bit in bits))


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1)) if words else ()
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts]
    return flip_bits(
        0, [b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)]
    )


def expected_clusters(fingerprints):
    cluster_ids = {value: value for value in fingerprints}
    edges = [
        (a, b)
        for a, b in product(cluster_ids, cluster_ids)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    while any(cluster_ids[a] != cluster_ids[b] for a, b in edges):
        for a, b in edges:
            cluster_ids[a] = min(cluster_ids[a], cluster_ids[b])
    return cluster_ids


def test_decoding_corrects_up_to_three_errors():
    rng = random.Random(0)
    for _ in range(300):
        codeword = 0
        for shift in rng.sample(range(12), rng.randrange(13)):
            codeword ^= golay.GENERATOR_POLYNOMIAL << shift
        received = flip_bits(codeword, rng.sample(range(23), rng.randrange(4)))
        assert golay.decode(np.array([received]))[0] == codeword >> 11


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
@pytest.mark.parametrize("wide", [False, True])
def test_probe_keys_hit_neighbor_bucket_for_any_bit_flip_distribution(distance, wide):
    rng = random.Random(distance)
    keys = golay.GolayKeys(distance, wide)
    segments = range(22), range(22, 43), range(43, 64)
    flip_distributions = [
        s for s in product(range(distance + 1), repeat=3) if sum(s) <= distance
    ]
    for flip_counts in flip_distributions * 25:
        value = to_int64(rng.getrandbits(64))
        neighbor = flip_bits(
            value, [b for s, n in zip(segments, flip_counts) for b in rng.sample(s, n)]
        )
        probes = keys.probes(np.array([value]))[1]
        assert len(set(probes)) == len(probes)
        assert set(probes) & set(keys.homes(np.array([neighbor]))[1])


@pytest.mark.parametrize("wide_from", [0, 10**9], ids=["wide keys", "narrow keys"])
def test_chains_and_dense_clusters_stay_connected_across_blocks(
    spark, monkeypatch, wide_from
):
    monkeypatch.setattr(simhash, "WIDE_KEYS_FROM", wide_from)
    rng = random.Random(1)
    fingerprints = [
        flip_bits(-77, rng.sample(range(0, 64, 2), rng.randrange(8)))
        for _ in range(300)
    ]
    for _ in range(30):
        fingerprints.append(to_int64(rng.getrandbits(64)))
        for _ in range(8):
            fingerprints.append(
                flip_bits(
                    fingerprints[-1], rng.sample(range(64), rng.choice([4, 4, 4, 5]))
                )
            )
    df = table(
        spark, [(value,) for value in [*fingerprints, None]], fingerprint=pa.int64()
    )
    expected = sorted(
        pair for pair in expected_clusters(fingerprints).items() if pair[0] != pair[1]
    )
    assert collect_sorted_tuples(cluster_fingerprints(df, block_size=8)) == expected


def test_clusters_match_brute_force_and_deduplicate_to_one_row_each(spark):
    article = generate_prose("article", 3000)
    texts = [
        generate_prose("other", 300),
        article + " more",
        article.upper(),
        "a b",
        "A\nB",
        "a b c d e",
    ]
    rows = [*enumerate(texts), (None, article), *edge_case_rows()]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    cluster_ids = expected_clusters(fingerprints)
    doc_ids_by_cluster = {cluster_id: [] for cluster_id in cluster_ids.values()}
    for (doc_id, _), value in zip(rows, fingerprints):
        doc_ids_by_cluster[cluster_ids[value]] += [] if doc_id is None else [doc_id]
    min_doc_ids = {
        cluster_id: min(members, default=None)
        for cluster_id, members in doc_ids_by_cluster.items()
    }

    docs = documents(spark, rows)
    expected = [
        (doc_id, value, min_doc_ids[cluster_ids[value]])
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert Counter(collect_sorted_tuples(group_near_duplicates(docs))) == Counter(
        expected
    )
    assert [row[2] for row in expected[:7]] == [0, 1, 1, 3, 3, 5, 1]

    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(
        min_doc_ids.values()
    )
    assert set(deduplicated_rows) <= set(docs.collect())


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0

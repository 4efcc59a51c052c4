"""Test seed-and-extend repeat detection against a brute-force n-gram index."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import documents, edge_case_rows, generate_prose, split
from tests.support import collect_dicts, collect_sorted_tuples
from tidemart.llm.repeats import RepeatConfig, find_repeats, remove_repeats
from tidemart.session import overridden


def brute_force_repeats(rows, ngram_size):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[i:] for i in range(ngram_size))))

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for _, ngram in enumerate_ngrams(split(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split(text)
        starts = [
            i
            for i, gram in enumerate_ngrams(words)
            if doc_id is not None and first_doc_ids[gram] < doc_id
        ]
        removed_positions = {i + j for i in starts for j in range(ngram_size)}
        yield doc_id, len(removed_positions), tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def assert_matches_brute_force(spark, rows, config):
    actual = collect_dicts(find_repeats(documents(spark, rows), config))
    summary = Counter(
        (r["doc_id"], r["n_removed"], tuple(split(r["text"]))) for r in actual
    )
    assert summary == Counter(brute_force_repeats(rows, config.min_words))
    return {
        row["doc_id"]: [(s["start"], s["end"]) for s in row["spans"]] for row in actual
    }


@pytest.mark.parametrize("broadcast_bytes", [10**6, -1], ids=["broadcast", "shuffled"])
def test_removes_repeated_passages_at_exact_boundaries(spark, broadcast_bytes):
    a = split(generate_prose("a", 200))
    b = split(generate_prose("b", 200))
    texts = [
        a,
        ["x", *a[10:59], "x"],
        ["y", *a[10:60], "y"],
        [*b[:20], *a[100:130], *b[20:40]],
        ["z", *b[5:20], *a[100:130], *b[20:30], "z"],
        [*a[:99], "edited", *a[100:]],
        b[100:] * 2,
    ]
    rows = [*enumerate(map(" ".join, texts)), (7, "\t\n".join(a)), (None, " ".join(a))]
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes)}
    ):
        spans = assert_matches_brute_force(
            spark, [*rows, *edge_case_rows(), *edge_case_rows(9100)], RepeatConfig()
        )
    expected = [[], [], [(1, 51)], [], [(1, 56)], [(0, 99), (100, 200)], [], [(0, 200)]]
    assert [spans[doc_id] for doc_id in range(8)] == expected


@pytest.mark.parametrize(
    "rules", [RepeatConfig(11, 3), RepeatConfig(12, 1), RepeatConfig(10, 10)]
)
def test_handles_two_word_vocabulary_with_shared_anchors(spark, rules):
    rng = random.Random(rules.seed_words)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(80)]
    rows = [(rng.randrange(60), text) for text in [*texts, "a " * 40, "a " * 30]]
    assert_matches_brute_force(spark, rows, rules)


def test_removal_preserves_whitespace_and_schema_and_drops_emptied_rows(spark):
    rows = [(1, "a b c"), (2, " x\ty\na b c z\n"), (3, "a  b c"), (4, ""), (5, None)]
    docs = documents(spark, rows).selectExpr("*", "length(text) AS n_chars")
    result_df = remove_repeats(docs, RepeatConfig(3, 2))
    assert result_df.dtypes == docs.dtypes
    expected = [(1, "a b c", 5), (2, " x\ty\nz\n", 7), (4, "", 0), (5, None, None)]
    assert collect_sorted_tuples(result_df, "doc_id", "text", "n_chars") == expected


@pytest.mark.parametrize("rows", [[], [(1, "")], [(1, "too short")]])
def test_handles_input_without_ngrams(spark, rows):
    assert_matches_brute_force(spark, rows, RepeatConfig())

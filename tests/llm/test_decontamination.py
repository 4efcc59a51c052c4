"""Test benchmark contamination detection against a brute-force n-gram search."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import documents, edge_case_rows, generate_prose, split, table
from tests.support import collect_sorted_tuples
from tidemart.llm import decontamination
from tidemart.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

QUESTION = generate_prose("question", 25)
ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, QUESTION.upper()),
    (3, "Short Item"),
    (4, "ÉÉ"),
    (None, "nameless item"),
    (5, None),
    (6, "?!"),
]
ROWS = [
    (1, f"{generate_prose(1, 30)} {QUESTION} {generate_prose(2, 30)} {QUESTION}"),
    (2, "_".join(split(QUESTION)[3:13]).swapcase()),
    (3, " ".join(split(QUESTION)[3:12])),
    (4, "short, item short"),
    (5, "éé shorter item"),
    (6, "ÉÉ nameless item"),
    *edge_case_rows(),
]


def make_benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def normalized_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def search(text):
    words = normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, normalized_words(item)) for item_id, item in ITEMS):
        size = min(len(item), 10)
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        ",".join(sorted(map(str, matched_ids - {None}))),
    )


def contamination_report(spark, **options):
    result_df = find_contamination(
        documents(spark, ROWS), make_benchmark(spark, ITEMS), **options
    )
    return Counter(
        collect_sorted_tuples(
            result_df, "doc_id", "n_words", "n_hit", "array_join(items, ',')"
        )
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 1200])
def test_hits_match_brute_force_in_single_or_multiple_passes(spark, broadcast_bytes):
    expected = Counter((doc_id, *search(text)) for doc_id, text in ROWS)
    assert contamination_report(spark, broadcast_bytes=broadcast_bytes) == expected


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    def hash_by_length(words):
        return decontamination.F.expr(f"transform({words}, word -> length(word))")

    monkeypatch.setattr(decontamination, "_word_hashes", hash_by_length)
    assert contamination_report(spark) == Counter(
        (doc_id, *search(text)) for doc_id, text in ROWS
    )


def test_removes_contaminated_documents_or_spans(spark):
    rows = [(1, "- Keep: SHORT item!\nThis, too."), (2, "Clean."), (3, None)]
    docs = documents(spark, rows).selectExpr("*", "length(text) AS n_chars")
    benchmark_df = make_benchmark(spark, ITEMS)
    clean_rows = drop_contaminated(docs, benchmark_df).collect()
    assert Counter(clean_rows) == Counter(docs.filter("doc_id > 1").collect())
    cleaned_df = remove_contaminated_spans(docs, benchmark_df)
    assert cleaned_df.dtypes == docs.dtypes
    expected = [(None, None), ("- Keep: This, too.", 18), ("Clean.", 6)]
    assert collect_sorted_tuples(cleaned_df, "text", "n_chars") == expected


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), make_benchmark(spark, ITEMS)).count()
        == 0
    )
    assert drop_contaminated(
        documents(spark, ROWS), make_benchmark(spark, [])
    ).count() == len(ROWS)

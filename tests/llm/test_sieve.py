"""Test the join prefilter that avoids shuffling documents with no findings."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

from tests.llm.corpora import documents, edge_case_rows
from tidemart.llm import frames
from tidemart.llm.frames import nest_documents, document_key, join_findings
from tidemart.llm.sieve import sieve
from tidemart.storage.scratch import materialize


def test_false_positive_rate_is_low(spark):
    candidates_df, unmatched_df = sieve(
        spark.range(100_000), spark.range(0, 100_000, 10), "id"
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert 10_000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 10_500


def test_saturated_filter_has_more_false_positives_but_no_false_negatives(spark):
    candidates_df, unmatched_df = sieve(
        spark.range(40_000), spark.range(20_000), "id", filter_bytes=1
    )
    assert unmatched_df.filter("id < 20000").isEmpty()
    assert 30_000 < candidates_df.count() == 40_000 - unmatched_df.count()


def test_handles_null_keys_and_conflicting_column_names(spark):
    df = spark.range(3).selectExpr(
        "nullif(id, 0) AS bit", "id AS block", "id AS bitmap"
    )
    candidates_df, unmatched_df = sieve(
        df, materialize(df.filter("block < 2"), "wanted"), "bit"
    )
    assert sorted(row.block for row in candidates_df.collect()) == [0, 1]
    assert unmatched_df.collect() == [(2, 2, 2)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("suspect_all", [False, True])
def test_join_findings_matches_plain_join(spark, monkeypatch, how, suspect_all):
    if suspect_all:
        monkeypatch.setattr(frames, "sieve", lambda df, *_: (df, df.limit(0)))
    docs = documents(spark, edge_case_rows())
    subset_df = docs.filter("doc_id IS NULL OR doc_id % 2 = 0").select(
        document_key(), length("text")
    )
    findings_df = materialize(subset_df.distinct().toDF("key", "size"), "findings")
    expected_df = nest_documents(docs).join(findings_df, "key", how)
    assert Counter(join_findings(docs, findings_df, how).collect()) == Counter(
        expected_df.collect()
    )

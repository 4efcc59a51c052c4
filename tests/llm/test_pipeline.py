"""Test that each corpus pipeline stage removes only the content it targets."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import documents, edge_case_rows, generate_prose, table
from tests.support import collect_sorted_tuples
from tidemart.storage.scratch import materialize

QUESTION = generate_prose("question", 20)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = table(spark, [(1, QUESTION)], item_id=pa.int64(), text=pa.string())
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, folder):
    passage = generate_prose("passage", 60)
    unique_text = generate_prose("own", 200)
    input_rows = [
        (1, f"{generate_prose('first', 200)} {passage}"),
        (2, generate_prose("junk", 200).replace(" ", "### ")),
        (3, f"{generate_prose('first', 200)}\n{passage}"),
        (4, f"{passage} {unique_text}"),
        (5, f"{generate_prose('leak', 200)} {QUESTION}"),
    ]
    docs = documents(spark, [*input_rows, *edge_case_rows()])
    df, ids_by_stage = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, folder), name)
        assert df.dtypes == docs.dtypes
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")
        ]

    edge_case_ids = [9005, 9010, 9010]
    assert ids_by_stage == {
        "quality_rules": [None, 1, 3, 4, 5, *edge_case_ids, 9010],
        "near_duplicates": [None, 1, 4, 5, *edge_case_ids],
        "repeated_passages": [None, 1, 4, 5, *edge_case_ids],
        "decontamination": [None, 1, 4, *edge_case_ids],
    }
    assert collect_sorted_tuples(df.filter("doc_id < 9"), "doc_id", "text") == [
        input_rows[0],
        (4, unique_text),
    ]
    first_chunks_df = corpus_pipeline.packing(spark, df, folder).filter("piece = 0")
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(first_chunks_df, "doc_id")
    ] == ids_by_stage["decontamination"]


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0

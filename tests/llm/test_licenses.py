"""Test that license detection tolerates formatting changes but not wording changes."""

import hashlib
import textwrap

from tests.llm.corpora import documents, edge_case_rows, generate_prose
from tests.support import collect_dicts, get_executed_plan, collect_sorted_tuples
from tidemart.llm.jobs import license_matches, read_table
from tidemart.llm.license_texts import ALL_RIGHTS_RESERVED, FULL_TEXTS, MIT
from tidemart.llm.licenses import load_builtin_licenses, read_licenses, scan_licenses


def test_each_builtin_license_matches_itself(spark):
    builtin_df = load_builtin_licenses(spark).selectExpr(
        "xxhash64(license_id) AS doc_id", "text"
    )
    assert (
        scan_licenses(builtin_df)
        .filter("NOT doc_id <=> xxhash64(license_id)")
        .isEmpty()
    )


def test_matching_ignores_formatting_but_not_wording(spark):
    bsd = FULL_TEXTS["BSD-3-Clause"].replace("copyright holder", "copyright\nowner")
    cases = [
        (f"The MIT Licence\n\nCopyright (c) 2020 Nobody\n© Someone\n{MIT}", "MIT"),
        (
            textwrap.indent(textwrap.fill(MIT.upper(), 30), " * ").replace(
                "\n", "\r\n"
            ),
            "MIT",
        ),
        (
            MIT.replace("sublicense", "sub-licence")
            .replace(" and ", " & ")
            .replace('"', "“"),
            "MIT",
        ),
        (
            f"# Copyright 1999 A\n# All rights reserved.\n{bsd.replace('2.', '(b)')}",
            "BSD-3-Clause",
        ),
        (MIT + "It may not be sold.", None),
        (MIT.replace("without restriction", "with restriction"), None),
        (MIT[:-60], None),
    ]
    docs = documents(spark, enumerate(text for text, _ in cases))
    expected = list(enumerate(license_id for _, license_id in cases))
    assert (
        collect_sorted_tuples(scan_licenses(docs), "doc_id", "license_id") == expected
    )


def test_notices_must_match_entire_line(spark):
    body = generate_prose("article", 80)
    texts = [
        f"{body}\nreleased under the MIT licence\n{body}\nAll Rights Reserved!",
        f"{body}\nIt is not released under the MIT License.",
    ]
    result_df = scan_licenses(documents(spark, enumerate(texts)))
    expected = [(0, None, [ALL_RIGHTS_RESERVED, "MIT"]), (1, None, [])]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "license_id", "notices") == expected
    )


def test_reads_license_catalog_from_files(spark, tmp_path):
    for name, text in {
        "B.txt": "Do as you like.",
        "A": "do as you LIKE",
        "Blank": "--",
    }.items():
        (tmp_path / name).write_text(text)
    docs = documents(spark, [(1, "Do, as you like!"), (2, "")])
    result_df = scan_licenses(docs, read_licenses(spark, str(tmp_path)))
    digests = [hashlib.sha256(text).hexdigest() for text in (b"do as you like", b"")]
    assert collect_sorted_tuples(result_df, *result_df.columns[:3]) == [
        (1, digests[0], "A"),
        (2, digests[1], None),
    ]


def test_edge_cases_and_empty_tables_have_no_matches(spark):
    actual = collect_sorted_tuples(
        scan_licenses(documents(spark, edge_case_rows())), "license_id", "notices"
    )
    assert actual == [(None, [])] * len(set(edge_case_rows()))
    assert (
        scan_licenses(
            documents(spark, []), load_builtin_licenses(spark).limit(0)
        ).count()
        == 0
    )


def test_detects_sample_notices_without_python_udfs(spark, sample_data):
    sf_dir = str(sample_data / "sf0.01")
    result_df = license_matches(spark, sf_dir)
    doc_rows = collect_dicts(read_table(spark, sf_dir, "documents"))
    notice = "Released under the MIT License."
    expected = {row["doc_id"] for row in doc_rows if notice in row["text"].split("\n")}
    assert expected and expected <= {
        r["doc_id"] for r in collect_dicts(result_df) if "MIT" in r["notices"]
    }
    assert "BroadcastHashJoin" in get_executed_plan(
        result_df
    ) and "Python" not in get_executed_plan(result_df)

"""Test quality metrics against a Python reference, and filtering of prose and low-quality text."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import documents, edge_case_rows, generate_prose, split
from tests.support import collect_dicts, get_executed_plan, collect_sorted_tuples
from tidemart.llm.jobs import quality_verdicts, read_table
from tidemart.llm.quality import (
    QualityThresholds,
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
    fit_language_profiles,
)


def expected_base_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_match_python_reference(spark):
    repeated_text = generate_prose("half", 15)
    texts = [
        "a a a",
        "a a a a",
        "a b c d a b c",
        "x\n \nx\n \nx \n<#>",
        f"{repeated_text} {generate_prose('middle', 30)} {repeated_text}",
        f"{repeated_text} {generate_prose('middle', 29)} {repeated_text}",
        *(generate_prose(n, n) for n in (49, 50, 400)),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    quality_df = evaluate_quality(documents(spark, rows))
    expected = Counter((doc_id, *expected_base_counts(text)) for doc_id, text in rows)
    assert (
        Counter(collect_sorted_tuples(quality_df, *quality_df.columns[:7])) == expected
    )
    assert quality_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    actual = (
        spark.range(1)
        .select(*(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs))
        .first()
    )
    assert list(actual) == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_keeps_prose_and_drops_low_quality_text(spark):
    words = split(generate_prose("junk", 600))
    low_quality_texts = [
        " ".join(f"{word}$$$" for word in words),
        " ".join(word.upper() for word in words),
        " ".join(str(number**3) for number in range(600)),
        " ".join(word for word in words if len(word) > 4),
    ]
    langs = ["en", "fr", "de", "es"]
    docs = documents(
        spark,
        enumerate(
            [*(generate_prose(lang, 300, lang) for lang in langs), *low_quality_texts]
        ),
    )
    accepted_df = evaluate_quality(docs).filter("kept")
    assert collect_sorted_tuples(accepted_df, "doc_id", "nearest_lang") == list(
        enumerate(langs)
    )
    assert Counter(drop_low_quality(docs).collect()) == Counter(
        docs.filter("doc_id < 4").collect()
    )


def test_skips_word_distribution_check_for_short_text(spark):
    rare_words = [word for word in split(generate_prose("rare", 900)) if len(word) > 5]
    docs = documents(
        spark, [(1, " ".join(rare_words[:99])), (2, " ".join(rare_words[:100]))]
    )
    thresholds = QualityThresholds(max_word_distance=0.1)
    assert collect_sorted_tuples(
        evaluate_quality(docs, thresholds), "doc_id", "kept"
    ) == [(1, True), (2, False)]


def test_fitted_profile_accepts_new_language(spark):
    cyrillic = str.maketrans("abcdefghilmnorstuwy", "абцдефгхилмнорстувы")
    texts = [generate_prose(n, 500).lower().translate(cyrillic) for n in range(8)]
    docs = documents(spark, [*enumerate(texts), (8, None)]).withColumn(
        "lang", lit("xx")
    )
    profiles = fit_language_profiles(docs.filter("doc_id > 1"), ["xx", "absent"])
    assert [profile.words[0] for profile in profiles] == ["тхе"]
    assert drop_low_quality(docs).count() == 0
    assert drop_low_quality(docs, QualityThresholds(profiles)).count() == 8


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0


def test_quality_verdicts_agree_with_labels(spark, sample_data):
    sf_dir = str(sample_data / "sf0.01")
    quality_df = quality_verdicts(spark, sf_dir).filter("NOT base_failed")
    rows = collect_dicts(quality_df.join(read_table(spark, sf_dir, "labels"), "doc_id"))
    assert sum(row["kept"] == bool(row["quality"]) for row in rows) >= 0.97 * len(rows)


def test_filter_tokenizes_once_without_shuffle(spark, sample_data):
    plan = get_executed_plan(
        drop_low_quality(read_table(spark, str(sample_data / "sf0.001"), "documents"))
    )
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan and "Python" not in plan

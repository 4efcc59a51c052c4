"""Filter out text whose character and word distributions match no known language.

Each document gets two histograms: one of character classes, and one of a language's most common
words plus a bin for all other words. Both are compared with language profiles by Jensen-Shannon
distance. Scoring uses only built-in, row-level expressions, so there is no shuffle or skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    array_remove,
    array_size,
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    map_from_entries,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from tidemart.llm.frames import doc_id, with_columns_evaluated_once, literal_rows
from tidemart.llm.languages import CHARACTER_CLASSES, PROFILES, LanguageProfile
from tidemart.llm.text import (
    WHITESPACE,
    let,
    merge_spans,
    sanitize_text,
    span,
    count_span_words,
    split_words,
)

_PROFILE_FIELDS = "lang: string, class_shares: array<double>, words: array<string>, word_shares: array<double>"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` percent
    in repeated trigrams. A distance threshold applies only when the text is long enough for a
    meaningful histogram, and is relaxed to allow for the sampling noise expected at that length.
    """

    profiles: Sequence[LanguageProfile] = PROFILES
    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    min_chars_for_classes: int = 200
    max_word_distance: float = 0.3
    min_words_for_words: int = 100


def jensen_shannon_distance(observed: Column, expected: Column) -> Column:
    """Compute the distance between two histograms that each sum to 1: 0 if equal, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(observed, expected, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return sqrt(greatest(_array_sum(terms) / 2, lit(0.0)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _append_remainder_bin(shares: Column) -> Column:
    return let(shares, lambda s: array_append(s, greatest(1 - _array_sum(s), lit(0.0))))


def _with_class_counts(texts: DataFrame) -> DataFrame:
    """Add ``class_counts`` and ``symbols``, stripping each class in turn to shorten later scans."""
    text_cols = ["text"]
    for class_name, pattern in CHARACTER_CLASSES.items():
        stripped = regexp_replace(text_cols[-1], f"[{pattern}]+", "")
        text_cols.append(f"after_{class_name}")
        texts = texts.withColumn(text_cols[-1], stripped)
    sizes = array(*map(length, text_cols))
    counts = let(
        sizes, lambda s: transform(s, lambda n, i: n - zeroifnull(get(s, i + 1)))
    )
    return texts.withColumns({"class_counts": counts, "symbols": col(text_cols[-1])})


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = F.size(words) - 2
    shifted_words = [
        F.slice(words, i + 1, n_trigrams).alias(name) for i, name in enumerate("abc")
    ]
    trigrams = arrays_zip(*shifted_words, sequence(lit(0), n_trigrams - 1).alias("at"))
    return when(n_trigrams >= 2, sort_array(trigrams))


def _count_repeated_words(trigrams: Column) -> Column:
    def matches_previous(i: Column) -> Column:
        curr, prev = trigrams[i], trigrams[i - 1]
        return (
            (curr["c"] == prev["c"])
            & (curr["b"] == prev["b"])
            & (curr["a"] == prev["a"])
        )

    duplicate_indices = F.filter(
        sequence(lit(1), array_size(trigrams) - 1), matches_previous
    )
    starts = flatten(
        transform(duplicate_indices, lambda i: F.slice(trigrams, i, 2)["at"])
    )
    return count_span_words(
        let(transform(starts, lambda start: span(start, start + 3)), merge_spans)
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(array_distinct(lines))
    )


def _count_common_words(words: Column, profiles: Sequence[LanguageProfile]) -> Column:
    """Map each profile word found in ``words`` to its count, including capitalized occurrences."""
    forms = {
        form for p in profiles for word in p.words for form in (word, word.capitalize())
    }
    common_words = F.filter(words, lambda word: word.isin(sorted(forms)))

    def count_occurrences(matches: Column) -> Column:
        def build_entry(word: Column) -> Column:
            return struct(word, F.size(matches) - F.size(array_remove(matches, word)))

        return map_from_entries(transform(array_distinct(matches), build_entry))

    return let(transform(common_words, lambda word: lower(word)), count_occurrences)


def _is_within_threshold(
    distance: Column, threshold: float, n_bins: Column, size: Column, min_size: int
) -> Column:
    """Check that ``distance`` is within the noise-adjusted threshold or the sample is too small."""
    # Sampling noise gives a divergence of about (n_bins - 1) / (8 * ln(2) * size) bits; allow twice that.
    tolerance = (n_bins - 1) / (4 * math.log(2) * greatest(size, lit(1)))
    return (size < min_size) | (distance <= sqrt(threshold**2 + tolerance))


def _nearest_profile(profiles: Sequence[LanguageProfile]) -> Column:
    """Return a struct of the smallest ``word_distance`` and the corresponding ``profile``."""
    n_words = greatest("n_words", lit(1))

    def score_profile(profile: Column) -> Column:
        shares = transform(
            profile["words"],
            lambda w: zeroifnull(try_element_at("word_counts", w)) / n_words,
        )
        distance = jensen_shannon_distance(
            _append_remainder_bin(shares), _append_remainder_bin(profile["word_shares"])
        )
        return struct(distance.alias("word_distance"), profile.alias("profile"))

    candidates = literal_rows(
        [asdict(profile) for profile in profiles], _PROFILE_FIELDS
    )
    return array_min(transform(candidates, score_profile))


def _with_quality_metrics(texts: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Add all quality metrics and pass/fail flags. The ``text`` column must not contain nulls."""
    if not thresholds.profiles:
        raise ValueError("at least one language profile is needed")
    text, words = col("text"), col("words")
    n_spaces = col("class_counts")[list(CHARACTER_CLASSES).index("space")]
    tokenized = _with_class_counts(texts).withColumn("words", split_words(text))
    metrics = with_columns_evaluated_once(
        tokenized.withColumn("windows", _sorted_trigrams(words)),
        n_chars=length(text),
        n_words=F.size(words).cast("long"),
        word_chars=(length(text) - n_spaces).cast("long"),
        n_symbols=length(regexp_replace("symbols", "[^#*$%&|<>]+", "")).cast("long"),
        n_dup_lines=_count_duplicate_lines(text).cast("long"),
        n_repeat_words=_count_repeated_words(col("windows")),
        word_counts=_count_common_words(words, thresholds.profiles),
    )
    n_chars = col("n_chars")
    n_words = col("n_words")
    profile = col("nearest.profile")
    class_shares = transform("class_counts", lambda n: n / greatest(n_chars, lit(1)))
    scored = with_columns_evaluated_once(
        with_columns_evaluated_once(
            metrics, nearest=_nearest_profile(thresholds.profiles)
        ),
        nearest_lang=when(n_words > 0, profile["lang"]),
        word_distance=when(n_words > 0, col("nearest.word_distance")),
        class_distance=when(
            n_words > 0, jensen_shannon_distance(class_shares, profile["class_shares"])
        ),
    )
    passes_class_check = _is_within_threshold(
        col("class_distance"),
        thresholds.max_class_distance,
        F.size("class_counts"),
        n_chars,
        thresholds.min_chars_for_classes,
    )
    passes_word_check = _is_within_threshold(
        col("word_distance"),
        thresholds.max_word_distance,
        F.size(profile["words"]) + 1,
        n_words,
        thresholds.min_words_for_words,
    )
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    passes_filter = (
        (n_words > 0) & ~base_failed & passes_class_check & passes_word_check
    )
    return scored.withColumns({"base_failed": base_failed, "kept": passes_filter})


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the counts, both profile distances and a ``kept`` flag for each input row.

    Rows are evaluated independently on text alone; other columns, including any declared language,
    are ignored. A null or blank text has zero counts and null distances, and is rejected. Long
    texts are not truncated. Ties between profiles are broken by language name. A long text in a
    language that has no profile is rejected; see :func:`fit_language_profiles`.
    """
    evaluated = _with_quality_metrics(
        docs.select(doc_id(), sanitize_text("text").alias("text")), thresholds
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "nearest_lang",
        "class_distance",
        "word_distance",
    )


def drop_low_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all input columns unchanged."""
    texts = docs.select(struct("*").alias("row"), sanitize_text("text").alias("text"))
    return _with_quality_metrics(texts, thresholds).filter("kept").select("row.*")


def fit_language_profiles(
    trusted_docs: DataFrame, langs: Sequence[str], n_words: int = 20
) -> list[LanguageProfile]:
    """Fit a profile for each of ``langs`` from all its (lang, text) rows in ``trusted_docs``.

    Languages with no words are skipped. Ties in word frequency are broken alphabetically.
    """
    texts = trusted_docs.filter(col("lang").isin(*langs)).select(
        "lang", sanitize_text("text").alias("text")
    )
    class_indices = range(len(CHARACTER_CLASSES) + 1)
    totals = (
        _with_class_counts(texts)
        .groupBy("lang")
        .agg(
            array(*(F.sum(col("class_counts")[i]) for i in class_indices)).alias(
                "classes"
            ),
            F.sum(F.size(split_words(col("text")))).alias("size"),
        )
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    top_words = (
        texts.select("lang", explode(split_words(lower("text"))).alias("word"))
        .filter(col("word").rlike(r"^[\p{L}\p{M}]+$"))
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= n_words)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "word", "count"))).alias("leading"))
    )
    return [
        LanguageProfile(
            row["lang"],
            tuple(count / sum(row["classes"]) for count in row["classes"]),
            tuple(entry["word"] for entry in row["leading"]),
            tuple(entry["count"] / row["size"] for entry in row["leading"]),
        )
        for row in totals.join(top_words, "lang").orderBy("lang").collect()
    ]

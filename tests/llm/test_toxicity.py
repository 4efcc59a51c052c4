"""Tests for the toxicity model's gradients, input windows and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, edge_case_rows, generate_prose, split, table
from tests.support import collect_dicts, collect_sorted_tuples
from tidemart.llm import gru
from tidemart.llm.jobs import read_table, toxicity_scores
from tidemart.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from tidemart.llm.word_inputs import WordInputs

# Made-up insults.
INSULTS = ["zorkface", "zorkhead", "zorkfacedly", "quuxwit"]


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def with_insults(text, seed, count=2):
    rng, words = random.Random(seed), split(text)
    for _ in range(count):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        with_insults(generate_prose(n, 90), n) if n % 5 == 0 else generate_prose(n, 90)
        for n in range(200)
    ]
    label_rows = [
        *((n, int(n % 5 == 0)) for n in range(200)),
        (0, 0),
        (None, 1),
        (1, None),
        (9000, 0),
    ]
    docs_df = documents(spark, [*enumerate(texts), *edge_case_rows()])
    return train_toxicity(docs_df, labels(spark, label_rows), TrainingConfig(steps=80))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {name: w.astype(float) for name, w in gru.init_weights(3, 2, rng).items()}
    windows = rng.normal(size=(5, 3, 4))
    upstream = rng.normal(size=4)
    gradients, d_windows = gru.forward(weights, windows)[1](upstream)

    def loss():
        return gru.forward(weights, windows)[0] @ upstream

    for values, gradient in [
        *((weights[n], gradients[n]) for n in weights),
        (windows, d_windows),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = loss()
            values[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
            values[index] -= 1e-7


def test_windows_overlap_and_cover_every_word():
    inputs = WordInputs.of(pa.array(["a b, C—d e f", "", "c A"]))
    windows, offsets = inputs.windows(3, 2)
    assert windows.T.tolist() == [[1, 2, 3], [3, 4, 5], [5, 6, 1], [0, 0, 0], [3, 1, 3]]
    assert offsets.tolist() == [0, 3, 4, 5]


def test_detects_insults_at_any_position_and_with_unseen_spelling(model):
    long_text = generate_prose("unseen", 20_000)
    toxic_texts = [
        f"QUUXWIT! {long_text}",
        f"{long_text} zorkhead",
        with_insults(long_text, 1, 1),
        "You zorkfaces.",
    ]
    assert model.scores(pa.array(toxic_texts)).min() > 0.5
    assert (
        model.scores(pa.array([long_text, "", generate_prose("short", 5)])).max() < 0.1
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = edge_case_rows()
    expected = sorted(model.scores(pa.array([text or ""]))[0] for _, text in rows)
    actual = collect_sorted_tuples(
        score_toxicity(documents(spark, rows), model), "score"
    )
    assert [score for (score,) in actual] == pytest.approx(expected, rel=1e-3)
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "marks, score", [([], 0.1), ([(1, 0)], 0.05), ([(1, 1)], 0.55)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, marks, score):
    constant_model = train_toxicity(
        documents(spark, [(1, "a b")]), labels(spark, marks)
    )
    assert constant_model.scores(pa.array(["a b", ""])) == pytest.approx([score, 0])


def test_precision_and_recall_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).filter("held_out")
    rows = collect_dicts(
        scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    true_positives = sum(row["predicted"] * row["toxic"] for row in rows)
    assert true_positives >= 0.9 * sum(row["toxic"] for row in rows)
    assert true_positives >= 0.9 * sum(row["predicted"] for row in rows)

"""Score documents for toxicity with a small bidirectional GRU.

Each word is represented by its word embedding, its mean character embedding, and *evidence*
features: target encodings of how strongly it is associated with toxic documents. These let the
model learn from a few hundred labels, where embeddings alone would need many thousands. The
network scores all overlapping windows of a text. The document score blends the highest window
logit with the highest one elsewhere in the text, using learned weights that discount an isolated
word if the labels show it to be unreliable.

Spark computes the evidence and scores the corpus. The weights are fitted in NumPy on a bounded
sample; see :class:`TrainingConfig`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from tidemart.llm import gru
from tidemart.llm.batches import lengths_to_offsets, slice_batches
from tidemart.llm.frames import doc_id
from tidemart.llm.text import let, sanitize_text, split_words
from tidemart.llm.word_inputs import WordInputs
from tidemart.storage.scratch import materialize

WINDOW_WORDS, STRIDE_WORDS = 32, 24
EMBEDDING_SIZE, HIDDEN_SIZE = 4, 8
_NUM_FEATURES = 2 * EMBEDDING_SIZE + 3
_EVIDENCE_SCALE = 4.0
_WINDOW_BATCH_SIZE = 512

# Texts sampled per class in each step, and windows per text (highest-evidence plus random ones).
_TEXTS_PER_STEP, _WINDOWS_PER_TEXT = 32, 3
_SOFTMAX_SHARPNESS = 3.0
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.0005
# Embedding noise keeps the network from memorizing mislabelled texts.
_EMBEDDING_NOISE = 0.2
_BLEND_REGULARIZATION = np.array([3.0, 3.0, 0.1])


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings and sample size limits; all other work scales with the corpus.

    Evidence is computed from at most ``documents_per_class`` labelled ids per class, sampled by
    hash. ``vocabulary`` caps the number of words and character n-grams, ranked by evidence and then
    frequency. The weights are fitted on up to ``characters_per_class`` characters of those texts.
    """

    documents_per_class: int = 6_000
    characters_per_class: int = 3_000_000
    vocabulary: int = 16_384
    steps: int = 200
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    Row ``i`` of ``evidence`` and ``embeddings`` corresponds to ``hashes[i]``; the last row is for
    out-of-vocabulary hashes. ``blend`` holds the coefficients of the two peak logits and a bias.
    """

    hashes: np.ndarray
    evidence: np.ndarray
    embeddings: np.ndarray
    weights: gru.Weights
    blend: np.ndarray

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        indices = pc.index_in(pa.array(hashes), pa.array(self.hashes))
        return indices.fill_null(len(self.hashes)).to_numpy()

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        featurizer = _Featurizer(self, texts, self.evidence)
        has_words = featurizer.windows[0, featurizer.window_bounds[:-1]] > 0
        return gru.sigmoid(featurizer.peaks(self.weights) @ self.blend) * has_words


class _Featurizer:
    """Converts the words in a batch of texts to model input vectors."""

    def __init__(
        self, model: ToxicityModel, texts: pa.Array, evidence: np.ndarray
    ) -> None:
        self._embeddings = model.embeddings
        self._evidence = evidence
        self._inputs = WordInputs.of(texts)
        self._char_rows = model.rows_of(self._inputs.char_hashes)
        self.word_rows = model.rows_of(self._inputs.word_hashes)
        self.windows, self.window_bounds = self._inputs.windows(
            WINDOW_WORDS, STRIDE_WORDS
        )

    def _rows(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        char_indices, lengths = self._inputs.characters_of(word_ids)
        return self.word_rows[word_ids], self._char_rows[char_indices], lengths

    def vectors(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's embedding, mean character embedding and three evidence features."""
        unique_ids, inverse = np.unique(word_ids, return_inverse=True)
        word_rows, char_rows, lengths = self._rows(unique_ids)
        starts = lengths_to_offsets(lengths)[:-1]
        char_evidence = self._evidence[char_rows]
        char_features = [
            *(column[char_rows] for column in self._embeddings.T),
            char_evidence,
        ]
        columns = [
            self._embeddings.take(word_rows, axis=0),
            *(np.add.reduceat(values, starts) / lengths for values in char_features),
            np.maximum.reduceat(char_evidence, starts),
            self._evidence[word_rows],
        ]
        return np.column_stack(columns).astype(np.float32)[inverse]

    def embedding_gradient(
        self, word_ids: np.ndarray, d_vectors: np.ndarray
    ) -> np.ndarray:
        unique_ids, inverse = np.unique(word_ids, return_inverse=True)
        word_rows, char_rows, lengths = self._rows(unique_ids)
        d_vectors = np.column_stack([np.bincount(inverse, d) for d in d_vectors.T])
        d_chars = d_vectors[:, EMBEDDING_SIZE : 2 * EMBEDDING_SIZE] / lengths[:, None]
        d_rows = np.vstack(
            [d_vectors[:, :EMBEDDING_SIZE], np.repeat(d_chars, lengths, axis=0)]
        )
        rows = np.concatenate([word_rows, char_rows])
        return np.column_stack(
            [np.bincount(rows, d, len(self._embeddings)) for d in d_rows.T]
        )

    def peaks(self, weights: gru.Weights) -> np.ndarray:
        """Return each text's top logit, the top logit of non-adjacent windows, and a bias of 1."""
        vectors = self.vectors(np.arange(len(self.word_rows)))
        splits = range(_WINDOW_BATCH_SIZE, self.windows.shape[1], _WINDOW_BATCH_SIZE)
        batches = (
            vectors.take(ids, axis=0) for ids in np.split(self.windows, splits, axis=1)
        )
        logits = np.concatenate(
            [gru.forward(weights, b.swapaxes(1, 2))[0] for b in batches]
        )

        def find_peaks(text_logits: np.ndarray) -> tuple[float, float, int]:
            rotated = np.roll(text_logits, -text_logits.argmax())
            return (
                rotated[0],
                rotated[2:-1].max() if len(rotated) > 3 else rotated[0],
                1,
            )

        return np.array(
            list(map(find_peaks, np.split(logits, self.window_bounds[1:-1]))), float
        )

    def likeliest_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and evidence of each text's highest-evidence word."""
        evidence = self.vectors(np.arange(len(self.word_rows)))[
            :, 2 * EMBEDDING_SIZE :
        ].sum(axis=1)
        by_text = np.split(evidence[self.windows].max(axis=0), self.window_bounds[1:-1])
        window_indices = self.window_bounds[:-1] + list(map(np.argmax, by_text))
        return window_indices, np.array(list(map(np.max, by_text)), float)


def _fit(
    model: ToxicityModel, featurizers: list[_Featurizer], config: TrainingConfig
) -> None:
    """Train in place on class-balanced batches, pooling each text's windows with log-mean-exp."""
    rng = np.random.default_rng(config.seed)
    network_opt = gru.Adam(model.weights)
    embedding_opt = gru.Adam({"embeddings": model.embeddings})
    top_windows, (clean_evidence, _) = zip(
        *map(_Featurizer.likeliest_windows, featurizers)
    )
    # Hard negatives are rare but the most informative, so they get half the clean sampling weight.
    sample_weights = clean_evidence**2 + np.mean(clean_evidence**2) + 1e-9
    sample_probs = [sample_weights / sample_weights.sum(), None]
    targets = np.repeat([0, 1], _TEXTS_PER_STEP)

    def sample_batch(
        featurizer: _Featurizer, top: np.ndarray, p: np.ndarray | None
    ) -> np.ndarray:
        texts = rng.choice(len(top), _TEXTS_PER_STEP, p=p)
        bounds = featurizer.window_bounds
        sampled = rng.integers(
            bounds[texts], bounds[texts + 1], (_WINDOWS_PER_TEXT, len(texts))
        )
        sampled[0] = top[texts]
        return featurizer.windows.T[sampled.T].ravel()

    for step in range(config.steps):
        word_ids = list(map(sample_batch, featurizers, top_windows, sample_probs))
        vectors = np.vstack(list(map(_Featurizer.vectors, featurizers, word_ids)))
        embedded = vectors[:, : 2 * EMBEDDING_SIZE]
        embedded += _EMBEDDING_NOISE * rng.standard_normal(embedded.shape, np.float32)
        windows = vectors.reshape(-1, WINDOW_WORDS, _NUM_FEATURES).transpose(1, 2, 0)
        logits, backward = gru.forward(model.weights, np.ascontiguousarray(windows))

        logits = logits.reshape(len(targets), _WINDOWS_PER_TEXT)
        max_logits = logits.max(axis=1)
        exps = np.exp(_SOFTMAX_SHARPNESS * (logits - max_logits[:, None]))
        errors = (
            gru.sigmoid(max_logits + np.log(exps.mean(axis=1)) / _SOFTMAX_SHARPNESS)
            - targets
        )
        d_logits = exps * (errors / exps.sum(axis=1) / len(targets))[:, None]
        gradients, d_windows = backward(d_logits.ravel().astype(np.float32))

        d_vectors = d_windows.transpose(2, 0, 1).reshape(2, -1, _NUM_FEATURES)
        d_embeddings = sum(
            map(_Featurizer.embedding_gradient, featurizers, word_ids, d_vectors)
        )
        lr_scale = 1 - step / config.steps
        network_opt.step(gradients, _NETWORK_RATE * lr_scale)
        embedding_opt.step({"embeddings": d_embeddings}, _EMBEDDING_RATE * lr_scale)


def _fit_blend(model: ToxicityModel, featurizers: list[_Featurizer]) -> None:
    """Fit ``model.blend`` in place by document-level logistic regression, using Newton's method.

    The coefficients are regularized towards their initial values, which use only the top window.
    """
    clean, toxic = (featurizer.peaks(model.weights) for featurizer in featurizers)
    peaks = np.vstack([clean, toxic])
    sizes = [len(clean), len(toxic)]
    targets = np.repeat([0, 1], sizes)
    weights = np.repeat(min(sizes) / np.array(sizes), sizes)
    initial = model.blend.copy()
    for _ in range(50):
        probs = gru.sigmoid(peaks @ model.blend)
        grad = peaks.T @ (weights * (probs - targets)) + _BLEND_REGULARIZATION * (
            model.blend - initial
        )
        hessian = (peaks.T * weights * probs * (1 - probs)) @ peaks + np.diag(
            _BLEND_REGULARIZATION
        )
        model.blend[:] -= 0.25 * np.linalg.solve(hessian, grad)


def _minhash(seed: int) -> Column:
    """Compute a MinHash of word trigrams. Near-duplicates usually collide; other texts rarely do."""

    def min_shingle_hash(words: Column) -> Column:
        hashes = transform(
            words, lambda _, i: xxhash64(lit(seed), F.slice(words, i + 1, 3))
        )
        return array_min(hashes)

    return let(split_words(col("text")), min_shingle_hash)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled documents, returning ``text``, ``toxic`` and a random sort key ``draw``.

    Drops near-duplicates, or every word of a heavily duplicated toxic text would look toxic.
    """
    sort_key = xxhash64("doc_id", lit(config.seed))
    clean, toxic = (
        labels.filter(condition).orderBy(sort_key).limit(config.documents_per_class)
        for condition in ("NOT toxic", "toxic")
    )
    texts = docs.select(doc_id(), sanitize_text("text").alias("text"))
    sample = texts.join(broadcast(clean.union(toxic)), "doc_id")
    sample = sample.withColumn("draw", xxhash64("text", "toxic", lit(config.seed)))
    for seed in range(2):
        buckets = sample.withColumn("alike", _minhash(seed)).groupBy("toxic", "alike")
        sample = buckets.agg(F.min(struct("draw", "text")).alias("first")).select(
            "toxic", "first.*"
        )
    return materialize(sample, "labelled")


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for toxic in pc.unique(batch["toxic"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["toxic"], toxic))
            hashes, counts = WordInputs.of(texts).text_counts()
            yield pa.record_batch(
                {"hash": hashes, "toxic": counts * toxic, "seen": counts}
            )


def _evidence(n_toxic: Column, n_docs: Column, base_rate: float) -> Column:
    """Score how far the toxic rate's Wilson lower bound (z = 3) exceeds ``base_rate``."""
    margin = 3 * sqrt(n_toxic * (n_docs - n_toxic) / greatest(n_docs, lit(1)) + 2.25)
    lower_bound = (n_toxic + 4.5 - margin) / (n_docs + 9)
    return _EVIDENCE_SCALE * greatest(
        (lower_bound - base_rate) / (1 - base_rate), lit(0.0)
    )


def _build_vocabulary(sample: DataFrame, base_rate: float, max_size: int) -> pa.Table:
    """Return each ``hash`` with its ``evidence`` and leave-one-out evidence for both classes.

    Training uses the leave-one-out values to avoid target leakage. Otherwise a text's own label
    would affect its features, and the network would overfit to rare words.
    """
    n_toxic, n_docs = col("toxic"), col("seen")
    return (
        sample.mapInArrow(_count_features, "hash long, toxic long, seen long")
        .groupBy("hash")
        .agg(F.sum(n_toxic).alias("toxic"), F.sum(n_docs).alias("seen"))
        .filter(n_docs > 1)
        .withColumn("evidence", _evidence(n_toxic, n_docs, base_rate))
        .orderBy(desc("evidence"), desc("seen"), "hash")
        .limit(max_size)
        .withColumn(
            "for_clean", _evidence(least(n_toxic, n_docs - 1), n_docs - 1, base_rate)
        )
        .withColumn(
            "for_toxic", _evidence(greatest(n_toxic - 1, lit(0)), n_docs - 1, base_rate)
        )
        .toArrow()
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Null labels and ids are ignored. An id is toxic if any of its labels is, and duplicate texts
    count once per class. If either class has no text within the character limit, the model scores
    every text with words at the smoothed toxic label rate, which is 0.1 when there are no labels.
    """
    targets = labels.select(
        doc_id(), col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    targets = materialize(
        targets.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    n_toxic, n_clean = targets.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    prior = math.log((n_toxic + 0.1) / (n_clean + 0.9))

    sample = _sample_labelled_docs(docs, targets, config)
    total_chars = [0, 0]
    selected_chars = [0, 0]
    selected_keys = []
    lengths = sample.select("draw", "toxic", F.length("text")).orderBy("draw")
    for sort_key, toxic, length in lengths.take(2 * config.documents_per_class):
        total_chars[toxic] += length
        if selected_chars[toxic] + length <= config.characters_per_class:
            selected_chars[toxic] += length
            selected_keys.append(str(sort_key))

    rng = np.random.default_rng(config.seed)
    weights = gru.init_weights(_NUM_FEATURES, HIDDEN_SIZE, rng)
    if not all(selected_chars):
        zeros = np.zeros((1, EMBEDDING_SIZE), np.float32)
        prior_blend = np.array([0, 0, prior])
        return ToxicityModel(
            np.zeros(0, np.int64), zeros[:, 0], zeros, weights, prior_blend
        )

    vocabulary = _build_vocabulary(
        sample, total_chars[1] / sum(total_chars), config.vocabulary
    )
    evidence, *leave_one_out = (
        np.append(vocabulary[name].to_numpy(), 0).astype(np.float32)
        for name in ("evidence", "for_clean", "for_toxic")
    )
    embeddings = np.zeros((len(evidence), EMBEDDING_SIZE), np.float32)
    hashes = vocabulary["hash"].to_numpy()
    initial_blend = np.array([1.0, 0.0, 0.0])
    model = ToxicityModel(hashes, evidence, embeddings, weights, initial_blend)
    texts = (
        sample.filter(f"draw IN ({', '.join(selected_keys)})").toArrow().sort_by("draw")
    )
    featurizers = [
        _Featurizer(
            model,
            texts.filter(pc.field("toxic") == toxic)["text"].combine_chunks(),
            loo,
        )
        for toxic, loo in zip((False, True), leave_one_out)
    ]
    _fit(model, featurizers, config)
    _fit_blend(model, featurizers)
    model.blend[-1] += prior
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row, based only on its text.

    Null texts and texts with no words score 0. Long texts are not truncated, and identical texts
    get the same score. Ids may be null or duplicated, and other columns are ignored.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    texts = docs.select(doc_id(), sanitize_text("text").alias("text"))
    return texts.mapInArrow(score_batches, "doc_id long, score double")

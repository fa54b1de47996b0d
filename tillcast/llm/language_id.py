"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is encoded as a TF-IDF vector of hashed character n-grams. Weights are trained with
FTRL-Proximal (McMahan et al., 2013), whose L1 penalty leaves most of them exactly zero. Each task
trains on one shard of the examples, and the optimiser states are averaged after every epoch. A
fifth of the examples is held out for temperature scaling, so scores are calibrated probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays
from tillcast.llm.characters import CharClass, folded, kinds
from tillcast.llm.documents import valid_text
from tillcast.llm.tasks import Columns, add_columns, map_chunks, map_groups
from tillcast.llm.texts import Texts, pack, unpack
from tillcast.llm.workspace import Workspace

UNDETERMINED = "und"
# Limits broadcast size: each weight takes four bytes in the model and eight in the training state.
MAX_WEIGHTS = 1 << 25
_TRAINING_TASKS = 8
_VALUES_PER_BLOCK = 1 << 16
_CALIBRATION_FOLDS = 5
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the language classifier.

    Training samples about ``max_examples`` distinct texts, split evenly across languages. A language
    below its quota contributes all its texts. Document frequencies are computed before sampling.
    ``rate`` and ``smoothing`` are FTRL's alpha and beta; ``l1`` and ``l2`` are the elastic net
    penalties.
    """

    max_examples: int = 20_000
    max_gram: int = 3
    hash_bits: int = 17
    epochs: int = 3
    rate: float = 0.5
    smoothing: float = 0.01
    l1: float = 0.005
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    max_gram: int
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add each document's most likely language as ``lang_pred``, along with its ``score``.

        Predictions use the full text and no other column. If the text is null or has no letters, or
        the model has no languages, the result is ``und`` with a score of 0. Ties go to the language
        whose name sorts first.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return add_columns(
            docs,
            {"text": valid_text()},
            lambda chunk: broadcast_model.value.classify(Texts.of(chunk["text"])),
            "lang_pred string, score double",
            _CHUNK_BYTES,
        )

    def vectors(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised, sublinear TF-IDF vectors as feature indices, values and offsets."""
        features, counts, offsets = _count_ngrams(texts, self.max_gram, len(self.idf))
        values = (1 + np.log(counts.astype(np.float32))) * self.idf[features]
        norms = np.sqrt(_row_sums(np.square(values), offsets)).repeat(np.diff(offsets))
        return features, values / np.maximum(norms, np.float32(1e-12)), offsets

    def logits(
        self, features: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        terms = self.weights.take(features, axis=0) * values[:, None]
        return _row_sums(terms, offsets).astype(np.float64) / self.temperature

    def classify(self, texts: Texts) -> Columns:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            features, values, offsets = self.vectors(texts)
            has_letters = np.diff(offsets) > 0
            probabilities = _softmax(
                self.logits(features, values, offsets)[has_letters]
            )
            labels[has_letters] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letters] = probabilities.max(axis=1)
        return {"lang_pred": labels, "score": scores}


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Duplicate rows count as one example. Training is deterministic regardless of partitioning.
    """
    n_features = 1 << config.hash_bits
    labelled = docs.select(
        valid_text().alias("text"), F.col("lang").cast("string")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    lang_counts = dict(
        labelled.groupBy("lang").count().take(MAX_WEIGHTS // n_features + 1)
    )
    if len(lang_counts) * n_features > MAX_WEIGHTS:
        raise ValueError(
            f"Over {len(lang_counts) - 1} languages need fewer than {config.hash_bits} bits"
        )
    weights = np.zeros((n_features, len(lang_counts)), np.float32)
    idf = _compute_idf(labelled, sum(lang_counts.values()), config.max_gram, n_features)
    model = LanguageModel(tuple(sorted(lang_counts)), config.max_gram, idf, weights)
    if len(lang_counts) < 2:
        return model
    with Workspace(docs.sparkSession) as workspace:
        examples = workspace.stage(
            _sample_examples(labelled, lang_counts, model, config.max_examples)
        )
        model = replace(
            model,
            weights=_train_weights(examples.filter("not calibrates"), weights, config),
        )
        return replace(
            model, temperature=_fit_temperature(examples.filter("calibrates"), model)
        )


def _count_ngrams(
    texts: Texts, max_gram: int, n_features: int
) -> tuple[np.ndarray, ...]:
    """Return hashed n-gram feature indices, their counts, and per-text offsets into both.

    Letters are lowercased and each run of separators is collapsed to one space. Texts without
    letters produce no n-grams.
    """
    code_points, offsets = texts.code_points()
    char_classes = kinds()[code_points]
    characters = folded()[code_points]
    is_letter = (char_classes == np.uint8(CharClass.UPPER)) | (
        char_classes == np.uint8(CharClass.LETTER)
    )
    keep_mask = characters != ord(" ")
    follows_word = np.append(False, keep_mask)
    follows_word[offsets] = False
    keep_mask |= follows_word[:-1]
    keep_mask &= np.repeat(
        arrays.segment_sums(is_letter, offsets) > 0, np.diff(offsets)
    )
    characters = characters[keep_mask]
    lengths = arrays.segment_sums(keep_mask, offsets)

    hash_bits = n_features.bit_length() - 1
    key_type = np.uint32 if len(texts) << hash_bits < 2**32 else np.uint64
    row_keys = np.arange(len(texts) + 1, dtype=key_type) << key_type(hash_bits)
    rows = row_keys[:-1].repeat(lengths)
    hashes = np.zeros(len(characters), np.uint32)
    keys = []
    for shift in range(min(max_gram, len(characters))):
        n_windows = len(characters) - shift
        hashes = (
            hashes[:n_windows] ^ hashes[:n_windows] >> 15 ^ characters[shift:]
        ) * arrays.GOLDEN_RATIO_32
        keys.append(
            (rows[:n_windows] | hashes >> 32 - hash_bits)[
                rows[:n_windows] == rows[shift:]
            ]
        )
    keys = np.sort(np.concatenate(keys or [rows]))
    run_offsets = arrays.find_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    return (
        (keys & n_features - 1).astype(np.int32),
        np.diff(run_offsets),
        np.searchsorted(keys, row_keys),
    )


def _compute_idf(labelled: DataFrame, n_rows: int, max_gram: int, n_features: int):
    """Return the smoothed IDF of each feature, or 0 for features that never occur."""

    def count_doc_freqs(chunks) -> Iterator[Columns]:
        doc_freqs = np.zeros(n_features, np.int64)
        for chunk in chunks:
            features, _, _ = _count_ngrams(
                Texts.of(chunk["text"]), max_gram, n_features
            )
            doc_freqs += np.bincount(features, minlength=n_features)
        yield {
            "feature": np.flatnonzero(doc_freqs),
            "holders": doc_freqs[doc_freqs > 0],
        }

    partial_counts = map_chunks(
        labelled.select("text"),
        count_doc_freqs,
        "feature int, holders long",
        _CHUNK_BYTES,
    )
    totals = partial_counts.groupBy("feature").sum("holders").toArrow()
    features, doc_freqs = (column.to_numpy() for column in totals.columns)
    idf = np.zeros(n_features, np.float32)
    idf[features] = 1 + np.log((1 + n_rows) / (1 + doc_freqs))
    return idf


def _sample_examples(
    labelled: DataFrame,
    lang_counts: dict[str, int],
    model: LanguageModel,
    max_examples: int,
) -> DataFrame:
    """Return a stratified sample of vectors, each with a ``label`` and sampling hash ``draw``."""
    label = (
        F.array_position(F.lit(list(model.languages)), F.col("lang")).cast("int") - 1
    )
    lang_count = F.lit([float(lang_counts[language]) for language in model.languages])[
        F.col("label")
    ]
    sample = (
        labelled.select(
            "text", label.alias("label"), F.xxhash64("text", "lang").alias("draw")
        )
        .filter(
            F.abs(F.col("draw") / 2.0**63) * lang_count
            <= max_examples / len(lang_counts)
        )
        .distinct()
    )

    def vectorise(chunk: pa.RecordBatch) -> Columns:
        features, values, offsets = model.vectors(Texts.of(chunk["text"]))
        return {"features": pack(features, offsets), "values": pack(values, offsets)}

    # Never hold out a language's first example, so even the rarest language has training data.
    min_hashes = sample.groupBy("label").agg(F.min("draw").alias("first"))
    is_holdout = F.expr(f"draw > first and pmod(draw, {_CALIBRATION_FOLDS}) = 0")
    sample = sample.join(F.broadcast(min_hashes), "label").withColumn(
        "calibrates", is_holdout
    )
    inputs = {"text": F.col("text")}
    schema = "features binary, values binary"
    return add_columns(sample, inputs, vectorise, schema, _CHUNK_BYTES).drop("text")


def _train_weights(
    examples: DataFrame, weights: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Train the weights with data-parallel FTRL, averaging state updates after each epoch.

    The state holds each weight's adjusted gradient sum and sum of squared gradients. Updates are
    averaged block by block, so no process has to hold every task's full update in memory.
    """
    state = np.zeros((len(weights), 2, weights.shape[1]), np.float32)
    sharded_examples = examples.withColumn(
        "share", F.pmod("draw", F.lit(_TRAINING_TASKS))
    )
    for epoch in range(config.epochs):
        broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

        def train_shard(shard: pa.Table) -> Iterator[Columns]:
            delta = (
                _run_ftrl_epoch(shard, broadcast_state.value.copy(), config, epoch)
                - broadcast_state.value
            )
            for start in range(0, delta.size, _VALUES_PER_BLOCK):
                block = delta.ravel()[start : start + _VALUES_PER_BLOCK]
                yield {
                    "share": shard["share"][:1],
                    "start": [start],
                    "change": [block.tobytes()],
                }

        schema = "start long, change binary"
        shard_deltas = map_groups(
            sharded_examples,
            ["share"],
            train_shard,
            f"share long, {schema}",
            _TRAINING_TASKS,
        )
        mean_deltas = map_groups(
            shard_deltas, ["start"], _average_updates, schema
        ).collect()
        broadcast_state.destroy()
        for start, delta in mean_deltas:
            state.ravel()[start : start + _VALUES_PER_BLOCK] += np.frombuffer(
                delta, np.float32
            )
    return _proximal_weights(state[:, 0], np.sqrt(state[:, 1]), config)


def _average_updates(block: pa.Table) -> Iterator[Columns]:
    deltas, _ = unpack(block.sort_by("share")["change"], np.float32)
    mean = deltas.reshape(len(block), -1).mean(axis=0)
    yield {"start": block["start"][:1], "change": [mean.tobytes()]}


def _run_ftrl_epoch(
    shard: pa.Table, state: np.ndarray, config: TrainingConfig, epoch: int
) -> np.ndarray:
    (features, offsets), (values, _) = _unpack_vectors(shard)
    labels = shard["label"].to_numpy()
    spans = list(pairwise(offsets.tolist()))
    for index in np.argsort(arrays.mix64(shard["draw"].to_numpy() + epoch)):
        start, stop = spans[index]
        active_features = features[start:stop]
        active_values = values[start:stop]
        active_state = state.take(active_features, axis=0)
        grad_sums = active_state[:, 0].copy()
        grad_sq_sums = active_state[:, 1].copy()
        grad_norms = np.sqrt(grad_sq_sums)
        weights = _proximal_weights(grad_sums, grad_norms, config)
        errors = _softmax(active_values @ weights)
        errors[labels[index]] -= 1
        gradients = np.outer(active_values, errors)
        grad_sq_sums += np.square(gradients)
        grad_sums += (
            gradients - (np.sqrt(grad_sq_sums) - grad_norms) / config.rate * weights
        )
        state[active_features] = np.stack([grad_sums, grad_sq_sums], axis=1)
    return state


def _proximal_weights(
    grad_sums: np.ndarray, grad_norms: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    soft_thresholded = np.clip(grad_sums, -config.l1, config.l1) - grad_sums
    return soft_thresholded / (
        (config.smoothing + grad_norms) / config.rate + config.l2
    )


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Find the temperature that minimises cross-entropy on held-out examples.

    As in Platt scaling, the targets are smoothed to allow for one more error than was observed.
    Otherwise the temperature of a model with perfect accuracy would fall to zero.
    """
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def compute_logits(chunks) -> Iterator[Columns]:
        for chunk in chunks:
            (features, offsets), (values, _) = _unpack_vectors(chunk)
            logits = broadcast_model.value.logits(features, values, offsets)
            yield {"label": chunk["label"], "logits": list(logits)}

    vectors = examples.select("features", "values", "label")
    rows = sorted(
        map_chunks(vectors, compute_logits, "label int, logits array<double>").collect()
    )
    if not rows:
        return 1.0
    logits = np.array([row.logits for row in rows])
    targets = np.eye(logits.shape[1])[[row.label for row in rows]] * len(rows) + 1
    targets /= targets.sum(axis=1, keepdims=True)
    low, high = 0.01, 100.0
    for _ in range(40):
        middle = (low * high) ** 0.5
        is_overconfident = ((_softmax(logits / middle) - targets) * logits).sum() > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return high


def _unpack_vectors(examples: pa.Table | pa.RecordBatch):
    return unpack(examples["features"], np.int32), unpack(
        examples["values"], np.float32
    )


def _row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    totals[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows])
    return totals


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

"""Toxicity scoring with a recurrent network over overlapping word windows.

A text's score is the maximum over its windows, so an insult at the end of a long text counts as much as one in a short
text. Labels are document-level, so each training epoch uses the highest-scoring window of each text.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistrata.llm import arrays, recurrent
from epistrata.llm.frames import prepare_workers

# Byte lengths of the word prefixes and suffixes used as character n-grams, so a stem matches despite inflection.
PREFIXES, SUFFIXES = (3, 4, 5, 6, 7, 8), (3, 4, 5)

_FOLD_CASE_AND_PUNCTUATION = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_SCORE_BATCH_BYTES = 2**20
_MAX_LOGIT = 30.0


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training sample limits.

    The sample has at most ``per_class`` texts from each class, selected by ID hash. Texts longer than
    ``longest_text`` bytes are excluded. These limits do not apply to scoring.
    """

    per_class: int = 2000
    longest_text: int = 20_000
    window: int = 64
    stride: int = 48
    width: int = 8
    hidden: int = 8
    common_features: int = 200
    cue_features: int = 400
    passes: int = 2
    steps: int = 60
    batch: int = 64
    rate: float = 0.02
    decay: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights and a vocabulary of sorted hashes for the word and character features that have embeddings."""

    vocabulary: np.ndarray
    weights: recurrent.Weights
    window: int
    stride: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for texts with no words."""
        scores = np.zeros(len(texts))
        for batch_slice in arrays.text_batch_slices(texts, _SCORE_BATCH_BYTES):
            words = _Words.of(texts[batch_slice]).within(self.vocabulary)
            windows, text_indices = words.windows(self.window, self.stride)
            logits = recurrent.window_logits(self.weights, words.features, windows)
            np.maximum.at(
                scores[batch_slice],
                text_indices,
                recurrent.sigmoid(logits.astype(float)),
            )
        return scores


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a bounded sample of ``docs`` (doc_id, text) joined to ``labels`` (doc_id, toxic as 0 or 1).

    Features come from the text only. Null IDs, labels and texts are skipped, duplicate rows count once, and a text
    with conflicting labels is treated as toxic. With no toxic examples the model scores every text 0; with only toxic
    examples, 1.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
        .dropna()
    )
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    toxic, clean = (
        doc_labels.filter(condition)
        .orderBy(F.xxhash64(F.lit(config.seed), "doc_id"))
        .limit(config.per_class)
        for condition in ("toxic", "NOT toxic")
    )
    short_docs = docs.select("doc_id", "text").filter(
        F.octet_length("text") <= config.longest_text
    )
    sample = (
        short_docs.join(F.broadcast(toxic.union(clean)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = sample.orderBy(F.xxhash64("text")).limit(2 * config.per_class).toArrow()
    prior_log_odds = math.log(
        (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1)
    )
    return train(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy(),
        prior_log_odds,
        config,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``) in ``docs``.

    Texts are never truncated, and those that are null or have no words score 0. Rows are scored independently, so
    there is no shuffle and IDs and duplicates have no effect. Empty input produces an empty result.
    """
    scored = docs.withColumn(
        "score", predict_toxicity(docs.sparkSession, model, "text")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Filter out the rows of ``docs`` that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(predict_toxicity(docs.sparkSession, model, "text") < threshold)


def predict_toxicity(
    spark: SparkSession, model: ToxicityModel, text: Column | str
) -> Column:
    prepare_workers(spark)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return toxicity(text)


def train(
    texts: pa.Array, is_toxic: np.ndarray, prior_log_odds: float, config: TrainingConfig
) -> ToxicityModel:
    """Fit the network on class-balanced batches, then add ``prior_log_odds`` to the output bias."""
    rng, words = np.random.default_rng(config.seed), _Words.of(texts)
    class_indices = [
        np.flatnonzero((is_toxic == label) & (words.counts > 0))
        for label in (False, True)
    ]
    if not all(map(len, class_indices)):
        weights = recurrent.init_weights(np.zeros(1), config.width, config.hidden, rng)
        weights["bias"][:] = _MAX_LOGIT if len(class_indices[1]) else -_MAX_LOGIT
        return ToxicityModel(
            np.zeros(0, np.uint64), weights, config.window, config.stride
        )

    vocabulary, is_toxic_feature = _build_vocabulary(words, is_toxic, config)
    weights = recurrent.init_weights(
        np.append(0, is_toxic_feature), config.width, config.hidden, rng
    )
    words = words.within(vocabulary)
    features, (windows, text_indices) = words.features, words.windows(
        config.window, config.stride
    )
    optimizer = recurrent.Adam(weights, config.decay)
    top_windows = np.zeros(len(is_toxic), np.int64)
    for epoch in range(config.passes):
        score_order = np.argsort(recurrent.window_logits(weights, features, windows))
        top_windows[text_indices[score_order]] = score_order
        for step in range(config.steps):
            batch = np.concatenate(
                [rng.choice(indices, config.batch // 2) for indices in class_indices]
            )
            lr_scale = 1 - (epoch + step / config.steps) / config.passes
            gradients = recurrent.compute_gradients(
                weights, features, windows[:, top_windows[batch]], is_toxic[batch]
            )
            optimizer.step(gradients, config.rate * lr_scale)
    weights["bias"] += prior_log_odds
    return ToxicityModel(vocabulary, weights, config.window, config.stride)


@dataclass(frozen=True)
class _Words:
    """Texts dictionary-encoded as word IDs, with the word hash and n-gram hashes of each distinct word."""

    numbers: np.ndarray
    counts: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        data, offsets = arrays.to_space_delimited_buffer(texts)
        data = np.frombuffer(
            data.tobytes().translate(_FOLD_CASE_AND_PUNCTUATION), np.uint8
        )
        starts, lengths = arrays.find_true_runs(data > ord(" "))
        encoded = pa.array(
            arrays.hash_byte_ranges(data, starts, lengths)
        ).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        word_counts = np.diff(np.searchsorted(starts, offsets))

        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[word_ids] = np.arange(len(word_ids))
        starts, lengths, packed = (
            starts[representatives],
            lengths[representatives],
            arrays.sliding_uint64(data),
        )
        ngram_specs = [(starts, n) for n in PREFIXES] + [
            (starts + np.maximum(lengths - n, 0), n) for n in SUFFIXES
        ]
        ngrams = np.stack(
            [
                arrays.keep_low_bytes(packed[pos], np.minimum(lengths, n))
                for pos, n in ngram_specs
            ],
            axis=1,
        )
        ngrams = arrays.mix64(
            ngrams + np.arange(len(ngram_specs), dtype=np.uint64) * ~arrays.GOLDEN_GAMMA
        )
        return cls(
            word_ids,
            word_counts,
            np.column_stack((encoded.dictionary.to_numpy(), ngrams)),
        )

    def within(self, vocabulary: np.ndarray) -> "_Words":
        """Map features to vocabulary indices, giving the same ID to words with identical in-vocabulary features.

        Both are 1-based: feature 0 means out of vocabulary, and word 0 is padding.
        """
        vocab_indices = (
            pc.index_in(self.features.ravel(), value_set=pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        vocab_indices = vocab_indices.reshape(self.features.shape)
        signatures = pa.array(
            self.features.sum(axis=1, where=vocab_indices > 0)
        ).dictionary_encode()
        word_ids = signatures.indices.to_numpy() + 1
        features = np.zeros(
            (len(signatures.dictionary) + 1, vocab_indices.shape[1]),
            vocab_indices.dtype,
        )
        features[word_ids] = vocab_indices
        return _Words(word_ids[self.numbers], self.counts, features)

    def windows(self, size: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word IDs with shape (step, window) and each window's text index.

        The last window of each text ends at its final word.
        """
        last_starts = np.maximum(self.counts - size, 0)
        text_indices, local_indices = arrays.segment_indices(
            np.sign(self.counts) - last_starts // -stride
        )
        starts = arrays.sizes_to_offsets(self.counts)[text_indices] + np.minimum(
            local_indices * stride, last_starts[text_indices]
        )
        steps = np.arange(size)[:, None]
        word_ids = np.append(self.numbers, 0).take(starts + steps, mode="clip")
        return word_ids * (steps < self.counts[text_indices]), text_indices


def _build_vocabulary(
    words: _Words, is_toxic: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the most frequent features (for context) and toxic features, plus a mask of the latter."""
    n_unique = len(words.features)
    text_ids, word_ids = np.divmod(
        np.sort(arrays.segment_indices(words.counts)[0] * n_unique + words.numbers),
        n_unique,
    )
    first_occurrences = np.flatnonzero(
        np.diff(text_ids, prepend=-1) | np.diff(word_ids, prepend=-1)
    )
    text_ids, word_ids = text_ids[first_occurrences], word_ids[first_occurrences]
    hashes, features = np.unique(words.features, return_inverse=True)
    clean_counts, toxic_counts = (
        np.bincount(
            features.ravel(),
            np.repeat(np.bincount(word_ids, class_mask, n_unique), features.shape[1]),
        )
        for class_mask in (~is_toxic[text_ids], is_toxic[text_ids])
    )
    candidates = np.flatnonzero((toxic_counts >= 3) & (toxic_counts > 2 * clean_counts))
    in_toxic_text = is_toxic[text_ids]
    is_candidate = np.isin(np.arange(len(hashes)), candidates)[features]
    text_ids, word_ids = text_ids[in_toxic_text], word_ids[in_toxic_text]
    rows, cols = np.nonzero(is_candidate[word_ids])
    candidate_ids = np.searchsorted(candidates, features[word_ids[rows], cols])
    base_rate = toxic_counts.sum() / (toxic_counts + clean_counts).sum()
    min_gain = math.log(len(hashes)) * 0.75
    toxic_features = candidates[
        _select_toxic_features(
            text_ids[rows],
            candidate_ids,
            clean_counts[candidates],
            base_rate,
            min_gain,
            config.cue_features,
        )
    ]
    selected = np.union1d(
        toxic_features,
        np.argsort(-clean_counts - toxic_counts, kind="stable")[
            : config.common_features
        ],
    )
    return hashes[selected], np.isin(selected, toxic_features)


def _select_toxic_features(
    text_ids: np.ndarray,
    features: np.ndarray,
    clean_counts: np.ndarray,
    base_rate: float,
    min_gain: float,
    max_features: int,
) -> list[int]:
    """Greedily select features by log-likelihood ratio for the toxic class, until it falls below ``min_gain``.

    Each selection downweights the toxic texts containing that feature. Otherwise every word of a heavily duplicated
    text would be selected.
    """
    text_weights = np.ones(text_ids.max(initial=0) + 1)
    selected = []
    while len(selected) < min(max_features, len(clean_counts)):
        toxic_counts = np.bincount(features, text_weights[text_ids], len(clean_counts))
        toxic_rate = np.clip(
            toxic_counts / (toxic_counts + clean_counts + 1e-9), base_rate, None
        )
        gains = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
            (1 - toxic_rate + 1e-9) / (1 - base_rate)
        )
        gains[selected] = 0
        if gains.max() < min_gain:
            break
        selected.append(int(gains.argmax()))
        text_weights[text_ids[features == selected[-1]]] *= 0.7
    return selected

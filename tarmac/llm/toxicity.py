"""Toxicity scoring with a bidirectional recurrent network applied to every window of a text.

Each word is represented by its word embedding concatenated with the sum of its character n-gram
embeddings, so inflected and out-of-vocabulary forms still contribute. A text's score is the maximum
over its windows. Labels are document-level, so training uses multiple-instance learning: a toxic
document is represented by its highest-scoring window, and a clean one by all of its windows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length

from tarmac.llm import arrays, recurrent
from tarmac.llm.groups import bounded_sample
from tarmac.llm.tasks import make_arrow_udf
from tarmac.llm.word_windows import (
    FEATURE_BITS,
    PADDING,
    Features,
    WordWindows,
    character_features,
    word_features,
)
from tarmac.runtime import materialize

TOXICITY_THRESHOLD = 0.5

_FEATURE_EXTRACTORS = {"words": word_features, "characters": character_features}
_WINDOWS_PER_BATCH = 384
_WORDS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 256 << 10
_NUM_INFORMATIVE_FEATURES = 4_096
_NUM_COMMON_WORDS = 256
_EVIDENCE_MIDPOINT = 11.0
_LABEL_NOISE_RATE = 0.05


@dataclass(frozen=True)
class Training:
    """Network hyperparameters and limits on the training sample.

    Training uses at most ``max_documents`` labelled documents, up to a third of them toxic, and
    excludes any longer than ``max_characters``. These limits apply only to training: every text is
    scored, without truncation.
    """

    max_documents: int = 3_600
    max_characters: int = 30_000
    embedding_size: int = 6
    hidden_size: int = 12
    attention_size: int = 8
    passes: int = 2
    steps_per_pass: int = 100
    batch_size: int = 64
    learning_rate: float = 0.01
    seed: int = 0


class ToxicityModel:
    """A fitted network: its feature vocabulary, per-feature confidence factors and weights."""

    def __init__(
        self,
        vocabulary: dict[str, tuple[np.ndarray, np.ndarray]],
        weights: recurrent.Weights,
    ):
        self._known, self._weights = vocabulary, weights

    def __reduce__(self):
        return ToxicityModel, (self._known, self._weights)

    @classmethod
    def fit(
        cls, docs_df: DataFrame, labels: DataFrame, config: Training = Training()
    ) -> "ToxicityModel":
        """Fit a model on ``docs_df.text`` and ``labels.toxic``, joined on ``doc_id``.

        Null labels and labels whose text is missing or has no words are ignored. A document with
        multiple labels is toxic if any of them is true. Unless both classes remain, the model is
        left untrained and scores every text 0.
        """
        any_toxic = F.max(col("toxic").cast("boolean")).alias("toxic")
        doc_labels_df = labels.groupBy("doc_id").agg(any_toxic)
        doc_labels_df = materialize(
            doc_labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi")
        )
        toxic_quota = config.max_documents // 3
        sampled_labels_df = bounded_sample(
            doc_labels_df.filter("toxic"), "doc_id", toxic_quota
        ).union(
            bounded_sample(doc_labels_df.filter("not toxic"), "doc_id", 2 * toxic_quota)
        )
        sample = (
            docs_df.select("doc_id", "text")
            .join(broadcast(sampled_labels_df), "doc_id")
            .filter(length("text") <= config.max_characters)
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
            .toArrow()
            .sort_by([("text", "ascending"), ("toxic", "ascending")])
        )
        texts = sample["text"].combine_chunks()
        is_toxic = sample["toxic"].to_numpy()
        (prevalence,) = doc_labels_df.agg(avg(col("toxic").cast("int"))).first()
        return cls.fit_texts(texts, is_toxic, prevalence, config)

    @classmethod
    def fit_texts(
        cls,
        texts: pa.Array,
        is_toxic: np.ndarray,
        prevalence: float,
        config: Training = Training(),
    ) -> "ToxicityModel":
        """Fit a model on an in-memory sample. ``prevalence`` is the corpus's toxic fraction."""
        unique_idx = _deduplicate_texts(texts)
        texts = texts.take(unique_idx)
        is_toxic = is_toxic[unique_idx].astype(bool)
        if is_toxic.all() or not is_toxic.any():
            return cls({}, {})

        rng = np.random.default_rng(config.seed)
        layer_sizes = (
            len(_FEATURE_EXTRACTORS) * config.embedding_size,
            config.hidden_size,
        )
        vocabulary = {}
        weights = recurrent.init_weights(rng, *layer_sizes, config.attention_size)
        for channel, extract_features in _FEATURE_EXTRACTORS.items():
            n_common = _NUM_COMMON_WORDS if channel == "words" else 0
            slots, confidence, initial_values = _select_features(
                texts, extract_features, is_toxic, n_common
            )
            vocabulary[channel] = slots, confidence
            shape = len(slots), config.embedding_size
            weights[channel] = rng.normal(0, 0.02, shape).astype(np.float32)
            weights[channel][:, 0] = initial_values
        model = cls(vocabulary, weights)
        batch = WordWindows(texts)
        model._train(batch, is_toxic, config, rng)
        model._calibrate(batch, is_toxic, prevalence)
        return model

    def score(self, text_col: Column | str) -> Column:
        """Return a score from 0 to 1 that depends only on the text, or 0 if it has no words."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_model.value.score_texts(texts))

        return make_arrow_udf(toxicity, "double")(text_col)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        scores = np.zeros(len(texts))
        if self._weights:
            batch = WordWindows(texts)
            logits = self._window_logits(
                batch, self._embed(self._links(batch), len(batch.words))
            )
            np.maximum.at(
                scores, batch.owners, recurrent.sigmoid(logits.astype(np.float64))
            )
        return scores

    @cached_property
    def _rows(self) -> dict[str, np.ndarray]:
        """Per-channel lookup tables from feature slot to embedding row, with -1 for unknown slots."""
        tables = {
            channel: np.full(1 << FEATURE_BITS, -1, np.int16)
            for channel in _FEATURE_EXTRACTORS
        }
        for channel, (slots, _) in self._known.items():
            tables[channel][slots] = np.arange(len(slots))
        return tables

    def _links(self, batch: WordWindows) -> dict[str, Features]:
        """Map each word to the embedding rows of its in-vocabulary features."""
        features = {}
        for channel, extract_features in _FEATURE_EXTRACTORS.items():
            chunks = []
            for start in range(0, len(batch.words) + 1, _WORDS_PER_BATCH):
                word_ids, slots = extract_features(
                    batch.words.slice(start, _WORDS_PER_BATCH)
                )
                rows = self._rows[channel].take(slots)
                chunks.append((start + word_ids[rows >= 0], rows[rows >= 0]))
            features[channel] = Features(
                *map(np.concatenate, zip(*chunks, strict=True))
            )
        return features

    def _embed(self, features: dict[str, Features], n_words: int) -> np.ndarray:
        """Return one embedding per word, followed by a zero vector for padding."""
        channel_embeddings = [
            _sum_by_group(
                word_ids,
                self._weights[channel][rows] * self._known[channel][1][rows],
                n_words + 1,
            )
            for channel, (word_ids, rows) in features.items()
        ]
        return np.tanh(np.concatenate(channel_embeddings, axis=1))

    def _window_logits(self, batch: WordWindows, embeddings: np.ndarray) -> np.ndarray:
        logits = np.empty(len(batch.owners), np.float32)
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            window_slice = slice(start, start + _WINDOWS_PER_BATCH)
            word_ids = batch.windows(window_slice)
            logits[window_slice] = recurrent.compute_logits(
                self._weights, embeddings.take(word_ids, 0), word_ids != PADDING
            )
        return logits

    def _train(
        self,
        batch: WordWindows,
        is_toxic: np.ndarray,
        config: Training,
        rng: np.random.Generator,
    ) -> None:
        features = self._links(batch)
        optimiser = recurrent.Adam(self._weights, config.learning_rate)
        clean_windows = np.flatnonzero(~is_toxic[batch.owners])
        samples_per_pool = max(1, config.batch_size // 4)
        for epoch in range(config.passes):
            embeddings = self._embed(features, len(batch.words))
            if epoch == 0:
                word_scores = embeddings[:, :: config.embedding_size].sum(1)
                window_scores = word_scores[batch.windows(slice(None))].max(0)
            else:
                window_scores = self._window_logits(batch, embeddings)
            top_windows = np.lexsort((window_scores, batch.owners))[
                batch.window_offsets[1:] - 1
            ]
            pools = (
                top_windows[is_toxic],
                top_windows[is_toxic],
                top_windows[~is_toxic],
                clean_windows,
            )
            for _ in range(config.steps_per_pass):
                window_idx = np.concatenate(
                    [rng.choice(pool, samples_per_pool) for pool in pools]
                )
                word_ids = batch.windows(window_idx)
                targets = is_toxic[batch.owners[window_idx]]
                optimiser.step(
                    self._gradients(word_ids, targets, features, len(batch.words))
                )

    def _calibrate(
        self, batch: WordWindows, is_toxic: np.ndarray, prevalence: float
    ) -> None:
        """Shift the output bias so that the mean score matches the corpus's toxic fraction.

        This corrects for training on class-balanced batches of windows.
        """
        logits = self._window_logits(
            batch, self._embed(self._links(batch), len(batch.words))
        )
        max_logits = np.maximum.reduceat(logits, batch.window_offsets[:-1]).astype(
            np.float64
        )
        sample_weights = np.where(
            is_toxic, prevalence / is_toxic.sum(), (1 - prevalence) / (~is_toxic).sum()
        )
        bias_shifts = np.linspace(-8, 8, 321)
        mean_scores = (
            recurrent.sigmoid(max_logits + bias_shifts[:, None]) @ sample_weights
        )
        self._weights["output_bias"] += np.interp(prevalence, mean_scores, bias_shifts)

    def _gradients(
        self,
        word_ids: np.ndarray,
        targets: np.ndarray,
        features: dict[str, Features],
        n_words: int,
    ) -> recurrent.Weights:
        """Compute the gradients of the mean cross-entropy over a mini-batch of windows.

        A few toxic labels cannot be explained by the network's input. Modelling them as label noise
        keeps it from attributing toxicity to the ordinary words in those documents.
        """
        unique_ids = np.unique(word_ids[word_ids != PADDING])
        id_map = np.full(n_words + 1, PADDING)
        id_map[unique_ids] = np.arange(len(unique_ids))
        word_ids = id_map[word_ids]
        features = {
            channel: _reindex_features(features[channel], id_map)
            for channel in features
        }

        embeddings = self._embed(features, len(unique_ids))
        logits, backward = recurrent.compute_logits_with_backward(
            self._weights, embeddings[word_ids], word_ids != PADDING
        )
        toxic_posterior = recurrent.sigmoid(logits - math.log(_LABEL_NOISE_RATE))
        logit_grads = (recurrent.sigmoid(logits) - targets * toxic_posterior) / len(
            targets
        )
        gradients, input_grads = backward(logit_grads)
        token_grads = input_grads.reshape(word_ids.size, -1)
        word_grads = _sum_by_group(
            word_ids.ravel() % len(embeddings), token_grads, len(embeddings)
        )
        channel_grads = np.split(
            word_grads * (1 - embeddings**2), len(features), axis=1
        )
        for (channel, (feature_word_ids, rows)), grads in zip(
            features.items(), channel_grads, strict=True
        ):
            confidence = self._known[channel][1]
            gradients[channel] = _sum_by_group(
                rows, grads[feature_word_ids] * confidence[rows], len(confidence)
            )
        return gradients


def score_documents(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row of ``docs_df``.

    Only ``doc_id`` and ``text`` are read. Each input row produces one output row, even if its id is
    null or duplicated. Texts are never truncated, and a text that is null or has no words scores 0.
    An empty input produces no rows.
    """
    return docs_df.select("doc_id", model.score("text").alias("score"))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs_df`` that score below the threshold, preserving all columns."""
    return docs_df.filter(model.score("text") < threshold)


def _iter_window_batches(texts: pa.Array) -> Iterator[tuple[int, WordWindows]]:
    """Yield small batches of texts, each with the index of its first text."""
    for start, stop in arrays.get_slice_bounds(
        arrays.get_byte_sizes(texts), _BYTES_PER_BATCH
    ):
        yield start, WordWindows(texts[start:stop])


def _deduplicate_texts(texts: pa.Array) -> np.ndarray:
    """Return the indices of the texts that contain words, excluding near-duplicates.

    Near-duplicates would make their ordinary words appear predictive of the label.
    """
    index_by_signature = {}
    for batch_start, batch in _iter_window_batches(texts):
        batch_hashes = arrays.hash_strings(batch.words)[batch.numbers]
        for text_idx, (start, end) in enumerate(
            pairwise(batch.word_offsets), batch_start
        ):
            if end > start:
                word_hashes = batch_hashes[start:end]
                trigram_hashes = (
                    word_hashes
                    + 3 * np.roll(word_hashes, 1)
                    + 5 * np.roll(word_hashes, 2)
                )
                index_by_signature.setdefault(
                    np.sort(trigram_hashes)[:2].tobytes(), text_idx
                )
    return np.array(list(index_by_signature.values()), np.int64)


def _count_document_frequencies(
    texts: pa.Array,
    extract_features: Callable[[pa.Array], Features],
    is_toxic: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed feature slots and their document frequencies in clean and toxic texts."""
    doc_freqs = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for batch_start, batch in _iter_window_batches(texts):
        feature_word_ids, slots = extract_features(batch.words)
        slots = slots[np.argsort(feature_word_ids, kind="stable")]
        feature_counts = np.bincount(feature_word_ids, minlength=len(batch.words))
        offsets = arrays.lengths_to_offsets(feature_counts)
        for text_idx, (start, end) in enumerate(
            pairwise(batch.word_offsets), batch_start
        ):
            word_ids = np.unique(batch.numbers[start:end])
            doc_freqs[
                int(is_toxic[text_idx]),
                slots[
                    arrays.concat_ranges(offsets[word_ids], feature_counts[word_ids])
                ],
            ] += 1
    observed_slots = np.flatnonzero(doc_freqs.any(0))
    return observed_slots, doc_freqs[:, observed_slots].astype(np.float32)


def _select_features(
    texts: pa.Array,
    extract_features: Callable[[pa.Array], Features],
    is_toxic: np.ndarray,
    n_common: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature slots to embed, with their confidence factors and initial values.

    With few labels and many rare words, the network tends to overfit by memorising documents. Each
    feature's embedding is therefore scaled by the significance of its association with toxic
    documents (a G-test). The most frequent words are always included to provide context.
    """
    slots, doc_freqs = _count_document_frequencies(texts, extract_features, is_toxic)
    class_sizes = np.bincount(is_toxic)[:, None].astype(np.float32)
    class_rates = (doc_freqs + 0.5 * class_sizes / len(is_toxic)) / (
        class_sizes + class_sizes / len(is_toxic)
    )
    overall_rates = (doc_freqs.sum(0) + 0.5) / (len(is_toxic) + 1)
    log_likelihood_ratios = doc_freqs * np.log(class_rates / overall_rates)
    log_likelihood_ratios += (class_sizes - doc_freqs) * np.log(
        (1 - class_rates) / (1 - overall_rates)
    )
    evidence = np.where(
        class_rates[1] > class_rates[0], log_likelihood_ratios.sum(0), 0
    )

    common_idx = np.argsort(-overall_rates, kind="stable")[:n_common]
    selected_idx = np.union1d(
        np.argsort(-evidence, kind="stable")[:_NUM_INFORMATIVE_FEATURES], common_idx
    )
    significance = recurrent.sigmoid(
        evidence - min(_EVIDENCE_MIDPOINT, evidence.max() / 2)
    )
    confidence = significance.copy()
    confidence[common_idx] = np.maximum(
        significance[common_idx], overall_rates[common_idx]
    )
    initial_values = (
        significance
        / confidence
        * np.log(class_rates[1] / class_rates[0]).clip(0) ** 2
        / 64
    )
    return (
        slots[selected_idx],
        confidence[selected_idx, None].astype(np.float32),
        initial_values[selected_idx],
    )


def _reindex_features(features: Features, id_map: np.ndarray) -> Features:
    word_ids = id_map[features.words]
    return Features(word_ids[word_ids != PADDING], features.slots[word_ids != PADDING])


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows by group id."""
    columns = [np.bincount(group_ids, column, n_groups) for column in rows.T]
    return np.stack(columns, axis=1).astype(np.float32)

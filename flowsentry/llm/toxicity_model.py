"""Toxicity classifier: a recurrent network over word and character n-gram embeddings.

Each text is split into overlapping windows of words. Its score is the maximum window score, boosted
if a disjoint window also scores high, which distinguishes repeated abuse from one ambiguous word.

Labels apply to whole texts, so training alternates between selecting the top-scoring windows and
fitting on them. One channel of each embedding is initialised from a noisy-or estimate of how likely
the word or n-gram alone makes a text toxic; for words, affinity with toxic texts is a lower bound.
This guides the initial window selection and makes a few dozen toxic examples sufficient.
"""

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, replace
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowsentry.llm import gru
from flowsentry.llm.batches import bounded_ranges, lengths_to_offsets, ragged_range
from flowsentry.llm.ngrams import hashed_ngrams

_NGRAM_LENGTHS = (3, 5, 7)
_NGRAM_BITS = 18
_CUE_SCALE = 4
_AFFINITY_SCALE = 1.5
# Prior: one word in a thousand is abusive, and such words are 100x more likely in toxic texts.
_ABUSIVE_ODDS = 1e-3
_ABUSIVE_LIFT = 100
# Logit at which a second window starts to contribute to the score (a probability of about 5%).
_SUSPICIOUS_THRESHOLD = -3
_WINDOWS_PER_BATCH = 512
_TEXT_BYTES_PER_BATCH = 2 << 20
_WORDS_PER_BATCH = 1 << 17
_SEPARATORS = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


@dataclass(frozen=True)
class Settings:
    """Network architecture and training hyperparameters."""

    window: int = 32
    stride: int = 24
    vocabulary: int = 50_000
    embedding: int = 4
    hidden: int = 12
    rounds: int = 4
    steps_per_round: int = 80
    batch: int = 64
    rate: float = 0.01
    embedding_rate: float = 0.01
    seed: int = 42


class Words(NamedTuple):
    """Tokenised, dictionary-encoded texts. A text with no words has a single empty token."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
        cleaned = pa.array(
            [text.translate(_SEPARATORS).strip() for text in lowered], pa.binary()
        )
        tokens = pc.ascii_split_whitespace(cleaned.view(pa.string()))
        encoded = tokens.values.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
        )


class Windows(NamedTuple):
    """Sliding windows over ``Words.codes`` that together cover every word of every text."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: Words, settings: Settings) -> "Windows":
        sizes = np.diff(words.offsets)
        max_starts = np.maximum(sizes - settings.window, 0)
        counts = -(-max_starts // settings.stride) + 1
        text_ids = np.repeat(np.arange(len(sizes)), counts)
        starts = np.minimum(
            ragged_range(0, counts) * settings.stride, max_starts[text_ids]
        )
        return cls(
            text_ids, words.offsets[text_ids] + starts, (sizes - max_starts)[text_ids]
        )

    def read(
        self, words: Words, indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows' codes, shaped (step, window), and a mask of valid steps."""
        lengths = self.lengths[indices]
        steps = np.arange(lengths.max())[:, None]
        return (
            words.codes[self.starts[indices] + np.minimum(steps, lengths - 1)],
            steps < lengths,
        )

    def pooled(self, logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum logit and a non-negative recurrence score for each text.

        Recurrence increases with the highest logit that two non-overlapping windows both reach.
        """
        logits = logits.astype(float)
        # Shift each text above the previous ones so a single cumulative maximum works per text.
        shift = self.owners * (np.ptp(logits) + 1)
        running_max = np.maximum.accumulate(logits + shift) - shift
        offsets = lengths_to_offsets(np.bincount(self.owners))[:-1]
        prev_idx = np.searchsorted(self.starts + self.lengths, self.starts, "right") - 1
        prev_max = np.where(
            prev_idx >= offsets[self.owners], running_max[prev_idx], -np.inf
        )
        pair_max = np.maximum.reduceat(np.minimum(logits, prev_max), offsets)
        return np.maximum.reduceat(logits, offsets), np.logaddexp(
            0, pair_max - _SUSPICIOUS_THRESHOLD
        )


class Spelling(NamedTuple):
    """Word table indices and concatenated n-gram hash buckets for a set of distinct words."""

    rows: np.ndarray
    offsets: np.ndarray
    grams: np.ndarray

    @classmethod
    def of(cls, distinct_words: pa.Array, vocabulary: pa.Array) -> "Spelling":
        rows = (
            pc.index_in(distinct_words, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        word_ids, grams = hashed_ngrams(distinct_words, _NGRAM_LENGTHS, _NGRAM_BITS)
        return cls(
            rows,
            np.searchsorted(word_ids, np.arange(len(rows) + 1, dtype=np.int32)),
            grams,
        )

    def gram_owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows)), np.diff(self.offsets))

    def take(self, codes: np.ndarray) -> "Spelling":
        counts = self.offsets[codes + 1] - self.offsets[codes]
        grams = self.grams[ragged_range(self.offsets[codes], counts)]
        return Spelling(self.rows[codes], lengths_to_offsets(counts), grams)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier whose size is bounded by its settings (5 MB by default)."""

    settings: Settings
    vocabulary: pa.Array
    word_table: np.ndarray
    gram_table: np.ndarray
    weights: gru.Weights
    recurrence_weight: float = 0.0

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        scores = np.empty(len(texts))
        for start, end in bounded_ranges(
            pc.binary_length(texts).to_numpy(), _TEXT_BYTES_PER_BATCH
        ):
            words = Words.of(texts[start:end])
            windows = Windows.of(words, self.settings)
            logits = self.window_logits(
                words, Spelling.of(words.distinct, self.vocabulary), windows
            )
            max_logits, recurrence = windows.pooled(logits)
            scores[start:end] = gru.sigmoid(
                max_logits + self.recurrence_weight * recurrence
            )
        return scores

    def window_logits(
        self, words: Words, spelling: Spelling, windows: Windows
    ) -> np.ndarray:
        """Compute the network's logit for every window."""
        embeddings, logits = self.embed(spelling), []
        for start in range(0, len(windows.starts), _WINDOWS_PER_BATCH):
            codes, mask = windows.read(words, slice(start, start + _WINDOWS_PER_BATCH))
            inputs = embeddings.take(codes, axis=0).transpose(0, 2, 1)
            logits.append(gru.logits(self.weights, inputs, mask))
        return np.concatenate(logits)

    def embed(self, spelling: Spelling) -> np.ndarray:
        """Concatenate each word's embedding, its summed n-gram embeddings and a constant term."""
        count = len(spelling.rows)
        word_ids = spelling.gram_owners()
        gram_sums = [
            np.bincount(word_ids, table[spelling.grams], count)
            for table in self.gram_table
        ]
        channels = [*self.word_table[:, spelling.rows], *gram_sums, np.ones(count)]
        return np.stack(channels, axis=1, dtype=np.float32)


def train(
    texts: pa.Array, toxic: np.ndarray, settings: Settings = Settings()
) -> ToxicityModel:
    """Fit a toxicity model. Unless both classes are present, it predicts a constant score.

    That score exceeds 0.5 only if the training set is non-empty and entirely toxic.
    """
    rng = np.random.default_rng(settings.seed)
    weights = gru.initial_weights(2 * settings.embedding + 1, settings.hidden, rng)
    words = Words.of(texts)
    frequency = np.bincount(words.codes, minlength=len(words.distinct))
    most_frequent = np.argsort(-frequency, kind="stable")[: settings.vocabulary]
    vocabulary = words.distinct.take(most_frequent[frequency[most_frequent] > 1])
    word_table = np.zeros((settings.embedding, len(vocabulary) + 1), np.float32)
    gram_table = np.zeros((settings.embedding, 1 << _NGRAM_BITS), np.float32)
    model = ToxicityModel(settings, vocabulary, word_table, gram_table, weights)
    if toxic.all() or not toxic.any():
        weights["output"][:] = 0
        weights["bias"][:] = np.log((2 * toxic.sum() + 1) / (2 * (~toxic).sum() + 2))
        return model

    spelling = Spelling.of(words.distinct, vocabulary)
    windows = Windows.of(words, settings)
    word_chunks, gram_chunks = zip(*_iter_feature_occurrences(words, spelling))
    word_scores = _CUE_SCALE * _fit_noisy_or(word_chunks, toxic, word_table.shape[1])
    np.maximum.at(
        word_scores, spelling.rows, _AFFINITY_SCALE * toxic_affinity(words, toxic)
    )
    word_table[0, :-1] = word_scores[:-1]
    gram_table[0] = _CUE_SCALE * _fit_noisy_or(gram_chunks, toxic, gram_table.shape[1])
    return min(
        _train_rounds(model, words, spelling, windows, toxic), key=itemgetter(0)
    )[1]


def toxic_affinity(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Estimate the probability that each distinct word is abusive from its own occurrences.

    This captures insults that only co-occur with others, which `_fit_noisy_or` explains away. A
    word counts once per text and once per pair of neighbours, so near-duplicates add no evidence.
    """
    codes = words.codes.astype(np.int64)
    text_ids = np.repeat(np.arange(len(toxic)), np.diff(words.offsets))
    contexts = (np.roll(codes, 1) * 1_000_003 + np.roll(codes, -1)) & 0xFFFFFFFF

    def count_occurrences(mask: np.ndarray) -> np.ndarray:
        deduped = (
            _distinct(codes[mask] << 32 | key[mask]) >> 32
            for key in (text_ids, contexts)
        )
        return np.minimum(
            *(np.bincount(ids, minlength=len(words.distinct)) for ids in deduped)
        )

    n_toxic = count_occurrences(toxic[text_ids])
    n_clean = count_occurrences(~toxic[text_ids])
    n_total = n_toxic + n_clean
    mean_lift = 1 + (_ABUSIVE_LIFT - 1) * n_toxic.sum() / n_total.sum()
    log_likelihood_ratio = n_toxic * np.log(_ABUSIVE_LIFT) - n_total * np.log(mean_lift)
    return gru.sigmoid(log_likelihood_ratio + np.log(_ABUSIVE_ODDS))


def _train_rounds(
    model: ToxicityModel,
    words: Words,
    spelling: Spelling,
    windows: Windows,
    toxic: np.ndarray,
) -> Iterator[tuple[float, ToxicityModel]]:
    """Train on each text's top-scoring window, yielding (loss, calibrated model) per round."""
    settings = model.settings
    optimiser = gru.Adam(model.weights)
    rng = np.random.default_rng(settings.seed)
    last_indices = np.cumsum(np.bincount(windows.owners)) - 1
    word_scores = model.embed(spelling)[:, :-1].sum(axis=1)[words.codes]
    word_scores = np.append(0, np.cumsum(word_scores, dtype=float))
    window_scores = (
        word_scores[windows.starts + windows.lengths] - word_scores[windows.starts]
    )
    top_windows = np.lexsort([window_scores, windows.owners])[last_indices]
    clean_windows = np.flatnonzero(~toxic[windows.owners])
    per_pool = settings.batch // 4
    for round_idx in range(settings.rounds):
        pools = (
            clean_windows,
            top_windows[~toxic],
            top_windows[toxic],
            top_windows[toxic],
        )
        for _ in range(settings.steps_per_round):
            sampled = np.concatenate([rng.choice(pool, per_pool) for pool in pools])
            codes, mask = windows.read(words, sampled)
            # A truncated clean text is still clean, so truncate to train on short texts too.
            mask[:, :per_pool] &= np.arange(len(codes))[:, None] < rng.geometric(
                0.15, per_pool
            )
            labels = toxic[windows.owners[sampled]].astype(np.float32)
            _train_step(
                model,
                optimiser,
                spelling,
                codes,
                mask,
                labels,
                1 - round_idx / settings.rounds,
            )
        window_scores = model.window_logits(words, spelling, windows)
        top_windows = np.lexsort([window_scores, windows.owners])[last_indices]
        yield _calibrate(model, *windows.pooled(window_scores), toxic)


def _calibrate(
    model: ToxicityModel,
    max_logits: np.ndarray,
    recurrence: np.ndarray,
    toxic: np.ndarray,
) -> tuple[float, ToxicityModel]:
    """Grid-search the bias shift and recurrence weight; return the text-level loss and a new model.

    Both are L2-regularised, so they stay near 0 when window logits alone separate the classes.
    """
    grid = np.meshgrid(np.linspace(-6, 4, 41), np.linspace(0, 2, 11))
    shifts, weights = (axis.ravel() for axis in grid)
    logits = max_logits + shifts[:, None] + weights[:, None] * recurrence
    losses = np.sum(np.logaddexp(0, logits) - toxic * logits, axis=1)
    best = np.argmin(losses + (shifts**2 + weights**2) / 2)
    calibrated = replace(deepcopy(model), recurrence_weight=float(weights[best]))
    calibrated.weights["bias"] += shifts[best]
    return losses[best], calibrated


def _train_step(
    model: ToxicityModel,
    optimiser: gru.Adam,
    spelling: Spelling,
    codes: np.ndarray,
    mask: np.ndarray,
    labels: np.ndarray,
    lr_scale: float,
) -> None:
    """Run one training step: Adam for the network, and SGD for the embeddings in the batch."""
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    spelling = spelling.take(unique_codes)
    inputs = model.embed(spelling)[inverse].transpose(0, 2, 1)
    d_weights, d_inputs = gru.gradients(model.weights, inputs, mask, labels)
    optimiser.step(d_weights, lr_scale * model.settings.rate)
    updates = np.zeros((len(unique_codes), inputs.shape[1]), np.float32)
    np.add.at(
        updates,
        inverse,
        d_inputs.transpose(0, 2, 1) * (lr_scale * model.settings.embedding_rate),
    )
    word_updates, gram_updates = np.split(updates[:, :-1], 2, axis=1)
    np.subtract.at(model.word_table.T, spelling.rows, word_updates)
    np.subtract.at(
        model.gram_table.T, spelling.grams, gram_updates[spelling.gram_owners()]
    )


def _iter_feature_occurrences(
    words: Words, spelling: Spelling
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of distinct ``text << 32 | feature`` keys for word rows and n-gram buckets."""
    sizes = np.diff(words.offsets)
    for start, end in bounded_ranges(sizes, _WORDS_PER_BATCH):
        text_ids = np.repeat(np.arange(start, end), sizes[start:end])
        pairs = _distinct(
            text_ids << 32 | words.codes[words.offsets[start] : words.offsets[end]]
        )
        text_ids = pairs >> 32 << 32
        features = spelling.take(pairs & 0xFFFFFFFF)
        gram_pairs = text_ids[features.gram_owners()] | features.grams
        yield _distinct(text_ids | features.rows), _distinct(gram_pairs)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _fit_noisy_or(
    chunks: tuple[np.ndarray, ...], toxic: np.ndarray, n_features: int
) -> np.ndarray:
    """Estimate each feature's probability of causing a toxic label by expectation maximisation.

    Responsibility for a toxic text is shared among its features. Features that are rare, or that
    only co-occur with stronger predictors, end up near 0.
    """
    doc_freq = sum(
        np.bincount(pairs & 0xFFFFFFFF, minlength=n_features) for pairs in chunks
    )
    toxic_pairs = np.concatenate([pairs[toxic[pairs >> 32]] for pairs in chunks])
    text_ids = toxic_pairs >> 32
    feature_ids = toxic_pairs & 0xFFFFFFFF
    toxic_rate = np.bincount(feature_ids, minlength=n_features) / (doc_freq + 4)
    probs = np.where(toxic_rate > toxic.mean(), toxic_rate**4, 0)
    for _ in range(30):
        active = probs[feature_ids] > 1e-6
        text_ids = text_ids[active]
        feature_ids = feature_ids[active]
        text_probs = 1 - 0.99 * np.exp(
            np.bincount(text_ids, np.log1p(-probs)[feature_ids], len(toxic))
        )
        probs *= np.bincount(feature_ids, 1 / text_probs[text_ids], n_features) / (
            doc_freq + 4
        )
    return probs

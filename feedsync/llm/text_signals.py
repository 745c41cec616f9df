"""Heuristic labelling functions and hashed text features for the quality classifier."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedsync.llm import ragged

GOOD, ABSTAIN, BAD = 1, 0, -1
N_FEATURES = 2**14

# Character classes. A word's shape is its class sequence with runs collapsed: "Hello," -> "Xx,".
_LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(6)
_STOPS, _SYMBOLS = ".?!…。？！।؟", "#%&*@/\\_{}"

# Scripts written without spaces are split into two-character words.
_UNSPACED_SCRIPT_PATTERN = r"([\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}]{2})"


@cache
def _character_class(point: int) -> int:
    character = chr(point)
    category = unicodedata.category(chr(point))
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "P" and character not in _SYMBOLS:
        return _STOP if character in _STOPS else _PAUSE
    return _DIGIT if category[0] == "N" else _SYMBOL


class WordBatch:
    """A batch of texts split into words, with word statistics computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        if (ragged.byte_values(texts)[0] >= 0xE0).any():
            texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \1")
        word_lists = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        self.bounds = ragged.sizes_to_bounds(non_empty)[word_lists.offsets.to_numpy()]
        self.counts, self._text_of = np.diff(self.bounds), ragged.segment_ids(
            self.bounds
        )
        encoded = word_lists.flatten().filter(non_empty).dictionary_encode()
        self._kinds = encoded.indices.to_numpy()

        self._points, self._kind_bounds = ragged.code_points(encoded.dictionary)
        unique_points = np.flatnonzero(np.bincount(self._points))
        class_lookup = np.zeros(self._points.max(initial=0) + 1, np.int8)
        class_lookup[unique_points] = [
            _character_class(point) for point in unique_points.tolist()
        ]
        self._classes = class_lookup[self._points]
        self.lower, self.upper, self.digits, self.stops, self.pauses, self.symbols = (
            ragged.segment_sums(self._classes == class_id, self._kind_bounds)
            for class_id in range(6)
        )
        self.letters = self.lower + self.upper

    def mean(self, vocab_values: np.ndarray) -> np.ndarray:
        """Return the mean over each text's words, given one value per distinct word."""
        return self.share(vocab_values[self._kinds])

    def share(self, word_values: np.ndarray) -> np.ndarray:
        return ragged.segment_sums(word_values, self.bounds) / self.counts.clip(1)

    @cached_property
    def stutters(self) -> np.ndarray:
        """Mask of words that repeat either of the two preceding words."""
        word_ids = self._kinds
        return (word_ids == self._back(word_ids, 1)) | (
            word_ids == self._back(word_ids, 2)
        )

    @cached_property
    def echoes(self) -> np.ndarray:
        """Mask of words that end a trigram already seen in the same text."""
        trigram_hashes = self._text_of << 32
        for lag in range(3):
            trigram_hashes = ragged.mix64(
                trigram_hashes + self._back(self._kinds, lag)
            ).view(np.int64)
        # Pack the position into the low bits so each trigram sorts after its earlier occurrences.
        position_bits = len(trigram_hashes).bit_length()
        keys = np.sort(
            trigram_hashes >> position_bits << position_bits
            | np.arange(len(trigram_hashes))
        )
        is_repeat = np.zeros(len(keys), bool)
        is_repeat[keys[1:] % (1 << position_bits)] = np.diff(keys >> position_bits) == 0
        return is_repeat

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labeller."""
        return np.column_stack([labeller.vote(self) for labeller in LABELLERS])

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature vectors as indices, values and bounds.

        Each word contributes three hashed features: the word itself, its shape with repetition
        flags, and its shape bigram with the previous word. Values are square roots of relative
        frequencies, which normalises for text length.
        """
        is_run_start = np.diff(self._classes, prepend=-1) != 0
        is_run_start[self._kind_bounds[:-1]] = True
        # Keep repeated sentence terminators in the shape to distinguish "no!!" from "no!".
        is_run_start |= self._classes == _STOP
        shape_bounds = ragged.sizes_to_bounds(is_run_start)[self._kind_bounds]
        shapes = _hash_sequences(self._classes[is_run_start], shape_bounds)[self._kinds]
        hashes = [
            _hash_sequences(self._points, self._kind_bounds)[self._kinds]
            % (N_FEATURES // 2)
            * 2,
            (shapes + self.stutters + 2 * self.echoes) % (N_FEATURES // 2) * 2 + 1,
            (shapes * 31 + self._back(shapes, 1)) % (N_FEATURES // 2) * 2 + 1,
        ]
        flat_indices, counts = np.unique(
            self._text_of * N_FEATURES + hashes, return_counts=True
        )
        text_ids, indices = np.divmod(flat_indices, N_FEATURES)
        bounds = np.searchsorted(text_ids, np.arange(len(self.bounds)))
        return indices, np.sqrt(counts / self.counts[text_ids]), bounds

    def _back(self, word_values: np.ndarray, lag: int) -> np.ndarray:
        """Return the value ``lag`` words earlier in the same text, or -1 if there is none."""
        lagged = np.append(
            np.roll(word_values, lag), np.full(lag, -1, word_values.dtype)
        )
        lagged[self.bounds[:, None] + np.arange(lag)] = -1
        return lagged[: len(word_values)]


def _hash_sequences(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    positions = np.arange(len(values)) - np.repeat(bounds[:-1], np.diff(bounds))
    return ragged.segment_sums(
        ragged.mix64(positions << 32 | values + 1).view(np.int64), bounds
    )


@dataclass(frozen=True)
class Labeller:
    """Labelling function that votes good or bad on a metric and abstains between its thresholds."""

    name: str
    measure: Callable[[WordBatch], np.ndarray]
    good_up_to: float
    bad_from: float
    min_words: int = 1

    def vote(self, words: WordBatch) -> np.ndarray:
        metric = self.measure(words)
        conditions = [
            words.counts < self.min_words,
            metric >= self.bad_from,
            metric <= self.good_up_to,
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN).astype(np.int8)


def _irregular_word_ratio(words: WordBatch) -> np.ndarray:
    return words.mean((words.lower == 0) | (words.symbols > 0) | (words.stops > 1))


def _mean_sentence_length(words: WordBatch) -> np.ndarray:
    """Return each text's mean words per sentence, or its word count if it has no sentences."""
    n_sentences = words.mean((words.stops == 1) & (words.symbols == 0)) * words.counts
    return words.counts / n_sentences.clip(1)


LABELLERS = (
    Labeller("symbols", lambda w: w.mean(w.symbols > 0), 0.05, 0.2),
    Labeller("signs", lambda w: w.mean(w.symbols + w.stops), 0.3, 0.45, min_words=12),
    Labeller(
        "piled_signs",
        lambda w: w.mean(w.symbols + w.stops > 1),
        0.05,
        0.25,
        min_words=2,
    ),
    Labeller(
        "capitals",
        lambda w: w.mean((w.upper > 1) & (w.lower == 0)),
        0.1,
        0.3,
        min_words=2,
    ),
    Labeller("odd_words", _irregular_word_ratio, 0.15, 0.3, min_words=2),
    Labeller("stutters", lambda w: w.share(w.stutters), 0.1, 0.25, min_words=5),
    Labeller("echoes", lambda w: w.share(w.echoes), 0.2, 0.5, min_words=8),
    Labeller("no_sentences", _mean_sentence_length, 40, 100, min_words=20),
)

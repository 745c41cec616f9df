"""Language identification with span detection for mixed-language text.

Each word's script restricts its candidate languages, a character n-gram naive Bayes model scores
the candidates, and Viterbi decoding labels the word sequence with a penalty per language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedsync.errors import InputError
from feedsync.llm import ragged
from feedsync.llm.kernels import (
    SLICE_SIZE,
    map_batches,
    iter_slices,
    sanitize_text,
    with_kernel_columns,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Unicode ranges of common scripts. All other letters are assigned to _OTHER_SCRIPT.
_SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_OTHER_SCRIPT = len(_SCRIPT_RANGES) + 1
_ACCENT = len(_SCRIPT_RANGES) + 2

# Minimum fraction of a language's words in a script for it to be a candidate for that script.
_MIN_SCRIPT_SHARE = 0.01

_ORDERS, _BUCKET_BITS = 4, 16
_BUCKETS = 2**_BUCKET_BITS

# Fixed-point units per nat. Integer scores make path comparisons exact.
_LOG_PROB_SCALE = 16
_EXCLUDED_SCORE = -2000 * _LOG_PROB_SCALE
_CHUNK_SIZE = 64


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log probabilities and a script mask for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    scripts: np.ndarray


def train_language_model(
    docs: DataFrame, text_col: str = "text", label_col: str = "lang"
) -> LanguageModel:
    """Train a model from the n-gram and script counts of all labelled rows.

    Counts are pre-aggregated per task, so the number of languages bounds shuffle and collect size.
    """
    labelled_df = docs.select(
        col(label_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    labelled_df = labelled_df.dropna()
    label_rows = labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(label_rows) > MAX_LANGUAGES:
        raise InputError(f"{label_col} has over {MAX_LANGUAGES} values")
    languages = sorted(row["lang"] for row in label_rows)
    shape = len(languages), _BUCKETS + _ACCENT

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for language in batch["lang"].unique():
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    counts[languages.index(language.as_py())] += _WordBatch(
                        texts
                    ).counts()
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})

    totals = (
        map_batches(labelled_df, "cell long, n double", count_features)
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    has_data = counts.any(axis=1)
    ngram_counts, script_counts = np.hsplit(counts[has_data], [_BUCKETS])
    # Smooth with the mean distribution so unseen n-grams do not favour low-resource languages.
    ngram_probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    smoothed = ngram_probs + 0.01 * (ngram_probs.sum(axis=0) + 1 / _BUCKETS) / (
        len(ngram_probs) + 1
    )
    return LanguageModel(
        tuple(
            language for language, is_trained in zip(languages, has_data) if is_trained
        ),
        np.log(smoothed).astype(np.float32),
        script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``. Each language switch costs ``switch_penalty`` nats.

    Each span has a ``lang`` and zero-based ``start`` and ``end`` code point offsets. ``lang_pred``
    is the language covering the most letters, with ties broken by name. ``score``, from 0 to 1, is
    its fraction of the letters times the model's confidence in it. Letters in scripts unknown to
    the model count towards no language. Null texts and texts without letters get ``und``, score 0
    and no spans, as do all texts if the model is empty.

    Texts are never truncated. Rows are labelled independently, so duplicates are preserved and
    empty input gives empty output. Existing columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    penalty = max(round(switch_penalty * _LOG_PROB_SCALE), 1)
    return with_kernel_columns(
        docs,
        sanitize_text(text_col),
        "lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>",
        lambda texts: _identify_batch(texts, broadcast_model.value, penalty),
        slice_size=SLICE_SIZE * 4 // max(len(model.languages), 4),
    )


def viterbi_decode(scores: np.ndarray, bounds: np.ndarray, penalty: int) -> np.ndarray:
    """Return each word's language on its text's best path. ``scores`` has one row per language."""
    gaps = _compute_score_gaps(scores, bounds, penalty)
    n_words = scores.shape[1]
    # When backtracking, a path stays in its language until the score gap reaches the full penalty.
    switches = np.where(gaps <= -penalty, np.arange(n_words, dtype=np.int32), -1)
    np.maximum.accumulate(switches, axis=1, out=switches)
    start_labels = np.full(n_words, -1)
    first, last = bounds[:-1], bounds[1:] - 1
    while (is_active := last >= first).any():
        first, last = first[is_active], last[is_active]
        language = gaps[:, last].argmax(axis=0)
        last = np.maximum(switches[language, last], first - 1)
        start_labels[last + 1] = language
    span_starts = np.flatnonzero(start_labels >= 0)
    return np.repeat(start_labels[span_starts], np.diff(span_starts, append=n_words))


def _compute_score_gaps(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> np.ndarray:
    """Return each language's best path score minus the overall best, per word, floored at -penalty.

    Chunks are processed in lockstep, and a chunk is recomputed if its predecessor's final state
    changed. Clipping the gaps limits the effect of the initial state, so two passes usually suffice.
    """
    positions = np.arange(scores.shape[1]) - np.repeat(bounds[:-1], np.diff(bounds))
    starts = np.flatnonzero(positions % _CHUNK_SIZE == 0)
    sizes = np.diff(starts, append=bounds[-1])
    dependent_chunks = np.flatnonzero(positions[starts])
    gaps = np.zeros_like(scores)
    initial_gaps = np.zeros((len(scores), len(starts)), scores.dtype)
    pending = np.arange(len(starts))
    while len(pending):
        order, steps = ragged.iter_lockstep(starts[pending], sizes[pending])
        gap = initial_gaps[:, pending[order]]
        for word_indices in steps:
            gap = gap[:, : len(word_indices)] + scores.take(word_indices, axis=1)
            gaps[:, word_indices] = gap = np.maximum(gap - gap.max(axis=0), -penalty)
        boundary_gaps = gaps[:, starts[dependent_chunks] - 1]
        pending = dependent_chunks[
            (boundary_gaps != initial_gaps[:, dependent_chunks]).any(axis=0)
        ]
        initial_gaps[:, dependent_chunks] = boundary_gaps
    return gaps


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: int) -> list:
    words = _WordBatch(texts)
    n_texts = len(texts)
    n_languages = len(model.languages)
    names = pa.array([*model.languages, UNDETERMINED])
    if not n_languages or not len(words.starts):
        empty = words.starts[:0]
        spans = ragged.as_records(
            empty, n_texts, lang=names[:0], start=empty, end=empty
        )
        return [pa.repeat(UNDETERMINED, n_texts), np.zeros(n_texts), spans]

    scores = words.scores(model)
    text_ids = ragged.segment_ids(words.bounds)
    labels = viterbi_decode(scores, words.bounds, penalty)
    cells = text_ids * n_languages + labels
    word_lengths = words.ends - words.starts
    letter_counts = np.bincount(
        cells, word_lengths * words.in_scripts_of(model), n_texts * n_languages
    )
    letter_counts = letter_counts.reshape(n_texts, n_languages)
    total_letters = ragged.segment_sums(word_lengths, words.bounds)
    dominant = np.where(total_letters > 0, letter_counts.argmax(axis=1), n_languages)
    logits = (
        ragged.segment_sums(scores * (labels == dominant[text_ids]), words.bounds)
        / _LOG_PROB_SCALE
    )
    confidence = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)

    first = np.flatnonzero(np.diff(cells, prepend=-1))
    last = np.flatnonzero(np.diff(cells, append=-1))
    spans = ragged.as_records(
        text_ids[first],
        n_texts,
        lang=names.take(labels[first]),
        start=words.starts[first] - words.origins[text_ids[first]],
        end=words.ends[last] - words.origins[text_ids[last]],
    )
    return [
        names.take(dominant),
        confidence * letter_counts.max(axis=1) / total_letters.clip(1),
        spans,
    ]


@cache
def _build_script_table() -> np.ndarray:
    """Map each code point to a one-based script ID, or 0 if it is not a letter or combining mark."""
    scripts = np.full(0x110000, _OTHER_SCRIPT, np.int8)
    for script, ranges in enumerate(_SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            scripts[first : last + 1] = script
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    for pattern, value in ((r"\P{L}+", 0), (r"\p{M}+", _ACCENT)):
        for match in regex.finditer(pattern, all_chars):
            scripts[match.start() : match.end()] = value
    return scripts


class _WordBatch:
    """Texts tokenized into lowercase words: runs of same-script letters and their combining marks."""

    def __init__(self, texts: pa.Array):
        code_points, self.origins = ragged.code_points(pc.utf8_lower(texts))
        scripts = np.append(_build_script_table()[code_points], np.int8(0))
        accents = np.flatnonzero(scripts == _ACCENT)
        is_text_start = np.isin(accents, self.origins)
        is_run_start = is_text_start | (np.diff(accents, prepend=-2) > 1)
        scripts[accents] = np.where(is_text_start, 0, scripts[accents - 1])[
            is_run_start
        ][np.cumsum(is_run_start) - 1]

        is_boundary = np.diff(scripts, prepend=np.int8(0)) != 0
        is_boundary[self.origins] = True
        run_bounds = np.flatnonzero(is_boundary)
        is_word = scripts[run_bounds[:-1]] > 0
        self.starts = run_bounds[:-1][is_word]
        self.ends = run_bounds[1:][is_word]
        self.bounds = np.searchsorted(self.starts, self.origins)
        letters = code_points[scripts[:-1] > 0], ragged.sizes_to_bounds(
            self.ends - self.starts
        )
        self._letters, self._letter_bounds, self._which = ragged.distinct(*letters)
        self._scripts = _build_script_table()[self._letters[self._letter_bounds[:-1]]]

    def counts(self) -> np.ndarray:
        """Return the n-gram count per hash bucket, followed by the word count per script."""
        word_counts = np.bincount(self._which)
        ngram_counts = np.zeros(_BUCKETS)
        for buckets, bounds in self._grams():
            ngram_counts += np.bincount(
                buckets, np.repeat(word_counts, np.diff(bounds)), _BUCKETS
            )
        return np.append(ngram_counts, np.bincount(self._scripts, word_counts, _ACCENT))

    def in_scripts_of(self, model: LanguageModel) -> np.ndarray:
        """Return a mask of the words whose script has a candidate language in the model."""
        return model.scripts.any(axis=0)[self._scripts][self._which]

    def scores(self, model: LanguageModel) -> np.ndarray:
        """Return each word's log likelihood per language, relative to its most likely language."""
        total = sum(
            ragged.segment_sums(model.weights.take(buckets, axis=1), bounds)
            for buckets, bounds in self._grams()
        )
        # Average over n-gram orders, since each letter contributes to every order.
        scores = (total - total.max(axis=0)) * _LOG_PROB_SCALE / _ORDERS
        is_candidate = model.scripts[:, self._scripts]
        scores = np.where(
            is_candidate, scores.clip(_EXCLUDED_SCORE / 2), _EXCLUDED_SCORE
        )
        return (scores - scores.max(axis=0)).astype(np.int32).take(self._which, axis=1)

    def _grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hash buckets and bounds of the space-padded distinct words for each n-gram order."""
        pad_positions = np.repeat(self._letter_bounds, 2)[1:-1]
        padded = np.insert(self._letters, pad_positions, ord(" "))
        sizes = np.diff(self._letter_bounds) + 2
        remaining = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(padded))
        hashes = np.zeros_like(padded)
        for offset in range(_ORDERS):
            hashes = ((hashes ^ hashes >> 15) + np.roll(padded, -offset)) * np.uint32(
                0x9E3779B1
            )
            yield hashes[
                remaining > offset
            ] >> 32 - _BUCKET_BITS, ragged.sizes_to_bounds(sizes - offset)

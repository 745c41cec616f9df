"""Exact token counts for a byte-level BPE tokenizer, compiled into two deterministic transducers.

The first splits text into words according to the pre-tokenizer pattern. The second consumes each
word's bytes and emits the change in token count per transition. Tokens are never materialized.
"""

import json
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from feedsync.errors import InputError
from feedsync.llm import ragged
from feedsync.llm.kernels import sanitize_text, with_kernel_columns
from feedsync.llm.transducers import TransducerScan

# Pre-tokenizer input symbols. Each symbol encodes the pattern's lookahead: whether whitespace
# directly precedes a word, and whether an apostrophe starts a contraction such as 's or 'll.
(
    _LETTER,
    _DIGIT,
    _SIGN,
    _BLANK,
    _LAST_SPACE,
    _LAST_BLANK,
    _SHORT_ENDING,
    _LONG_ENDING,
) = range(8)
_START, _LETTERS, _DIGITS, _SIGNS, _BLANKS, _SPACED, _ONE_MORE, _TWO_MORE = range(8)
_RUN_STATES = {_LETTER: _LETTERS, _DIGIT: _DIGITS, _SIGN: _SIGNS, _BLANK: _BLANKS}
_CONTRACTION_SUFFIXES = {
    _SHORT_ENDING: ["s", "t", "m", "d"],
    _LONG_ENDING: ["re", "ve", "ll"],
}

# A worker clears its transition cache once it exceeds this many entries (about 150 MB).
_MAX_TRANSITIONS = 600_000


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library's count without added special tokens.

    Null and empty texts have 0 tokens, and a special token that appears in a text counts as one.
    Texts are never truncated. Rows are counted independently, so duplicates are preserved and
    empty input gives empty output. An existing ``n_tokens`` column is overwritten.
    """
    definition = read_byte_bpe(tokenizer_path)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [_load_token_counter(definition).count(texts)]

    return with_kernel_columns(
        docs_df, sanitize_text(text), "n_tokens long", count_batch
    )


def read_byte_bpe(tokenizer_path: str) -> str:
    """Read the tokenizer JSON, requiring plain byte-level BPE with the default split pattern."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, options),
    ]
    for token in config["added_tokens"]:
        unsupported += [token["lstrip"], token["rstrip"], token["single_word"]]
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported):
        raise InputError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return definition


def _split_transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the pre-tokenizer's next state and whether the symbol starts a word."""
    if state in (_ONE_MORE, _TWO_MORE):
        return (_START if state == _ONE_MORE else _ONE_MORE), False
    if symbol in _RUN_STATES:
        return _RUN_STATES[symbol], state not in (_RUN_STATES[symbol], _SPACED)
    if symbol not in _CONTRACTION_SUFFIXES:
        return (_SPACED if symbol == _LAST_SPACE else _START), True
    if state in (_SIGNS, _SPACED):
        return _SIGNS, False
    return (_ONE_MORE if symbol == _SHORT_ENDING else _TWO_MORE), True


_SPLIT_TABLE = [
    _split_transition(state, symbol) for state in range(8) for symbol in range(8)
]
_SPLIT_STATES, _SPLIT_OPENS = map(np.array, zip(*_SPLIT_TABLE))


def _split_step(
    states: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    transitions = states * 8 + symbols
    return _SPLIT_STATES[transitions], _SPLIT_OPENS[transitions]


@cache
def _character_class(point: int) -> int:
    """Classify a code point using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
    return next(
        (
            k
            for k, prefix in examples.items()
            if len(pre_tokenize(prefix + chr(point))) == 1
        ),
        _BLANK,
    )


def _find_word_starts(texts: pa.Array) -> np.ndarray:
    """Return a mask of the characters that start a word."""
    points, bounds = ragged.code_points(texts)
    class_lookup = np.zeros(points.max(initial=0) + 1, np.int8)
    unique_points = np.flatnonzero(np.bincount(points))
    class_lookup[unique_points] = [
        _character_class(point) for point in unique_points.tolist()
    ]
    symbols = class_lookup[points]
    continues_text = np.ones(len(points) + 1, bool)
    continues_text[bounds] = False

    is_whitespace = symbols == _BLANK
    whitespace_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & continues_text[1:-1]
    )
    symbols[whitespace_ends] = np.where(
        points[whitespace_ends] == ord(" "), _LAST_SPACE, _LAST_BLANK
    )
    apostrophes = np.flatnonzero(points == ord("'"))
    for symbol, suffixes in _CONTRACTION_SUFFIXES.items():
        for suffix in suffixes:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[continues_text[positions + offset]]
                positions = positions[points[positions + offset] == ord(letter)]
            symbols[positions] = symbol
    return TransducerScan(_split_step, symbols, bounds).outputs().view(bool)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, else one from U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_points)) for byte in range(256)
    ]


class TokenCounter(dict):
    """Byte-level transducer for the BPE merge rules; the dictionary caches its transitions.

    A state is the current word's suffix after the last token boundary that no further byte can
    change. Each transition emits the change in the word's token count. There are too many states
    to enumerate, so transitions are compiled lazily on first use.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self._stems = {
            token[:n] for token in map("".join, merges) for n in range(len(token))
        }
        special_tokens = sorted(
            (t["content"] for t in config["added_tokens"]), key=len, reverse=True
        )
        self._special_pattern = "|".join(rf"\Q{token}\E" for token in special_tokens)
        self._spellings = _bytes_to_unicode()
        self._forget()

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._special_pattern:
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(texts, self._special_pattern)
        bounds = segments.offsets.to_numpy()
        return (
            ragged.segment_sums(self._count_ordinary(segments.flatten()) + 1, bounds)
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        if len(self) > _MAX_TRANSITIONS:
            self._forget()
        data, bounds = ragged.byte_values(texts)
        word_starts = np.flatnonzero(data & 0xC0 != 0x80)[_find_word_starts(texts)]
        *unique_words, word_ids = ragged.distinct(
            data, np.append(word_starts, len(data))
        )
        counts = TransducerScan(self._step, *unique_words).totals()
        return ragged.segment_sums(
            counts[word_ids], np.searchsorted(word_starts, bounds)
        )

    def _forget(self) -> None:
        self.clear()
        # For each state, track the length of the last token of each of its prefixes.
        self._states, self._last_sizes, self._numbers = [""], [(0,)], {"": 0}

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = pa.array(states * 256 + symbols).dictionary_encode()
        transitions = map(self.__getitem__, keys.dictionary.to_numpy().tolist())
        packed = np.fromiter(transitions, np.int64)[keys.indices.to_numpy()]
        return packed & 0xFFFFFFFF, packed >> 32

    def __missing__(self, key: int) -> int:
        state, byte = divmod(key, 256)
        word = self._states[state] + self._spellings[byte]
        sizes = (*self._last_sizes[state], len(self._last_token(word)))

        # For any continuation, a token starts at one of these boundaries, and the tokens before it
        # depend only on that prefix. A boundary shared by all such prefixes can no longer change.
        boundaries = {n for n in range(len(word)) if word[n:] in self._stems} | {
            len(word)
        }
        while len(boundaries) > 1:
            boundaries.remove(last := max(boundaries))
            boundaries.add(last - sizes[last])
        (stable_boundary,) = boundaries

        suffix = word[stable_boundary:]
        if suffix not in self._numbers:
            self._numbers[suffix] = len(self._states)
            self._states.append(suffix)
            self._last_sizes.append(
                self._prefix_sizes(suffix) if stable_boundary else sizes
            )
        count_delta = _count_tokens_before(sizes, len(word)) - _count_tokens_before(
            sizes, len(word) - 1
        )
        self[key] = transition = count_delta << 32 | self._numbers[suffix]
        return transition

    def _prefix_sizes(self, word: str) -> tuple[int, ...]:
        return 0, *(len(self._last_token(word[: n + 1])) for n in range(len(word)))

    def _last_token(self, word: str) -> str:
        tokens, ranks = list(word), self._ranks
        while candidates := [
            (ranks[p], n) for n, p in enumerate(pairwise(tokens)) if p in ranks
        ]:
            merge_index = min(candidates)[1]
            tokens[merge_index] += tokens.pop(merge_index + 1)
        return tokens[-1]


def _count_tokens_before(last_token_sizes: tuple[int, ...], place: int) -> int:
    count = 0
    while place:
        place = place - last_token_sizes[place]
        count = count + 1
    return count


@lru_cache(maxsize=1)
def _load_token_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)

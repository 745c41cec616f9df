"""Licence detection using SPDX templates compiled into word-level automata.

Text outside the markup below is required and must match word for word.

    <<beginOptional>> ... <<endOptional>>    optional block, matched in full or skipped
    <<var;name="holder";match=".+">>         wildcard: one or more words, or zero or more with ".*"
    <<var;name="verb";match="is|has been">>  one of the listed alternatives

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Matching
therefore ignores ASCII case, punctuation, line breaks and comment markers.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedsync.errors import InputError
from feedsync.llm import ragged
from feedsync.llm.kernels import sanitize_text, with_kernel_columns
from feedsync.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES

_WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_IS_WORD_BYTE = np.array(
    [bool(_WORD_PATTERN.match(bytes([byte]))) for byte in range(256)]
)
_TAG_PATTERN = re.compile(r"(<<(?:beginOptional|endOptional|var)\b.*?>>)", re.DOTALL)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    text: str = "text",
    max_free_words: int = 20,
) -> DataFrame:
    """Match texts against (label, markup) ``templates`` and add ``n_words`` and ``matches``.

    Each match has a ``label``, zero-based ``first_word`` and ``last_word`` indices, and
    ``fixed_words``, the number of literal template words matched. If several matches of a template
    end at the same word, the one with the most literal words is kept, with ties going to the
    shortest. A wildcard matches at most ``max_free_words`` words.

    Null and empty texts have no words or matches. Texts are never truncated. Rows are scanned
    independently, so duplicates are preserved and empty input gives empty output. Existing columns
    with the output names are overwritten.
    """
    automata = [compile_template(markup, max_free_words) for _, markup in templates]
    labels = pa.array([label for label, _ in templates])
    vocabulary = sorted({word for automaton in automata for word in automaton.words()})

    def scan_batch(texts: pa.Array) -> list:
        words = _WordBatch(texts, vocabulary)
        accepted = [automaton.run(words) for automaton in automata]
        template_ids = np.repeat(
            np.arange(len(accepted)), [threads.shape[1] for threads in accepted]
        )
        accepted = np.vstack([template_ids, np.hstack(accepted)])
        template_ids, start, end, literal_counts = accepted[
            :, np.argsort(accepted[1], kind="stable")
        ]
        text_ids = words.text_of[start]
        matches = ragged.as_records(
            text_ids,
            len(texts),
            label=labels.take(template_ids),
            first_word=start - words.bounds[text_ids],
            last_word=end - 1 - words.bounds[text_ids],
            fixed_words=literal_counts,
        )
        return [np.diff(words.bounds), matches]

    match_schema = (
        "struct<label: string, first_word: long, last_word: long, fixed_words: long>"
    )
    return with_kernel_columns(
        docs,
        sanitize_text(text),
        f"n_words long, matches array<{match_schema}>",
        scan_batch,
    )


class _WordBatch:
    """Tokenized texts encoded as template vocabulary IDs, with -1 for out-of-vocabulary words."""

    def __init__(self, texts: pa.Array, vocabulary: list[bytes]):
        data, byte_bounds = ragged.byte_values(pc.ascii_lower(texts))
        is_word_byte = _IS_WORD_BYTE[data]
        is_boundary = np.diff(is_word_byte, prepend=False, append=False)
        is_boundary[byte_bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        is_word = is_word_byte[run_bounds[:-1]]
        words = ragged.as_binaries(data, run_bounds).filter(is_word)
        codes = pc.index_in(words, pa.array(vocabulary, pa.large_binary())).fill_null(
            -1
        )
        self.bounds = np.searchsorted(run_bounds[:-1][is_word], byte_bounds)
        self.text_of = np.append(ragged.segment_ids(self.bounds), -1)
        self._codes = np.append(codes, -1)
        self._known = np.flatnonzero(self._codes >= 0)
        self._code_of = {word: code for code, word in enumerate(vocabulary)}

    def places_of(self, word: bytes) -> np.ndarray:
        return self._known[self.stands(word, self._known)]

    def stands(self, word: bytes, positions: np.ndarray) -> np.ndarray:
        return self._codes[positions] == self._code_of[word]


@dataclass
class Automaton:
    """An acyclic NFA whose last state is the accepting state.

    Each state stores its incoming edges from earlier states. An edge consumes either one literal
    word or, for a wildcard, any sequence of words whose length is in a given range.
    """

    edges: list[list[tuple[int, bytes | range]]] = field(default_factory=lambda: [[]])

    def add(self, *edges: tuple[int, bytes | range]) -> int:
        self.edges.append(list(edges))
        return len(self.edges) - 1

    def spell(self, state: int, literal: str) -> int:
        for word in _WORD_PATTERN.findall(literal.encode().lower()):
            state = self.add((state, word))
        return state

    def join(self, *states: int) -> int:
        return self.add(*((state, range(1)) for state in states))

    def words(self) -> set[bytes]:
        return {
            symbol
            for edges in self.edges
            for _, symbol in edges
            if isinstance(symbol, bytes)
        }

    def wordless_states(self) -> set[int]:
        """Return the states reachable without consuming a literal word."""
        reachable = {0}
        for state, edges in enumerate(self.edges):
            if any(
                source in reachable and isinstance(symbol, range)
                for source, symbol in edges
            ):
                reachable.add(state)
        return reachable

    def run(self, words: _WordBatch) -> np.ndarray:
        """Return the accepting NFA threads as three rows: start, end and literal word count.

        States are processed in order, vectorized over all positions in all texts. Threads start at
        their first literal word and each state keeps one per position, so runtime is linear in the
        number of words.
        """
        start_states, threads = self.wordless_states(), []
        for edges in self.edges:
            incoming = [np.empty((3, 0), np.int64)]
            for source, symbol in edges:
                if threads[source].size:
                    incoming.append(_advance_threads(threads[source], symbol, words))
                if source in start_states and isinstance(symbol, bytes):
                    positions = words.places_of(symbol)
                    incoming.append(
                        np.stack([positions, positions + 1, np.ones_like(positions)])
                    )
            threads.append(
                _keep_best_per_position(np.hstack(incoming))
                if incoming[1:]
                else incoming[0]
            )
        return threads[-1]


def compile_template(markup: str, max_free_words: int = 20) -> Automaton:
    automaton, state, optional_stack = Automaton(), 0, []
    for part in _TAG_PATTERN.split(markup):
        if part.startswith("<<beginOptional"):
            optional_stack.append(state)
        elif part.startswith("<<endOptional"):
            if not optional_stack:
                raise InputError(
                    "a template ends an optional region that it has not begun"
                )
            state = automaton.join(state, optional_stack.pop())
        elif part.startswith("<<var"):
            pattern = next(iter(re.findall(r'match="(.*?)"', part, re.DOTALL)), ".+")
            if pattern in (".+", ".*"):
                state = automaton.add(
                    (state, range(pattern == ".+", max_free_words + 1))
                )
            elif re.search(r"[][*+?{}()\\]", pattern):
                raise InputError(
                    f"a region must match any words or listed wordings, not {pattern}"
                )
            else:
                state = automaton.join(
                    *(
                        automaton.spell(state, alternative)
                        for alternative in pattern.split("|")
                    )
                )
        else:
            state = automaton.spell(state, part)
    if optional_stack or state in automaton.wordless_states():
        raise InputError(
            "a template must end its optional regions and have mandatory wording"
        )
    return automaton


def _advance_threads(
    threads: np.ndarray, symbol: bytes | range, words: _WordBatch
) -> np.ndarray:
    if isinstance(symbol, bytes):
        advanced = threads[:, words.stands(symbol, threads[1])] + [[0], [1], [1]]
    else:
        advanced = np.hstack([threads + [[0], [count], [0]] for count in symbol])
    return advanced[
        :,
        words.text_of.take(advanced[1] - 1, mode="clip") == words.text_of[advanced[0]],
    ]


def _keep_best_per_position(threads: np.ndarray) -> np.ndarray:
    start, end, literal_counts = threads
    threads = threads[:, np.lexsort((-start, -literal_counts, end))]
    return threads[:, np.diff(threads[1], prepend=-1) > 0]

"""Data-parallel execution of a deterministic transducer over chunked input.

A chunk's state map gives the exit state and output count for each possible entry state. Map
composition is associative, so a prefix scan finds the actual entry state of every chunk in a
logarithmic number of steps (Mytkowicz, Musuvathi and Schulte, 2014).
"""

from collections.abc import Callable

import numpy as np

from feedsync.llm import ragged

# Vectorized transition: (states, symbols) -> (next states, output counts). The initial state is 0.
StepFunction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_CHUNK_SIZE = 64
_STATE_BITS = 32


class TransducerScan:
    """Runs a transducer over each sequence in a ragged array of symbols."""

    def __init__(self, step: StepFunction, symbols: np.ndarray, bounds: np.ndarray):
        self._step, self._symbols = step, symbols
        self._chunk_bounds = ragged.sizes_to_bounds(
            np.maximum(np.diff(bounds) // _CHUNK_SIZE, 1)
        )
        sequence_ids = ragged.segment_ids(self._chunk_bounds)
        chunk_indices = np.arange(len(sequence_ids)) - self._chunk_bounds[sequence_ids]
        # Jittered boundaries hit all phases of periodic text, so its states are found in parallel.
        jitter = (ragged.mix64(chunk_indices) % _CHUNK_SIZE).astype(np.int64)
        self._starts = bounds[sequence_ids] + chunk_indices * _CHUNK_SIZE + jitter
        self._sizes = np.diff(self._starts, append=bounds[-1])
        self._continues = np.diff(sequence_ids, append=-1) == 0
        self._entries, self._counts = self._compose(*self._state_maps())

    def totals(self) -> np.ndarray:
        """Return the total output count for each sequence."""
        return ragged.segment_sums(self._counts, self._chunk_bounds)

    def outputs(self) -> np.ndarray:
        """Return the output count for each symbol."""
        outputs = np.zeros(len(self._symbols), np.int8)
        self._run(np.arange(len(self._starts)), self._entries, outputs)
        return outputs

    def _run(
        self,
        chunk_ids: np.ndarray,
        entry_states: np.ndarray,
        outputs: np.ndarray | None = None,
    ):
        order, steps = ragged.iter_lockstep(
            self._starts[chunk_ids], self._sizes[chunk_ids]
        )
        states = entry_states[order]
        counts = np.zeros(len(order), np.int64)
        for positions in steps:
            active = slice(len(positions))
            states[active], emitted = self._step(
                states[active], self._symbols[positions]
            )
            counts[active] += emitted
            if outputs is not None:
                outputs[positions] = emitted
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]

    def _state_maps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted (chunk, entry state) keys with their output counts and successor keys.

        Each map covers the initial state and every exit state of the previous chunk. This set is
        small regardless of the state count, since runs from different states converge quickly.
        """
        visited = keys = np.arange(len(self._starts)) << _STATE_BITS
        transitions = []
        while not transitions or len(keys):
            chunk_ids, entry_states = np.divmod(keys, 1 << _STATE_BITS)
            exit_states, counts = self._run(chunk_ids, entry_states)
            next_keys = np.where(
                self._continues[chunk_ids],
                (chunk_ids + 1) << _STATE_BITS | exit_states,
                -1,
            )
            transitions.append(np.stack([keys, counts, next_keys]))
            targets = next_keys[next_keys >= 0]
            keys = targets[
                visited.take(np.searchsorted(visited, targets), mode="clip") != targets
            ]
            visited = np.insert(visited, np.searchsorted(visited, keys), keys)
        state_maps = np.concatenate(transitions, axis=1)
        return tuple(state_maps[:, np.argsort(state_maps[0])])

    def _compose(self, keys: np.ndarray, counts: np.ndarray, next_keys: np.ndarray):
        """Resolve each chunk's actual entry state and output count by pointer doubling."""
        end = len(keys)
        jump = np.append(
            np.where(next_keys >= 0, np.searchsorted(keys, next_keys), end), end
        )
        reached = np.searchsorted(keys, self._chunk_bounds[:-1] << _STATE_BITS)
        while (newly_reached := jump[reached][jump[reached] < end]).size:
            reached = np.concatenate([reached, newly_reached])
            jump = jump[jump]
        reached.sort()
        return keys[reached] % (1 << _STATE_BITS), counts[reached]

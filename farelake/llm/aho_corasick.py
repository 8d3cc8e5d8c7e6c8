"""Array-backed Aho-Corasick automaton for vectorised matching over many short strings."""

from collections.abc import Mapping
from itertools import chain

import numpy as np

from farelake.llm.batches import sizes_to_offsets

# Number of 64-bit words in each state's child bitmap, which has one bit per byte value.
_WORDS = 4


class AhoCorasick:
    """Multi-pattern matcher built from a mapping of byte strings to pattern IDs."""

    def __init__(self, patterns: Mapping[bytes, int]):
        prefixes = {
            pattern[:size] for pattern in patterns for size in range(len(pattern) + 1)
        }
        # Breadth-first order keeps siblings contiguous and puts each state after its failure state.
        sorted_prefixes = sorted(
            prefixes | {b""}, key=lambda prefix: (len(prefix), prefix)
        )
        state_ids = {prefix: state for state, prefix in enumerate(sorted_prefixes)}
        child_bitmaps = [0] * (_WORDS * len(state_ids))
        failure_links = [0]
        outputs = [[]]
        for prefix in sorted_prefixes[1:]:
            word, bit = divmod(prefix[-1], 64)
            child_bitmaps[_WORDS * state_ids[prefix[:-1]] + word] |= 1 << bit
            suffixes = (prefix[start:] for start in range(1, len(prefix) + 1))
            failure_links.append(
                next(state_ids[suffix] for suffix in suffixes if suffix in state_ids)
            )
            exact_matches = [patterns[prefix]] if prefix in patterns else []
            outputs.append(exact_matches + outputs[failure_links[-1]])
        self._longest = max(len(sorted_prefixes[-1]), 1)
        self._children = np.array(child_bitmaps, np.uint64)
        self._first_child = sizes_to_offsets(np.bitwise_count(self._children)) + 1
        self._failures = np.array(failure_links)
        self._outputs = np.fromiter(chain.from_iterable(outputs), np.int32)
        self._first_output = sizes_to_offsets(list(map(len, outputs)))

    def find_all(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end position and pattern ID of every match in the given spans.

        Spans must be non-empty. Matches are ordered by end position, then longest first.
        """
        positions, ends = self._lanes(starts, sizes)
        byte_states = np.zeros(len(data), np.int64)
        states = np.zeros(len(positions), np.int64)
        while len(positions):
            states = byte_states[positions] = self._step(states, data.take(positions))
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions.take(active) + 1
            ends = ends.take(active)
            states = states.take(active)

        output_starts = self._first_output.take(byte_states)
        match_counts = self._first_output.take(byte_states + 1) - output_starts
        match_ends = np.repeat(np.arange(len(data)), match_counts)
        output_indices = (output_starts - sizes_to_offsets(match_counts)[:-1]).take(
            match_ends
        ) + np.arange(len(match_ends))
        return match_ends, self._outputs.take(output_indices)

    def _lanes(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split spans into short vector lanes that overlap by the maximum pattern length.

        A state depends on at most that many trailing bytes. Where two lanes overlap, the earlier
        lane reaches each position last and overwrites it with the correct state.
        """
        lane_counts = -(-sizes // self._longest)
        lane_indices = np.arange(lane_counts.sum()) - np.repeat(
            sizes_to_offsets(lane_counts)[:-1], lane_counts
        )
        lane_starts = np.repeat(starts, lane_counts) + lane_indices * self._longest
        return lane_starts, np.minimum(
            lane_starts + 2 * self._longest, np.repeat(starts + sizes, lane_counts)
        )

    def _step(self, states: np.ndarray, input_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one byte, following failure links when no child matches."""
        word_indices = states * _WORDS + (input_bytes >> 6)
        child_bitmaps = self._children.take(word_indices)
        bit = np.uint64(1) << (input_bytes & 63)
        next_states = self._first_child.take(word_indices) + np.bitwise_count(
            child_bitmaps & (bit - 1)
        )
        unmatched = np.flatnonzero(child_bitmaps & bit == 0)
        next_states[unmatched] = 0
        if len(retry_indices := unmatched[states.take(unmatched) > 0]):
            failure_states = self._failures.take(states.take(retry_indices))
            next_states[retry_indices] = self._step(
                failure_states, input_bytes.take(retry_indices)
            )
        return next_states

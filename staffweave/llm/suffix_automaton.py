"""Greedily parse a batch of texts into the longest phrases that occur in a reference text."""

import itertools
from dataclasses import dataclass
from typing import Self

import numpy as np

from staffweave.llm.arrays import sizes_to_offsets
from staffweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Pads a lane after the end of its text. This byte must not occur in any text.
PADDING = 0
LANE_BYTES = 512
SEGMENT_BYTES = 128

_WARMUP_BYTES = 48


@dataclass(frozen=True)
class Lanes:
    """Texts packed into the columns (lanes) of `matrix`, so one vectorized automaton step advances thousands of lanes.

    Text `i` occupies the columns from `offsets[i]` to `offsets[i + 1]`. Each column holds a whole number of segments
    of `stretch_bytes` bytes.
    """

    matrix: np.ndarray
    offsets: np.ndarray
    stretch_bytes: int

    @classmethod
    def of(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        lane_bytes: int = LANE_BYTES,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> Self:
        """Build lanes from the bytes and offsets of non-empty texts."""
        sizes = np.diff(offsets)
        lane_offsets = sizes_to_offsets(-(-sizes // lane_bytes))
        lane_sizes = np.full(lane_offsets[-1], lane_bytes)
        lane_sizes[lane_offsets[1:] - 1] = (sizes - 1) % lane_bytes + 1
        lanes = np.full((len(lane_sizes), lane_bytes), PADDING, np.uint8)
        lanes[np.arange(lane_bytes) < lane_sizes[:, None]] = data
        return cls(np.ascontiguousarray(lanes.T), lane_offsets, segment_bytes)

    def first_stretches(self) -> np.ndarray:
        return self.offsets[:-1] * (len(self.matrix) // self.stretch_bytes)

    def stretch_sizes(self) -> np.ndarray:
        return np.count_nonzero(self.by_stretch(), axis=1).T.ravel()

    def by_stretch(self) -> np.ndarray:
        return self.matrix.reshape(-1, self.stretch_bytes, self.matrix.shape[1])


@dataclass(frozen=True)
class SuffixAutomaton:
    """The minimal automaton that recognizes exactly the substrings of a text, starting from state 0.

    Each row of `edges` is a (state, byte, next state) transition. There are at most three per byte of the text.
    """

    edges: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> Self:
        """Build the automaton with the online algorithm of Blumer et al. (1985)."""
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        last = 0
        for byte in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = transitions[state][byte]
            if lengths[target] == lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
        edges = (
            (state, *transition)
            for state, outgoing in enumerate(transitions)
            for transition in outgoing.items()
        )
        return cls(np.fromiter(edges, np.dtype((np.int32, 3))))

    def count_phrases(self, lanes: Lanes) -> np.ndarray:
        """Count the longest matches that start in each segment of each text. An unknown byte counts as one phrase.

        A match can cross lane boundaries. Parses that start at different positions converge quickly, so each lane is
        parsed speculatively, from a start state predicted from the end of the previous lane. Mispredicted lanes are
        reparsed in one vectorized pass, and the few that are still wrong are then reparsed sequentially.
        """
        byte_to_column, table = self._parsing_table()
        has_next_lane = np.ones(lanes.offsets[-1], bool)
        has_next_lane[lanes.offsets[1:] - 1] = False

        def parse(
            segments: np.ndarray, states: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            phrase_counts = np.zeros((len(segments), len(states)), np.int32)
            for counts, segment in zip(phrase_counts, segments, strict=True):
                for symbols in segment:
                    entries = table.take(states + byte_to_column.take(symbols))
                    counts += entries & 1
                    states = entries >> 1
            return states, phrase_counts

        predicted_states = (
            parse(
                lanes.matrix[None, -_WARMUP_BYTES:],
                np.zeros(len(has_next_lane), np.int32),
            )[0]
            * has_next_lane
        )
        states, phrase_counts = parse(lanes.by_stretch(), np.roll(predicted_states, 1))
        retry_lanes = np.flatnonzero(has_next_lane & (states != predicted_states)) + 1
        predicted_states[retry_lanes - 1] = states[retry_lanes - 1]
        states[retry_lanes], phrase_counts[:, retry_lanes] = parse(
            lanes.by_stretch().take(retry_lanes, axis=2),
            predicted_states[retry_lanes - 1],
        )

        for lane in np.flatnonzero(
            has_next_lane & (states != predicted_states)
        ).tolist():
            while has_next_lane[lane] and states[lane] != predicted_states[lane]:
                predicted_states[lane], lane = states[lane], lane + 1
                entries = _traverse_lane(
                    table.data,
                    int(states[lane - 1]),
                    byte_to_column[lanes.matrix[:, lane]].tolist(),
                )
                states[lane], phrase_counts[:, lane] = entries[-1] >> 1, (
                    entries & 1
                ).reshape(len(phrase_counts), -1).sum(axis=1)
        return phrase_counts.T.ravel()

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the byte-to-column lookup and the flattened transition table.

        Each entry is twice the next state's row offset, plus 1 if the byte starts a phrase. Where the automaton has no
        transition, the match ends and the byte is read again from state 0.
        """
        states, symbols, targets = self.edges.T
        is_initial = states == 0
        width = np.count_nonzero(is_initial) + 2
        byte_to_column = np.ones(256, np.int32)
        byte_to_column[PADDING] = 0
        byte_to_column[symbols[is_initial]] = np.arange(2, width)

        restart_row = np.concatenate(
            [[0, 1], 2 * width * targets[is_initial] + 1]
        ).astype(np.int32)
        table = np.tile(restart_row, targets.max(initial=0) + 1)
        table[states * width + byte_to_column[symbols]] = (
            2 * width * targets + is_initial
        )
        return byte_to_column, table


def _traverse_lane(table: memoryview, state: int, columns: list[int]) -> np.ndarray:
    """Return the transition table entries visited while parsing one lane from `state`."""
    entries = itertools.accumulate(
        columns, lambda entry, column: table[(entry >> 1) + column], initial=2 * state
    )
    return np.fromiter(entries, np.int32)[1:]

"""A word-level Aho-Corasick automaton backed by flat arrays.

The arrays take 13 bytes per state, so one automaton can hold millions of benchmark words. They are
serialized to a single Arrow file, which workers on the same machine can share by memory-mapping.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

ROOT = UNKNOWN_WORD = 0

# The input is split into lanes of this many words, which are scanned in vectorized lockstep.
_LANE_WORDS = 128


class Automaton(NamedTuple):
    """The vocabulary, transitions, failure links and output patterns of the automaton.

    ``arcs[s]`` is the transition into state ``s + 1``, packed as ``parent_state << 32 | symbol``.
    States are numbered breadth-first, which keeps ``arcs`` sorted. Word ``i`` has symbol ``i + 1``.
    ``reports`` flags states where a pattern ends, directly or via the failure links in ``fails``.
    The ``pattern_`` arrays have one entry per (pattern, item) pair, sorted by accepting state.
    """

    words: pa.Array
    item_ids: pa.Array
    arcs: np.ndarray
    fails: np.ndarray
    reports: np.ndarray
    pattern_states: np.ndarray
    pattern_lengths: np.ndarray
    pattern_items: np.ndarray


def build_automaton(
    words: pa.Array, word_counts: np.ndarray, item_ids: pa.Array, window: int
) -> Automaton:
    """Build an automaton over each item's n-grams; ``word_counts`` splits ``words`` into items."""
    encoded_words = words.dictionary_encode()
    encoded_items = item_ids.dictionary_encode(null_encoding="encode")
    symbols = encoded_words.indices.to_numpy() + 1
    starts, item_indices = _expand_ranges(
        word_counts.cumsum() - word_counts,
        np.maximum(word_counts - window + 1, word_counts > 0),
    )
    lengths, item_indices = (
        np.minimum(word_counts, window)[item_indices],
        encoded_items.indices.to_numpy()[item_indices],
    )

    capacity = int(lengths.sum()) + 1
    arcs = np.zeros(capacity, np.int64)
    fail_links = np.zeros(capacity, np.int32)
    has_output = np.zeros(capacity, "u1")
    states, n_arcs, patterns = (
        np.full(len(starts), ROOT),
        0,
        [np.empty((3, 0), np.int32)],
    )
    for depth in range(1, lengths.max(initial=0) + 1):
        new_arcs, inverse = np.unique(
            states << 32 | symbols[starts + depth - 1], return_inverse=True
        )
        level, states = (
            slice(n_arcs + 1, n_arcs + 1 + len(new_arcs)),
            n_arcs + 1 + inverse,
        )
        if depth > 1:
            fail_links[level] = _step(
                arcs[:n_arcs],
                fail_links,
                fail_links[new_arcs >> 32],
                new_arcs & 0xFFFFFFFF,
            )
        arcs[n_arcs : n_arcs + len(new_arcs)], n_arcs = new_arcs, n_arcs + len(new_arcs)
        has_output[level] = has_output[fail_links[level]]
        is_terminal = lengths == depth
        has_output[states[is_terminal]] = True
        outputs = np.unique(states[is_terminal] << 32 | item_indices[is_terminal])
        patterns.append(
            np.array([outputs >> 32, np.full(len(outputs), depth), outputs], np.int32)
        )
        states, starts, lengths, item_indices = (
            a[~is_terminal] for a in (states, starts, lengths, item_indices)
        )
    tables = (
        arcs[:n_arcs],
        fail_links[: n_arcs + 1],
        has_output[: n_arcs + 1],
        *np.hstack(patterns),
    )
    return Automaton(encoded_words.dictionary, encoded_items.dictionary, *tables)


def find_matches(
    automaton: Automaton, words: pa.Array, word_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the contiguous spans covered by each item's patterns in texts of ``word_counts`` words.

    Returns the spans' start word offsets, exclusive end offsets and item indices.
    """
    # Insert an unknown word after each text so matches and spans cannot cross text boundaries.
    symbols = pc.index_in(words, automaton.words).fill_null(-1).to_numpy() + 1
    states = _compute_states(
        automaton, np.insert(symbols, word_counts.cumsum(), UNKNOWN_WORD)
    )
    positions = np.flatnonzero(automaton.reports[states])
    states, matches = states[positions], [np.empty((2, 0), np.int64)]
    while len(positions):
        low, high = (
            automaton.pattern_states.searchsorted(states, side)
            for side in ("left", "right")
        )
        patterns, range_indices = _expand_ranges(low, high - low)
        matches.append(np.array([positions[range_indices] + 1, patterns]))
        states = automaton.fails[states]
        positions, states = (
            values[automaton.reports[states] > 0] for values in (positions, states)
        )
    ends, patterns = np.hstack(matches)

    item_prefixes = automaton.pattern_items[patterns].astype(np.int64) << 32
    starts = np.sort(item_prefixes + ends - automaton.pattern_lengths[patterns])
    ends = np.sort(item_prefixes + ends)
    is_span_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    n_separators = (word_counts + 1).cumsum().searchsorted(starts & 0xFFFFFFFF, "right")
    return (
        (starts & 0xFFFFFFFF) - n_separators,
        (ends & 0xFFFFFFFF) - n_separators,
        starts >> 32,
    )


def save(automaton: Automaton, sink: pa.NativeFile) -> None:
    """Write the automaton as a single-row Arrow table with one list column per array."""
    columns = [
        pa.LargeListArray.from_arrays([0, len(values)], values) for values in automaton
    ]
    batch = pa.record_batch(columns, Automaton._fields)
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)


def load(source: pa.NativeFile) -> Automaton:
    """Read an automaton written by ``save``. Reading a memory-mapped file is zero-copy."""
    words, item_ids, *tables = (
        column.values for column in pa.ipc.open_file(source).get_batch(0)
    )
    return Automaton(words, item_ids, *[table.to_numpy() for table in tables])


def _compute_states(automaton: Automaton, symbols: np.ndarray) -> np.ndarray:
    """Return the automaton state after each symbol.

    A state depends on at most as many symbols as the longest pattern. Each lane therefore starts
    at the root with that much overlap, which gives the correct states throughout its own segment.
    """
    if not len(automaton.arcs):
        return np.full(len(symbols), ROOT)
    overlap = int(automaton.pattern_lengths[-1]) - 1
    padded = np.pad(symbols, (overlap, -len(symbols) % _LANE_WORDS))
    columns = sliding_window_view(padded, overlap + _LANE_WORDS)[::_LANE_WORDS].T
    states = np.full((len(columns) + 1, columns.shape[1]), ROOT, np.int32)
    for i, column in enumerate(columns):
        states[i + 1] = _step(automaton.arcs, automaton.fails, states[i], column)
    return states[overlap + 1 :].T.ravel()[: len(symbols)]


def _step(
    arcs: np.ndarray, fail_links: np.ndarray, states: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Advance each state by its symbol, following failure links until a transition exists."""
    next_states = np.full(len(states), ROOT)
    active = np.flatnonzero(symbols != UNKNOWN_WORD)
    states = states[active]
    while len(active):
        arc_keys = states.astype(np.int64) << 32 | symbols[active]
        arc_indices = arcs.searchsorted(arc_keys)
        has_arc = arcs.take(arc_indices, mode="clip") == arc_keys
        next_states[active[has_arc]] = arc_indices[has_arc] + 1
        needs_fallback = ~has_arc & (states != ROOT)
        active = active[needs_fallback]
        states = fail_links[states[needs_fallback]]
    return next_states


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the ranges and the range index of each value."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        np.arange(len(range_indices))
        + (starts + counts - counts.cumsum())[range_indices],
        range_indices,
    )

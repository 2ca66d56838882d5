"""Column-wise construction of the suffix array, BWT and LCP array of a string collection.

Implements the algorithm of Bauer, Cox and Rosone (2011) with the longest common prefix (LCP)
extension of Cox, Garofalo, Rosone and Sciortino (2016). The strings are left-aligned and processed
from the last column to the first. Each iteration prepends one symbol to the latest suffix of every
string and inserts the result. Suffixes are never compared: the rank of a new suffix and its LCP
with its neighbours are derived from the symbols and LCP values around the suffix it extends.

The index is stored on disk. Each iteration reads the previous index file sequentially and writes
the next in the same pass. Memory holds one block of the file, the strings, and a few integers per
string. The suffix array is not rewritten in each iteration: a second file logs every insertion,
and replaying that log in reverse resolves a rank to its suffix.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

ALPHABET_SIZE = 256
BLOCK_ENTRIES = 1 << 17


class SuffixEntries(NamedTuple):
    """Index entries for consecutive sorted suffixes. The order of equal suffixes is unspecified.

    ``symbol`` is the byte preceding each suffix, or 0 if the suffix is a whole string. ``shared``
    is its LCP with the previous suffix in sorted order.
    """

    symbol: np.ndarray
    shared: np.ndarray


class _Insertions(NamedTuple):
    """Suffixes to insert, one per active string, sorted by rank, with the LCP to each neighbour."""

    string: np.ndarray
    rank: np.ndarray
    above: np.ndarray
    below: np.ndarray


class CollectionIndex:
    """Index of all suffixes of the strings ``text[offsets[i]:offsets[i + 1]]``, even empty ones."""

    def __init__(
        self,
        text: np.ndarray,
        offsets: np.ndarray,
        fs: FileSystem,
        folder: str,
        block: int,
    ) -> None:
        lengths = np.diff(offsets)
        self._system = fs
        self._log = f"{folder}/insertions"
        self._block = block
        self._layout = SuffixEntries(
            np.uint8, np.min_scalar_type(int(lengths.max()) + 1)
        )
        self._path: str | None = None
        self._inserted: list[int] = []
        insertions = _Insertions(*[np.empty(0, np.int64)] * 4)
        with fs.open_output_stream(self._log) as log:
            for column in range(lengths.max(), -1, -1):
                insertions = _add_empty_suffixes(insertions, lengths, column)
                starts = offsets[insertions.string] + column
                log.writelines((insertions.rank, starts))
                symbols = (
                    text[starts - 1] if column else np.zeros(len(starts), np.uint8)
                )
                insertions = self._insert(
                    insertions, symbols, f"{folder}/column-{column}"
                )

    def entries(self) -> Iterator[SuffixEntries]:
        """Yield the BWT and LCP array in blocks."""
        if self._path:
            with self._system.open_input_stream(self._path) as source:
                yield from _read(source, self._layout, self._block)

    def starts(self, ranks: np.ndarray) -> np.ndarray:
        """Return the suffix array values (start offsets in ``text``) for ascending ``ranks``."""
        result, pending = np.empty(len(ranks), np.int64), np.arange(len(ranks))
        with self._system.open_input_file(self._log) as log:
            end = log.size()
            for count in reversed(self._inserted):
                if not len(ranks):
                    break
                end -= 16 * count
                log_ranks, starts = np.frombuffer(
                    log.read_at(16 * count, end), np.int64
                ).reshape(2, -1)
                indices = ranks.searchsorted(log_ranks)
                is_match = ranks.take(indices, mode="clip") == log_ranks
                result[pending[indices[is_match]]] = starts[is_match]
                prev_ranks = (
                    ranks
                    - np.bincount(indices, minlength=len(ranks))[: len(ranks)].cumsum()
                )
                ranks, pending = (
                    np.delete(array, indices[is_match])
                    for array in (prev_ranks, pending)
                )
        return result

    def _insert(
        self, insertions: _Insertions, symbols: np.ndarray, path: str
    ) -> _Insertions:
        """Merge ``insertions`` into a new index file at ``path`` and return the next insertions."""
        self._inserted.append(len(symbols))
        builder = _InsertionBuilder(insertions.rank, symbols, self._layout.shared)
        new_entries = SuffixEntries(symbols, insertions.above)
        size = sum(self._inserted)
        with self._system.open_output_stream(path) as target:
            for entries in _merge_entries(
                self.entries(), insertions, new_entries, self._layout, size, self._block
            ):
                target.writelines(entries)
                builder.see(entries)
        if self._path:
            self._system.delete_file(self._path)
        self._path = path
        return builder.extended(insertions.string)


@contextmanager
def index_collection(
    strings: list[bytes], fs: FileSystem, prefix: str, block: int = BLOCK_ENTRIES
) -> Iterator[CollectionIndex]:
    """Index one or more strings in a temporary folder whose path starts with ``prefix``."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    offsets = np.cumsum([0, *map(len, strings)])
    text = np.frombuffer(b"".join(strings), np.uint8)
    fs.create_dir(folder)
    try:
        yield CollectionIndex(text, offsets, fs, folder, block)
    finally:
        fs.delete_dir(folder)


def _add_empty_suffixes(
    insertions: _Insertions, lengths: np.ndarray, column: int
) -> _Insertions:
    """Add the empty suffixes of strings ending at ``column``, ranked after existing empty ones."""
    new_strings = np.flatnonzero(lengths == column)
    num_active = len(insertions.string)
    zeros = np.zeros(len(new_strings), np.int64)
    empty = _Insertions(
        new_strings, num_active + np.arange(len(new_strings)), zeros, zeros
    )
    shifted = insertions._replace(rank=insertions.rank + num_active + len(new_strings))
    return _Insertions(*map(np.concatenate, zip(empty, shifted)))


def _read(
    source: pa.NativeFile, layout: SuffixEntries, block: int
) -> Iterator[SuffixEntries]:
    """Yield the blocks of an index file. Each block stores its arrays consecutively."""
    offsets = np.cumsum([0, *[np.dtype(dtype).itemsize for dtype in layout]]).tolist()
    while count := len(data := source.read_buffer(block * offsets[-1])) // offsets[-1]:
        yield SuffixEntries(
            *[
                np.frombuffer(data, dtype, count, count * offset)
                for dtype, offset in zip(layout, offsets)
            ]
        )


def _merge_entries(
    old_blocks: Iterator[SuffixEntries],
    insertions: _Insertions,
    new_entries: SuffixEntries,
    layout: SuffixEntries,
    size: int,
    block: int,
) -> Iterator[SuffixEntries]:
    """Yield blocks of the existing entries with ``new_entries`` inserted at their ranks."""
    buffered = SuffixEntries(*[np.empty(0, dtype) for dtype in layout])
    for start in range(0, size, block):
        count = min(block, size - start)
        bounds = start + np.array([-1, 0, count - 1, count])
        prev_low, low, prev_high, high = insertions.rank.searchsorted(bounds)
        positions, num_old = insertions.rank[low:high] - start, count - (high - low)
        if len(buffered.symbol) < num_old:
            buffered = SuffixEntries(
                *map(np.concatenate, zip(buffered, next(old_blocks)))
            )
        is_old = np.ones(count, bool)
        is_old[positions] = False
        entries = SuffixEntries(*[np.empty(count, dtype) for dtype in layout])
        for merged, old_values, new_values in zip(entries, buffered, new_entries):
            merged[is_old] = old_values[:num_old]
            merged[positions] = new_values[low:high]
        entries.shared[insertions.rank[prev_low:prev_high] + 1 - start] = (
            insertions.below[prev_low:prev_high]
        )
        buffered = SuffixEntries(*[values[num_old:] for values in buffered])
        yield entries


class _InsertionBuilder:
    """Computes the next iteration's insertions from a stream of the current iteration's entries.

    Prepending the same symbol to suffixes preserves their order. The neighbours of an extended
    suffix therefore come from the previous and next entries with the same symbol, and its LCP with
    each is one more than the minimum LCP over the range up to that entry.
    """

    def __init__(
        self, ranks: np.ndarray, symbols: np.ndarray, lcp_dtype: np.dtype
    ) -> None:
        self._ranks = ranks
        self._symbols = symbols
        self._seen = 0
        self._unbounded = np.array([np.iinfo(lcp_dtype).max], lcp_dtype)
        # Per suffix: the number of earlier entries with the same symbol, and the minimum LCP to the
        # previous and next such entry (-1 if there is none).
        self._among_equals = np.empty(len(ranks), np.int64)
        self._up, self._down = np.full((2, len(ranks)), -1)
        # Per symbol: the running count, the minimum LCP since its last occurrence, and the inserted
        # suffix at that occurrence, if any.
        self._counts = np.zeros(ALPHABET_SIZE, np.int64)
        self._since, self._waiting = np.full((2, ALPHABET_SIZE), -1)

    def see(self, entries: SuffixEntries) -> None:
        """Update the symbol counts and LCP minima with the next block."""
        count = len(entries.symbol)
        lcp = np.concatenate((entries.shared, self._unbounded))
        by_symbol = entries.symbol.argsort(kind="stable")
        ends = entries.symbol.searchsorted(
            np.arange(ALPHABET_SIZE, dtype=np.uint8), "right", by_symbol
        )
        starts = np.concatenate(([0], ends[:-1]))
        present = np.flatnonzero(ends > starts)

        prefix_minima = _prefix_minima(lcp, by_symbol[starts[present]] + 1)
        self._since[present] = np.minimum(self._since[present], prefix_minima)
        resolved = present[self._waiting[present] >= 0]
        self._down[self._waiting[resolved]] = self._since[resolved]
        self._waiting[resolved] = -1

        low, high = self._ranks.searchsorted([self._seen, self._seen + count])
        indices = low + self._symbols[low:high].argsort(kind="stable")
        symbols = self._symbols[indices]
        positions = self._ranks[indices] - self._seen
        is_new = np.zeros(count, bool)
        is_new[positions] = True
        slots = np.flatnonzero(is_new.take(by_symbol))
        is_first = slots == starts[symbols]
        is_last = slots + 1 == ends[symbols]
        bounds = np.empty((len(indices), 3), np.int64)
        bounds[:, 0] = np.where(is_first, positions, by_symbol[slots - 1])
        bounds[:, 1] = positions
        bounds[:, 2] = np.where(
            is_last, positions, by_symbol.take(slots + 1, mode="clip")
        )
        prev_lcp, next_lcp = _range_minima(lcp, bounds + 1)
        self._among_equals[indices] = slots + (self._counts - starts)[symbols]
        self._up[indices] = np.where(is_first, self._since[symbols], prev_lcp)
        self._down[indices] = np.where(is_last, np.int64(-1), next_lcp)
        self._waiting[symbols[is_last]] = indices[is_last]

        self._since = np.minimum(self._since, lcp.min())
        self._since[present] = _suffix_minima(lcp, by_symbol[ends[present] - 1] + 1)
        self._counts += ends - starts
        self._seen += count

    def extended(self, strings: np.ndarray) -> _Insertions:
        """Return the suffixes extended by one symbol, ranked among all non-empty suffixes."""
        order = self._symbols.argsort(kind="stable")
        ranks = (self._counts.cumsum() - self._counts)[
            self._symbols
        ] + self._among_equals
        return _Insertions(
            strings[order], ranks[order], self._up[order] + 1, self._down[order] + 1
        )


def _range_minima(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minima of ``values[a:b]`` and ``values[b:c]`` per row ``a, b, c`` of bounds."""
    # Reverse the rows so that reduceat does not scan the gaps between them.
    minima = np.minimum.reduceat(values, bounds[::-1].ravel()).reshape(-1, 3)[::-1]
    return minima[:, 0], minima[:, 1]


def _prefix_minima(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum of ``values[:end]`` for each end. The ends must be distinct."""
    sorted_ends = np.sort(ends)
    segment_minima = np.minimum.reduceat(
        values[: sorted_ends[-1]], np.concatenate(([0], sorted_ends[:-1]))
    )
    return np.minimum.accumulate(segment_minima)[sorted_ends.searchsorted(ends)]


def _suffix_minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the minimum of ``values[start:]`` for each start. The starts must be distinct."""
    sorted_starts = np.sort(starts)
    segment_minima = np.minimum.reduceat(values, sorted_starts)
    return np.minimum.accumulate(segment_minima[::-1])[::-1][
        sorted_starts.searchsorted(starts)
    ]

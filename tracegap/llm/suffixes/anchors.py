"""Split texts into pieces so that identical windows always fall in pieces with the same anchor.

A window's anchor is a substring slightly over half its length, determined only by the window's
content. Adjacent windows usually select the same anchor, and together form a piece. Anchors are
selected with the mod-minimizer of Groot Koerkamp and Pibiri (2024): the position of the short
n-gram with the smallest hash, modulo the number of possible anchor positions.
"""

from typing import NamedTuple

import numpy as np

GRAM_BYTES = 7
# Windows per block when selecting anchors. Each needs about 50 bytes of working memory.
BLOCK_WINDOWS = 1 << 16
# 2^64 divided by the golden ratio. Any odd number with well-mixed bits would work.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Pieces(NamedTuple):
    """Parallel arrays of each piece's anchor hash, start offset, window count and anchor offset."""

    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray


def count_anchor_positions(window: int) -> int:
    """Return the number of anchor positions in a window, which also caps the windows per piece."""
    return max((window - GRAM_BYTES + 1) // 2, 1)


def split_into_pieces(
    text: bytes, window: int, block_size: int = BLOCK_WINDOWS
) -> Pieces:
    """Split a text of at least ``window`` bytes into pieces, with each window in exactly one.

    Pieces that cross a block boundary are merged, so the result is independent of ``block_size``.
    """
    num_windows = len(text) - window + 1
    if num_windows <= block_size:
        return _split_block(text, window)
    blocks = []
    for offset in range(0, num_windows, block_size):
        pieces = _split_block(text[offset : offset + block_size + window - 1], window)
        blocks.append((pieces.anchor, pieces.start + offset, pieces.lead))
    anchor, start, lead = map(np.concatenate, zip(*blocks))
    is_new_piece = np.diff(start + lead, prepend=-1) != 0
    return Pieces(
        anchor[is_new_piece],
        start[is_new_piece],
        np.diff(start[is_new_piece], append=num_windows),
        lead[is_new_piece],
    )


def _split_block(text: bytes, window: int) -> Pieces:
    num_positions = count_anchor_positions(window)
    gram_size = min(GRAM_BYTES, window)
    words = np.ndarray(len(text), "<u8", text + bytes(8), strides=1)
    starts = np.arange(len(text), dtype=np.uint64)
    gram_keys = (
        words << np.uint64(64 - 8 * gram_size)
    ) * _HASH_MULTIPLIER & ~_LOW_32_BITS_MASK | starts
    min_keys = _sliding_min(gram_keys, min(2 * num_positions, window - gram_size + 1))[
        : len(text) - window + 1
    ]
    starts = starts[: len(min_keys)].astype(np.int32)
    offsets = min_keys.astype(np.int32) - starts
    anchor_offsets = np.where(offsets < num_positions, offsets, offsets - num_positions)

    piece_starts = np.flatnonzero(np.diff(starts + anchor_offsets, prepend=-1))
    anchors = _hash_substrings(
        words, piece_starts + anchor_offsets[piece_starts], window - num_positions + 1
    )
    return Pieces(
        anchors,
        piece_starts,
        np.diff(piece_starts, append=len(starts)),
        anchor_offsets[piece_starts],
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_substrings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each start, using the 64-bit words that cover them."""
    offsets = np.minimum(np.arange(0, length, 8), max(length - 8, 0))
    chunks = words[starts[:, None] + offsets] << np.uint64(8 * max(8 - length, 0))
    chunks = (chunks + offsets.astype(np.uint64)) * _HASH_MULTIPLIER
    return (
        ((chunks ^ chunks >> np.uint64(29)) * _HASH_MULTIPLIER)
        .sum(axis=1)
        .view(np.int64)
    )

"""Recompression of word sequences (Jeż, JACM 2016), used to compute an anchor per window.

Each round first replaces every run of a repeated symbol with a new symbol. It then classifies each
symbol as left or right and merges every adjacent left-right pair into one symbol. A symbol's name
is a hash of its parts, and one bit of the name determines its side. Names are therefore globally
consistent across tasks, with no need to exchange a corpus-sized dictionary.

Identical passages compress identically except near their boundaries. To track exactly where, each
symbol records its *context*: the range of words read to form it. A symbol whose context lies within
a window is *interior*: it occurs in every copy of that window, regardless of the surrounding text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from haulscope.llm.words import GOLDEN_GAMMA, TokenizedTexts, mix64

# Contexts grow each round; with more rounds, few would fit in a 50-word window.
ROUNDS = 4
# Symbols spanning at least this many words rank equally as anchors.
MAX_RANK = 4
RANK_BITS = 3
# An anchor depends only on its own window, so long texts can be compressed in sections.
SECTION_WINDOWS = 32_768
# Boundary for contexts that extend beyond the section; such symbols are never interior.
OUT_OF_RANGE_SENTINEL = 2**40


class Symbols(NamedTuple):
    names: np.ndarray
    lengths: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray


def compute_window_anchors(words: TokenizedTexts, width: int) -> np.ndarray:
    """Return the anchor of each sliding window of ``width`` words; equal windows get equal anchors.

    The anchor is a hash of the window's highest-ranked interior symbol and that symbol's context.
    Adjacent windows usually share an anchor. A window with no interior symbol, such as one inside
    a long run, falls back to a hash of all its words.
    """
    n_windows = len(words.hashes) - width + 1
    section_anchors = [
        _compute_section_anchors(
            words, section_start, min(SECTION_WINDOWS, n_windows - section_start), width
        )
        for section_start in range(0, n_windows, SECTION_WINDOWS)
    ]
    return np.concatenate([np.zeros(0, np.uint64), *section_anchors])


def _compute_section_anchors(
    words: TokenizedTexts, section_start: int, n_windows: int, width: int
) -> np.ndarray:
    # Sparse table: entry [k, i] is the best candidate recorded for the 2**k windows starting at i.
    candidates = np.zeros((width.bit_length(), n_windows), np.uint64)
    positions = np.arange(section_start, section_start + n_windows + width - 1)
    symbols = Symbols(
        words.hashes[positions], np.ones_like(positions), positions, positions + 1
    )
    for round_idx in range(ROUNDS):
        symbols, is_new = _compress_pairs(_compress_runs(symbols), round_idx)
        fits_window = symbols.context_ends - symbols.context_starts <= width
        eligible_idx = np.flatnonzero(is_new & fits_window)
        _update_anchor_candidates(
            candidates,
            section_start,
            Symbols(*(field[eligible_idx] for field in symbols)),
            words,
            width,
        )

    for level in reversed(range(len(candidates) - 1)):
        parent = candidates[level + 1]
        current = candidates[level]
        block_size = 2**level
        np.maximum(current, parent, out=current)
        np.maximum(current[block_size:], parent[:-block_size], out=current[block_size:])
    anchors = candidates[0].copy()
    unanchored_idx = np.flatnonzero(anchors == 0)
    anchors[unanchored_idx] = words.run_hashes(
        section_start + unanchored_idx, section_start + unanchored_idx + width
    )
    return anchors


def _compress_runs(symbols: Symbols) -> Symbols:
    """Collapse each maximal run into one symbol. Maximality depends on both adjacent symbols."""
    names = symbols.names
    bounds = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1], [True]]))
    starts, run_lengths = bounds[:-1], np.diff(bounds)
    names = names[starts]
    run_idx = np.flatnonzero(run_lengths > 1)
    names[run_idx] = mix64(
        names[run_idx] + run_lengths[run_idx].astype(np.uint64) * GOLDEN_GAMMA
    )
    return Symbols(
        names,
        symbols.lengths[starts] * run_lengths,
        np.append(-OUT_OF_RANGE_SENTINEL, symbols.context_starts)[starts],
        np.append(symbols.context_ends, OUT_OF_RANGE_SENTINEL)[bounds[1:]],
    )


def _compress_pairs(symbols: Symbols, round_idx: int) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs and return the resulting symbols with a mask of the pairs.

    Whether a symbol merges depends on its successor if it is left, or its predecessor if it is right.
    """
    is_left = (symbols.names & np.uint64(1 << round_idx)) == 0
    merges_with_next = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(~np.roll(merges_with_next, 1))
    names = symbols.names[starts]
    lengths = symbols.lengths[starts]
    is_pair = merges_with_next[starts]
    pair_idx = np.flatnonzero(is_pair)
    right_idx = starts[pair_idx] + 1
    names[pair_idx] = mix64(names[pair_idx] * GOLDEN_GAMMA + symbols.names[right_idx])
    lengths[pair_idx] += symbols.lengths[right_idx]
    last_read_idx = starts + is_left[starts]
    context_starts = np.append(-OUT_OF_RANGE_SENTINEL, symbols.context_starts)[
        last_read_idx
    ]
    context_ends = np.append(symbols.context_ends, OUT_OF_RANGE_SENTINEL)[last_read_idx]
    return Symbols(names, lengths, context_starts, context_ends), is_pair


def _update_anchor_candidates(
    candidates: np.ndarray,
    section_start: int,
    symbols: Symbols,
    words: TokenizedTexts,
    width: int,
) -> None:
    """Record each symbol for all windows containing its context, using two overlapping blocks."""
    n_windows = candidates.shape[1]
    keys = symbols.names ^ words.run_hashes(
        symbols.context_starts, symbols.context_ends
    )
    ranks = np.minimum(symbols.lengths, MAX_RANK).astype(np.uint64)
    ranked_keys = ranks << np.uint64(64 - RANK_BITS) | keys >> np.uint64(RANK_BITS)
    range_starts = np.maximum(symbols.context_ends - width - section_start, 0)
    range_ends = np.minimum(symbols.context_starts + 1 - section_start, n_windows)
    levels = np.frexp(range_ends - range_starts)[1].astype(np.int64) - 1
    for block_starts in (range_starts, range_ends - (1 << levels)):
        np.maximum.at(
            candidates.reshape(-1), levels * n_windows + block_starts, ranked_keys
        )

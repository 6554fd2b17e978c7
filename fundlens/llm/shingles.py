"""Sets of word shingles as 64-bit hashes, worked out on whole arrays."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.RandomState(7)
_BYTE_VALUES = _RANDOM.randint(0, 2**32, 256).astype(np.uint64) << np.uint64(32) | _RANDOM.randint(0, 2**32, 256).astype(
    np.uint64
)
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 2**64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

#: Bytes of a text that are hashed at once, up to the next space.
_PIECE = 1 << 20

_powers = np.ones(1, np.uint64)
_powers_back = np.ones(1, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers in which each bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _powers_back
    if len(_powers) < n:
        steps = np.full(1 << n.bit_length(), _STEP, np.uint64)
        back = np.full(1 << n.bit_length(), _STEP_BACK, np.uint64)
        steps[0] = back[0] = 1
        _powers, _powers_back = np.cumprod(steps), np.cumprod(back)
    return _powers, _powers_back


def word_hashes(raw: np.ndarray, *beginnings: int) -> np.ndarray:
    """One hash per word of a UTF-8 text; ASCII white space parts words.

    With ``beginnings``, the same for the first so many bytes of each word: one
    row for the whole words, then one for each given size. A word's hash is a
    polynomial in its bytes, taken from running sums over the text, so that no word
    is handled on its own. Long texts are cut at spaces, which changes no hash and
    bounds the memory that the sums take.
    """
    if len(raw) <= _PIECE:
        return _hashes_of_piece(raw, beginnings)
    spaces = np.flatnonzero(_SPACE[raw])
    cuts = spaces[np.unique(np.searchsorted(spaces, np.arange(_PIECE, len(raw), _PIECE)).clip(max=len(spaces) - 1))] if len(spaces) else []
    return np.concatenate([_hashes_of_piece(piece, beginnings) for piece in np.split(raw, cuts)], axis=-1)


def _hashes_of_piece(raw: np.ndarray, beginnings: tuple[int, ...]) -> np.ndarray:
    edges = np.flatnonzero(np.diff(_SPACE[raw], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    powers, back = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * powers[: len(raw)], out=sums[1:])
    if beginnings:
        ends = np.stack([ends, *(np.minimum(ends, starts + size) for size in beginnings)])
    return mixed((sums[ends] - sums[starts]) * back[starts])


def shingle_set(text: str, words: int) -> np.ndarray:
    """The distinct shingles of ``words`` consecutive words, sorted, with A-Z lower-cased.

    A text of fewer words is one shingle.
    """
    hashes = word_hashes(np.frombuffer(text.encode().lower(), np.uint8))
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    shingles = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = mixed(shingles * np.uint64(_STEP) + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(shingles)

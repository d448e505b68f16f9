"""64-bit hashes of white-space separated words and of runs of words, in numpy.

Texts are hashed together in blocks of about a megabyte; a longer text is cut at
white space, so memory does not grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
_random = np.random.default_rng(20250101)
# One random value per byte; white space (bytes 9 to 13 and 32) counts as nothing.
BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype="u8") * 2 + 1
BYTE_CODES[[9, 10, 11, 12, 13, 32]] = 0
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, "u8")
    out[0] = 1
    return np.cumprod(out, dtype="u8")


def mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(29))


class WordHasher:
    """Hashes the words of texts; ``lower`` makes A-Z equal to a-z.

    The bytes in ``separators`` part words too, beside white space.
    """

    def __init__(self, lower: bool = False, separators: bytes = b""):
        self.codes = (LOWER_CODES if lower else BYTE_CODES).copy()
        self.codes[list(separators)] = 0
        self.up, self.down = _powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)

    def block(self, block: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start offsets and hashes of a block's words."""
        values = self.codes[np.frombuffer(block, "u1")]
        inside = values != 0
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if not len(starts):
            return starts, np.empty(0, "u8")
        if len(values) > len(self.up):
            self.up, self.down = _powers(_BASE, len(values)), _powers(_INVERSE, len(values))
        sums = np.add.reduceat(values * self.up[: len(values)], starts)
        return starts, mixed(sums * self.down[starts])

    def __call__(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """The word hashes of each text, in order."""
        held: list[bytes] = []
        size = 0
        for text in texts:
            if size + len(text) > BLOCK_BYTES and held:
                yield from self._together(held)
                held, size = [], 0
            if len(text) > BLOCK_BYTES:
                yield np.concatenate([self.block(piece)[1] for piece in pieces(text)])
            else:
                held.append(text)
                size += len(text) + 1
        if held:
            yield from self._together(held)

    def _together(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        starts, hashes = self.block(b" ".join(texts))
        ends = np.cumsum([len(text) + 1 for text in texts])
        yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))


def pieces(text: bytes) -> Iterator[bytes]:
    """Cut a long text at white space into pieces of at least a block each."""
    at = 0
    while at < len(text):
        end = at + BLOCK_BYTES
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        yield text[at:end]
        at = end


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive words; none if there are fewer words."""
    if len(words) < length:
        return np.empty(0, "u8")
    # Prefix sums of word hashes times powers give any run in constant time.
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(words * _powers(_BASE, len(words)), dtype="u8")])
    runs = (sums[length:] - sums[:-length]) * _powers(_INVERSE, len(words))[: len(words) - length + 1]
    return mixed(runs + np.uint64(length))

"""Hashes of the tokens of many texts at once.

Hashes of all prefixes of the joined texts give that of any token, so no token is
looked at on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wirefeed.llm.suffixes import powers_of

#: Bytes of text that are hashed at a time.
_CHUNK = 1 << 20

#: The bytes of ASCII white space.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_BASE = 0x9E3779B97F4A7C15

# A random value for every byte, the same for both cases of A to Z.
_VALUES = np.random.default_rng(12).integers(1, 2**64, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit numbers over all of their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hashes(data: np.ndarray, edges: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of the texts between ``edges`` of ``data``, and tokens per text."""
    token = ~apart[data]
    first, last = token.copy(), token.copy()
    first[1:] &= ~token[:-1]
    last[:-1] &= ~token[1:]
    # Nothing parts the last token of a text from the first one of the next.
    inner = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(data))]
    first[inner] |= token[inner]
    last[inner - 1] |= token[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers, inverse = powers_of(_BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), np.diff(np.searchsorted(starts, edges))


def token_hashes(texts: pa.Array, apart: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """64-bit hashes of the tokens of UTF-8 texts, without regard to the case of A to Z.

    ``apart`` tells for each of the 256 bytes whether it parts tokens.  Yields, for
    a few texts at a time, the first row and the one after the last, the hashes of
    all their tokens in order, and how many each text has.
    """
    texts = texts.cast(pa.binary() if pa.types.is_string(texts.type) else pa.large_binary()).cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _CHUNK, side="right")) - 1)
        yield row, end, *_hashes(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], apart)
        row = end

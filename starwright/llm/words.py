"""Words and word windows of one text as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, which in UTF-8 is the same as splitting characters.
Hashes are 64-bit and depend on the words alone, so they agree across tasks.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: For comparing prose: ASCII punctuation separates words as well.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE = _mix(np.arange(1, 257, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))
_BASE, _INVERSE = 0x5851F42D4C957F2D, pow(0x5851F42D4C957F2D, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64; kept and grown as longer texts come."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def word_spans(data: bytes, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in UTF-8 text; ``between`` says which bytes separate them."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~between[np.frombuffer(data, np.uint8)]
    step = np.diff(inside)
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray, piece: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash per word.  Works through about ``piece`` bytes at a time, so long texts need little memory."""
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + piece, "right")))
        a, b = starts[done:upto] - starts[done], ends[done:upto] - starts[done]
        part = np.frombuffer(data, np.uint8, int(b[-1]), int(starts[done]))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _power(_BASE, len(part)), out=sums[1:])
        out[done:upto] = _mix((sums[b] - sums[a]) * _power(_INVERSE, len(part))[a])
        done = upto
    return out


def span_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the word sequences [first, last), of any lengths."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, len(hashes)), out=sums[1:])
    return _mix((sums[last] - sums[first]) * _power(_INVERSE, len(hashes) + 1)[first] + (last - first).astype(np.uint64))


def windows(hashes: np.ndarray, width: int, base: int = _BASE) -> np.ndarray:
    """Hashes of all windows of ``width`` consecutive words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    total = hashes[:n].copy()
    for k in range(1, width):
        total += hashes[k : k + n] * _U(pow(base, k, 1 << 64))
    return _mix(total)

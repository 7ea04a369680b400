"""Words, lines and their hashes for a batch of texts, computed on the UTF-8 bytes with numpy.

A word is a run of bytes outside ``[\\x20\\x09-\\x0D]``. Hashes are 64-bit polynomial hashes over
keyed bytes, taken from one running sum per batch, so cost does not depend on word length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTE_KEY = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_WINDOW_KEY = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

CHUNK_BYTES = 1 << 18


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest batch seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, CHUNK_BYTES + 4096)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


class ByteBatch:
    """Several byte strings in a row, each followed by a line break; string ``i`` begins at
    ``bounds[i]``."""

    def __init__(self, blobs: Sequence[bytes]) -> None:
        self.data = np.frombuffer(b"\n".join(blobs) + b"\n", np.uint8)
        self.bounds = np.concatenate(([0], np.cumsum([len(b) + 1 for b in blobs]))).astype(np.int64)
        self._prefix: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def doc_of(self, position: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.bounds, position, side="right") - 1

    def _sums(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Running sums of the keyed bytes, and the powers of the base and of its inverse."""
        up, down = _POWERS.upto(len(self.data))
        if self._prefix is None:
            self._prefix = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_KEY[self.data] * up[: len(self.data)], dtype=np.uint64)))
        return self._prefix, up, down

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes in each span."""
        prefix, _, down = self._sums()
        return mix((prefix[end] - prefix[start]) * down[start])

    def gram_hashes(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes at every position that has so many."""
        prefix, _, down = self._sums()
        n = max(0, len(self.data) - size + 1)
        return mix((prefix[size : size + n] - prefix[:n]) * down[:n])

    def agreement(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many bytes, up to ``most``, the suffixes at ``a`` and at ``b`` have in common, by a
        binary search over hashes of their prefixes."""
        prefix, up, _ = self._sums()
        a, b = np.minimum(a, b), np.maximum(a, b)
        at_a, at_b, shift = prefix[a], prefix[b], up[b - a]
        same = np.where((prefix[a + most] - at_a) * shift == prefix[b + most] - at_b, most, 0)
        left = np.flatnonzero(same < most)
        a, b, at_a, at_b, shift, found = a[left], b[left], at_a[left], at_b[left], shift[left], np.zeros(len(left), np.int64)
        for step in (1 << k for k in reversed(range(most.bit_length()))):
            longer = np.minimum(found + step, most - 1)
            found = np.where((prefix[a + longer] - at_a) * shift == prefix[b + longer] - at_b, longer, found)
        same[left] = found
        return same


class TextBatch(ByteBatch):
    """Byte positions of the words of several texts; null texts count as empty.

    ``first[i]:first[i + 1]`` are the words of text ``i`` in ``start`` and ``end``. ``gaps`` says
    for each byte value whether it separates words.
    """

    def __init__(self, texts: Sequence[str | None], lower: bool = False, gaps: np.ndarray = IS_SPACE) -> None:
        super().__init__([utf8(t) for t in texts])
        if lower:
            self.data = _LOWER[self.data]
        gap = gaps[self.data].astype(np.int8)
        edge = np.diff(gap, prepend=np.int8(1))
        self.start, self.end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        self.first = np.searchsorted(self.start, self.bounds)

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.start, self.end)

    def windows(self, size: int, word_hash: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``size`` words inside one text, with the index of its first word."""
        n = len(word_hash) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = np.zeros(n, np.uint64)
        for j in range(size):
            total += word_hash[j : j + n] * _WINDOW_KEY[j]
        doc = self.doc_of(self.start)
        at = np.flatnonzero(doc[:n] == doc[size - 1 :])
        return mix(total[at]), at

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Per text the sorted distinct hashes of its ``size``-word shingles; a shorter text has
        its whole word sequence as the only one, a text without words none."""
        words = self.word_hashes()
        hashed, at = self.windows(size, words)
        cut = np.searchsorted(at, self.first)
        out = []
        for i in range(len(self)):
            a, b = self.first[i], self.first[i + 1]
            if b - a >= size:
                out.append(np.unique(hashed[cut[i] : cut[i + 1]]))
            elif b > a:
                whole = (words[a:b] * _WINDOW_KEY[: b - a]).sum(dtype=np.uint64)
                out.append(mix(np.array([whole + np.uint64(b - a)], np.uint64)))
            else:
                out.append(np.empty(0, np.uint64))
        return out


def chunks(texts: Sequence[str | None], size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``size`` characters, so that working memory
    follows the longest text and not the batch."""
    begin, held = 0, 0
    for i, t in enumerate(texts):
        n = len(t or "")
        if held and held + n > size:
            yield slice(begin, i)
            begin, held = i, 0
        held += n + 1
    if begin < len(texts):
        yield slice(begin, len(texts))

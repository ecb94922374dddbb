"""Words of many texts as 64-bit hashes, computed on whole byte buffers.

The functions run inside Spark tasks. A word hash depends only on the word's
bytes, so hashes from different tasks and machines can be compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
#: Bytes hashed at once; a longer word is still taken whole.
SEGMENT = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value, one to one."""
    x = np.asarray(x, dtype=np.uint64) + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(separators: Iterable[int], fold_case: bool = True) -> np.ndarray:
    """Value of each byte in a word's hash; 0 marks a separator."""
    table = mix(np.arange(256, dtype=np.uint64)) | np.uint64(1)
    if fold_case:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


#: Words are runs of anything but space, tab, line feed, vertical tab, form
#: feed and carriage return; A-Z count as a-z.
SPACED = byte_table([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_table(b for b in range(128) if not chr(b).isalnum())

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, SEGMENT * 2)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers, _inverses = both
    return _powers, _inverses


def _segments(data: np.ndarray, table: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of ``data`` that end at a separator."""
    start = 0
    while start < len(data):
        end = min(start + SEGMENT, len(data))
        reach = SEGMENT
        while end < len(data) and table[data[end]]:
            gaps = np.flatnonzero(table[data[end:end + reach]] == 0)
            end = end + int(gaps[0]) if len(gaps) else min(end + reach, len(data))
        yield start, data[start:end]
        start = end


def word_hashes(data: np.ndarray, table: np.ndarray = SPACED
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word in a byte buffer, in order."""
    hashes, firsts, ends = [], [], []
    for offset, piece in _segments(data, table):
        values = table[piece]
        inside = values != 0
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, end = edges[::2], edges[1::2]
        if not len(first):
            continue
        power, inverse = _powers_up_to(len(piece) + 1)
        sums = np.add.reduceat(values * power[:len(piece)], first)
        hashes.append(mix(sums * inverse[first] + (end - first).astype(np.uint64)))
        firsts.append(first + offset)
        ends.append(end + offset)
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(firsts), np.concatenate(ends)


def text_groups(texts: Sequence[bytes | None], size: int = SEGMENT
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``size`` bytes as one buffer, a newline after each.

    Yields the first and the last-plus-one index of the run, the buffer and
    the byte position at which each text starts. Null counts as empty.
    """
    start = 0
    while start < len(texts):
        end, held, lengths = start, 0, []
        while end < len(texts) and (held < size or end == start):
            lengths.append(len(texts[end] or b"") + 1)
            held += lengths[-1]
            end += 1
        data = np.frombuffer(b"\n".join(t or b"" for t in texts[start:end]) + b"\n", np.uint8)
        yield start, end, data, np.concatenate([[0], np.cumsum(lengths)[:-1]])
        start = end


def words_by_text(texts: Sequence[bytes | None], table: np.ndarray = SPACED
                  ) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order."""
    for start, end, data, begins in text_groups(texts):
        hashes, firsts, _ = word_hashes(data, table)
        cuts = np.searchsorted(firsts, begins)
        yield from np.split(hashes, cuts[1:])


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` neighbouring words, in order."""
    count = max(0, len(words) - size + 1)
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total += words[i:i + count] * np.uint64(pow(_BASE, 3 * i + 1, 1 << 64))
    return mix(total)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of ``size`` words in a row, sorted.

    A shorter text has one shingle of all its words; without words, none.
    """
    return np.unique(runs(words, min(size, len(words)))) if len(words) else words

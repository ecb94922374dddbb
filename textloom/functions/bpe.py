"""Byte-pair-encoding codec: the per-text helper behind the encoding UDFs.

A :class:`BpeCodec` is built once per Python worker from a vocabulary and a
ranked merge list (tables of bounded size) and turns one text into token ids:

1. exact, case-sensitive spellings of special tokens become their ids;
2. the text between them is cut into words (:data:`WORD_PATTERN`); white
   space is dropped;
3. each word becomes the ids of its characters, characters without a
   one-character token are dropped;
4. the adjacent pair with the lowest merge rank is merged, the leftmost
   occurrence first, until no adjacent pair has a rule.

Short pieces of text are cached, since natural text repeats words heavily.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import regex

from textloom.functions.text import RUN_PATTERN, WORD_PATTERN

_WORD_RE, _RUN_RE = regex.compile(WORD_PATTERN), regex.compile(RUN_PATTERN)

#: Pieces of text whose ids a codec remembers, and the longest of them: long ones rarely
#: come back, and would make the memory depend on the texts.
_CACHE_LIMIT = 100_000
_CACHED_LENGTH = 32
#: Characters of the texts whose new pieces are merged side by side, about.
_GROUP_LENGTH = 500_000
#: Characters of a piece that is merged alone: side by side, each merge looks at whole pieces.
_ALONE_LENGTH = 300


@lru_cache(maxsize=16)
def _special_pattern(spellings: tuple[str, ...]) -> regex.Pattern:
    # Longest spelling first, so a longer special wins over a prefix.
    return regex.compile("|".join(map(regex.escape, sorted(spellings, key=len, reverse=True))))


def segments(text: str, specials: dict[str, int]) -> Iterator[tuple[str | None, int | None]]:
    """``text`` cut at the exact spellings of special tokens: (piece, None) or (None, id)."""
    start = 0
    if specials:
        for m in _special_pattern(tuple(specials)).finditer(text):
            if m.start() > start:
                yield text[start:m.start()], None
            yield None, specials[m.group()]
            start = m.end()
    if start < len(text):
        yield text[start:], None


class BpeCodec:
    """Encoder for one tokenizer.

    ``tokens`` lists (token_id, token, is_special); ``merges`` lists
    (lhs, rhs) in rank order. Every ``lhs + rhs`` must be a token.
    """

    def __init__(self, tokens: Iterable[tuple[int, str, bool]],
                 merges: Sequence[tuple[str, str]]):
        self.token_ids: dict[str, int] = {}
        self.specials: dict[str, int] = {}
        for token_id, token, is_special in tokens:
            self.token_ids[token] = int(token_id)
            if is_special:
                self.specials[token] = int(token_id)
        self.char_ids = {t: i for t, i in self.token_ids.items()
                         if len(t) == 1 and t not in self.specials}
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (lhs, rhs) in enumerate(merges):
            key = (self.token_ids[lhs], self.token_ids[rhs])
            if key not in self.ranks:
                self.ranks[key] = (rank, self.token_ids[lhs + rhs])
        # ids and number of dropped characters
        self._cache: dict[str, tuple[tuple[int, ...], int]] = {}
        self._texts: dict[int, str] | None = None

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; nothing is added or truncated."""
        return self.encode_counting_drops(text)[0]

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[list[int] | None]:
        """:meth:`encode` of each text; None for null."""
        return (None if text is None else self.encode(text) for text in texts)

    def decode(self, ids: Iterable[int]) -> str:
        """The spellings of ``ids`` joined, specials included.

        White space and characters without a token were dropped by encoding
        and do not come back. An id outside the vocabulary is an error.
        """
        if self._texts is None:
            self._texts = {i: t for t, i in self.token_ids.items()}
        try:
            return "".join(self._texts[int(i)] for i in ids)
        except KeyError as err:
            raise ValueError(f"token id {err.args[0]} is not in the vocabulary") from None

    def encode_counting_drops(self, text: str) -> tuple[list[int], int]:
        """Token ids of ``text`` and the number of characters dropped as unknown."""
        return self._joined(self._cut(text))

    def _cut(self, text: str) -> Iterator[tuple[list[str], int | None]]:
        """``text`` as :meth:`parts` and ids of special tokens."""
        for piece, special_id in segments(text, self.specials):
            yield [] if piece is None else self.parts(piece), special_id

    def _joined(self, pieces: Iterable[tuple[list[str], int | None]]) -> tuple[list[int], int]:
        out: list[int] = []
        dropped = 0
        known = self._cache.get
        for parts, special_id in pieces:
            if special_id is not None:
                out.append(special_id)
            for part in parts:
                ids, unknown = known(part) or self._encoded(part)
                out += ids
                dropped += unknown
        return out, dropped

    def parts(self, text: str) -> list[str]:
        """``text`` cut where no word goes on; a part may hold several words."""
        return text.split(" ")

    def words(self, part: str) -> list[str]:
        """The pieces of ``part`` that are merged on their own."""
        return _WORD_RE.findall(part)

    def _encoded(self, part: str) -> tuple[tuple[int, ...], int]:
        words = self.words(part)
        if len(words) == 1:
            ids = self._merge(words[0])
            return self._remember(part, (tuple(ids), self._unknown(words[0])))
        out: list[int] = []
        dropped = 0
        for word in words:
            ids, unknown = self._cache.get(word) or self._remember(
                word, (tuple(self._merge(word)), self._unknown(word)))
            out += ids
            dropped += unknown
        return self._remember(part, (tuple(out), dropped))

    def _unknown(self, word: str) -> int:
        return len(word) - sum(map(self.char_ids.__contains__, word))

    def _remember(self, part: str, found: tuple[tuple[int, ...], int]) -> tuple[tuple[int, ...], int]:
        if len(part) <= _CACHED_LENGTH:
            if len(self._cache) >= _CACHE_LIMIT:
                self._cache.clear()
            self._cache[part] = found
        return found

    def _merge(self, word: str) -> list[int]:
        char_ids = self.char_ids
        sym: list[int | None] = [char_ids[c] for c in word if c in char_ids]
        n = len(sym)
        if n < 2:
            return sym
        ranks = self.ranks
        nxt = list(range(1, n + 1))
        nxt[-1] = -1
        prv = list(range(-1, n - 1))
        heap = []
        for i in range(n - 1):
            rule = ranks.get((sym[i], sym[i + 1]))
            if rule is not None:
                heap.append((rule[0], i, sym[i], sym[i + 1], rule[1]))
        if not heap:
            return sym
        heapq.heapify(heap)
        while heap:
            _, i, a, b, new = heapq.heappop(heap)
            j = nxt[i]
            if sym[i] != a or j == -1 or sym[j] != b:
                continue
            sym[i] = new
            sym[j] = None
            k = nxt[j]
            nxt[i] = k
            if k != -1:
                prv[k] = i
                rule = ranks.get((new, sym[k]))
                if rule is not None:
                    heapq.heappush(heap, (rule[0], i, new, sym[k], rule[1]))
            p = prv[i]
            if p != -1:
                rule = ranks.get((sym[p], new))
                if rule is not None:
                    heapq.heappush(heap, (rule[0], p, sym[p], new, rule[1]))
        return [s for s in sym if s is not None]


def _groups(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """``texts`` in lists of about ``_GROUP_LENGTH`` characters."""
    group, length = [], 0
    for text in texts:
        group.append(text)
        length += len(text or "")
        if length >= _GROUP_LENGTH:
            yield group
            group, length = [], 0
    yield group


class _Merger:
    """Merges the bytes of many words at a time: each step makes the next merge of every word."""

    #: Stands between words; no rule has it.
    GAP = (1 << 31) - 1
    #: The rank of a pair without a rule.
    NEVER = (1 << 31) - 1

    def __init__(self, char_ids: dict[str, int], ranks: dict[tuple[int, int], tuple[int, int]]):
        self.byte_ids = np.array([char_ids.get(chr(byte), -1) for byte in range(256)], np.int64)
        rules = sorted((a << 32 | b, rank, joined) for (a, b), (rank, joined) in ranks.items())
        # The last entry, which equals no pair, ends every search.
        rules.append(((1 << 63) - 1, self.NEVER, 0))
        self.pairs, self.ranks, joined = np.array(rules, np.int64).T.copy()
        self.joined = np.zeros(len(ranks) and self.ranks[:-1].max() + 1, np.int64)
        self.joined[self.ranks[:-1]] = joined[:-1]

    def keys(self, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The order in which the pairs at ``places`` merge: by rank, then from the left."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], self.NEVER) << 32 | places

    def merge(self, words: Iterable[str]) -> dict[str, tuple[tuple[int, ...], int]]:
        """The ids of each word, and how many of its bytes have none."""
        # Short words are done first and then lie in front of the others.
        words = sorted(words, key=len)
        if not words:
            return {}
        found = self.byte_ids[np.frombuffer("".join(words).encode(), np.uint8)]
        ends = np.cumsum([len(word.encode()) for word in words])
        kept = np.concatenate([[0], np.cumsum(found >= 0)])[ends]
        dropped = np.diff(ends - kept, prepend=0).tolist()
        syms = np.insert(found[found >= 0], kept, self.GAP)
        gaps = kept + np.arange(len(words))
        self._merge(syms, np.concatenate([[0], gaps[:-1] + 1]))
        there = syms >= 0
        ends = np.cumsum(there)[gaps].tolist()
        ids = syms[there].tolist()
        return {word: (tuple(ids[start:end - 1]), n)
                for word, start, end, n in zip(words, [0, *ends], ends, dropped)}

    def _merge(self, syms: np.ndarray, starts: np.ndarray) -> None:
        """Merges in place the words that begin at ``starts``; symbols that went become -1."""
        places = np.arange(len(syms))
        # A gap is before the first word, too: the last one.
        following, previous = places + 1, np.roll(places, 1)
        keys = self.keys(syms, np.append(syms[1:], self.GAP), places)
        while True:
            # Words that are done hold no pair with a rule, so it does no harm to pass them.
            best = np.minimum.reduceat(keys[starts[0]:], starts - starts[0])
            going = best < self.NEVER << 32
            starts, best = starts[going], best[going]
            if not len(starts):
                return
            left = best & 0xFFFFFFFF
            right = following[left]
            after, before = following[right], previous[left]
            syms[left], syms[right] = self.joined[best >> 32], -1
            following[left], previous[after] = after, left
            keys[right] = self.NEVER << 32
            keys[left] = self.keys(syms[left], syms[after], left)
            keys[before] = self.keys(syms[before], syms[left], before)


class ByteBpeCodec(BpeCodec):
    """Encoder that loses nothing: its symbols are bytes, and white space counts.

    Tokens other than special ones are spelled in ISO-8859-1, one character for each byte.
    """

    def __init__(self, tokens: Iterable[tuple[int, str, bool]],
                 merges: Sequence[tuple[str, str]]):
        super().__init__(tokens, merges)
        self._merger = _Merger(self.char_ids, self.ranks)

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[list[int] | None]:
        """:meth:`encode` of each text, faster for many; None for null.

        Text without spaces comes in long runs that hardly ever come back, so most of the
        time goes into merging. New runs of many texts are merged side by side.
        """
        for group in _groups(texts):
            cut = [None if text is None else list(self._cut(text)) for text in group]
            if len(self._cache) >= _CACHE_LIMIT:
                self._cache.clear()
            new = {part for text in cut if text for parts, _ in text for part in parts
                   if len(part) <= _ALONE_LENGTH}.difference(self._cache)
            self._cache.update(self._merger.merge(new))
            for text in cut:
                yield None if text is None else self._joined(text)[0]
            for part in new:
                if len(part) > _CACHED_LENGTH:
                    self._cache.pop(part, None)

    def parts(self, text: str) -> list[str]:
        return _RUN_RE.findall(text)

    def words(self, part: str) -> list[str]:
        return [part.encode().decode("latin-1")]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` came from; ids that end within a character give U+FFFD."""
        return super().decode(ids).encode("latin-1").decode(errors="replace")

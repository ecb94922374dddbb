"""WordPiece codec: the per-text helper behind lower-casing classifier tokenizers."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator

import regex

from textloom.functions.bpe import segments
from textloom.functions.text import WHITE_SPACE_CLASS

#: Control, format and private-use characters and U+FFFD carry no text.
_DROPPED = regex.compile(r"(?V1)[[\p{Cc}\p{Cf}\p{Co}�]--[\t\n\r]]+")
_MARKS = regex.compile(r"\p{Mn}+")
#: Each ideograph, punctuation character and ASCII symbol is a word of its own.
_ALONE = r"\p{Unified_Ideograph}\p{P}$+<=>^`|~"
_WORD = regex.compile(rf"[{_ALONE}]|[^{_ALONE}{WHITE_SPACE_CLASS}]+")
#: A longer word is unknown as a whole.
LONGEST_WORD = 100
_CACHE_LIMIT = 200_000


def plain_words(text: str) -> list[str]:
    """The words of ``text`` in lower case and without accents."""
    text = _MARKS.sub("", unicodedata.normalize("NFD", _DROPPED.sub("", text)))
    # Lower-cased as a letter, whatever follows it.
    return _WORD.findall(text.replace("Σ", "σ").lower())


class WordPieceCodec:
    """Encoder for one tokenizer: each word is cut into the longest tokens that fit.

    ``tokens`` lists (token_id, token, is_special, continues). Exact spellings of special
    tokens become their ids first. The rest is cut into :func:`plain_words`.
    """

    def __init__(self, tokens: Iterable[tuple[int, str, bool, bool]], unknown_id: int):
        self.specials: dict[str, int] = {}
        #: Tokens that start a word, and tokens that go on within one.
        self.known: tuple[dict[str, int], dict[str, int]] = {}, {}
        self.unknown_id = unknown_id
        for token_id, token, is_special, continues in tokens:
            (self.specials if is_special else self.known[continues])[token] = token_id
        self.longest = max(map(len, {**self.known[0], **self.known[1]}), default=0)
        self._cache: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; nothing is added or truncated."""
        out: list[int] = []
        for piece, special_id in segments(text, self.specials):
            if special_id is not None:
                out.append(special_id)
                continue
            for word in plain_words(piece):
                ids = self._cache.get(word)
                if ids is None:
                    if len(self._cache) >= _CACHE_LIMIT:
                        self._cache.clear()
                    ids = self._cache[word] = self._word_ids(word)
                out += ids
        return out

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[list[int] | None]:
        """:meth:`encode` of each text; None for null."""
        return (None if text is None else self.encode(text) for text in texts)

    def _word_ids(self, word: str) -> list[int]:
        if len(word) > LONGEST_WORD:
            return [self.unknown_id]
        ids, start = [], 0
        while start < len(word):
            known = self.known[start > 0]
            for end in range(min(len(word), start + self.longest), start, -1):
                if (token_id := known.get(word[start:end])) is not None:
                    ids.append(token_id)
                    start = end
                    break
            else:
                return [self.unknown_id]
        return ids

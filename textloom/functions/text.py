"""Column expressions for text: word splitting, normalisation, lengths.

The word rule is the whitespace pre-tokenizer of BPE training: a word is a
maximal run of Unicode word characters or a maximal run of characters that
are neither word characters nor white space. White space only separates.
The same rule drives the Spark expressions here and the Python codec in
:mod:`textloom.functions.bpe`, so counts taken in SQL and ids made by the
codec agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Word characters: letters, marks, decimal digits, letter numbers and
#: connector punctuation (Unicode general categories L, M, Nd, Nl, Pc).
WORD_CLASS = r"\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}"

#: Unicode White_Space code points: tab to carriage return, space, next line,
#: no-break space, Ogham space mark, en quad to hair space, line and
#: paragraph separators, narrow no-break space, medium mathematical space and
#: ideographic space.
WHITE_SPACE_CLASS = (r"\u0009-\u000D\u0020\u0085\u00A0\u1680\u2000-\u200A"
                     r"\u2028\u2029\u202F\u205F\u3000")

#: The same White_Space code points as characters (for ``translate``).
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
                     "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

#: One pattern for Java (Spark) and the Python ``regex`` module.
WORD_PATTERN = rf"[{WORD_CLASS}]+|[^{WORD_CLASS}{WHITE_SPACE_CLASS}]+"

#: Cuts a text without loss: words as above, and runs of white space.
RUN_PATTERN = rf"{WORD_PATTERN}|[{WHITE_SPACE_CLASS}]+"

#: A string made only of white space (or empty).
BLANK_PATTERN = rf"^[{WHITE_SPACE_CLASS}]*$"

#: The five special tokens of a freshly trained tokenizer, ids 0 to 4.
DEFAULT_SPECIAL_TOKENS = ("[UNK]", "[CLS]", "[SEP]", "[PAD]", "[MASK]")


def words(text: Column | str) -> Column:
    """array<string> of the words of ``text``; null for null text."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), F.lit(0))


def byte_runs(text: Column | str) -> Column:
    """array<string> of the runs of ``text``, each byte of UTF-8 as one ISO-8859-1 character."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(RUN_PATTERN), F.lit(0)),
                       lambda run: F.decode(F.encode(run, "UTF-8"), "ISO-8859-1"))


def is_blank(text: Column | str) -> Column:
    """True when ``text`` is empty or only Unicode white space."""
    return _col(text).rlike(BLANK_PATTERN)


def trim_white(text: Column | str) -> Column:
    """``text`` without leading or trailing Unicode white space."""
    return F.regexp_replace(
        _col(text), rf"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$", "")


def normalised_label(value: Column | str) -> Column:
    """Trimmed, lower-cased category (split, lang, style); null stays null."""
    return F.lower(trim_white(value))


def code_points(text: Column | str) -> Column:
    """Length of ``text`` in Unicode code points."""
    return F.char_length(_col(text))


def characters(text: Column | str) -> Column:
    """array<string> of the code points of ``text``, in order."""
    return F.regexp_extract_all(_col(text), F.lit(r"(?s)."), F.lit(0))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

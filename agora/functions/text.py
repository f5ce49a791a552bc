"""Column expressions for tokenizing and cleaning text.

Everything here is a built-in Spark expression (regular expressions run in the
JVM), so tokenizing stays inside whole-stage code generation and never calls
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, as the body of a Java regex character class:
# tab, line feed, vertical tab, form feed, carriage return, space, U+0085, U+00A0,
# U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ written as
# the four code-point ranges they occupy, as the body of a Java regex character class.
ASCII_PUNCTUATION = r"!-/:-@\[-`{-~"

WHITESPACE_TOKEN = f"[^{WHITESPACE}]+"
# A natural-language token: a run of letters, combining marks, decimal digits and
# underscores, or any single other character that is not white space.
WORD_TOKEN = rf"[\p{{L}}\p{{M}}\p{{Nd}}_]+|[^\p{{L}}\p{{M}}\p{{Nd}}_{WHITESPACE}]"
SPLIT_TOKEN = f"[^{WHITESPACE}{ASCII_PUNCTUATION}]+"

# A mention is @ plus a maximal run of word characters, where the @ does not follow
# a word character (so e-mail addresses are not mentions).
MENTION = r"(?<![\p{L}\p{N}_])@([A-Za-z0-9_]+)"
# A hashtag is # plus a maximal run of letters, digits and underscores, where the #
# does not follow one of these.
HASHTAG = r"(?<![\p{L}\p{Nd}_])#([\p{L}\p{Nd}_]+)"
LEADING_MENTION = f"^[{WHITESPACE}]*@([A-Za-z0-9_]+)"


def _lit(pattern: str) -> Column:
    return F.lit(pattern)


def whitespace_tokens(col: Column | str) -> Column:
    """Maximal runs of non-white-space characters, as an array (empty for blank text)."""
    return F.regexp_extract_all(F.col(col) if isinstance(col, str) else col,
                                _lit(WHITESPACE_TOKEN), F.lit(0))


def split_tokens(col: Column | str) -> Column:
    """Maximal runs of characters that are neither white space nor ASCII punctuation."""
    return F.regexp_extract_all(F.col(col) if isinstance(col, str) else col,
                                _lit(SPLIT_TOKEN), F.lit(0))


def word_tokens(col: Column | str) -> Column:
    """Word runs and single punctuation marks, in order ("don't" gives don, ', t)."""
    return F.regexp_extract_all(F.col(col) if isinstance(col, str) else col,
                                _lit(WORD_TOKEN), F.lit(0))


def delete_punctuation(col: Column | str) -> Column:
    """Delete every ASCII punctuation character; case and other characters stay."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col,
                            f"[{ASCII_PUNCTUATION}]", "")


def trim_punctuation(col: Column | str) -> Column:
    """Remove ASCII punctuation from both ends."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col,
                            f"^[{ASCII_PUNCTUATION}]+|[{ASCII_PUNCTUATION}]+$", "")


def trim_whitespace(col: Column | str) -> Column:
    """Remove Unicode white space from both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col,
                            f"^[{WHITESPACE}]+|[{WHITESPACE}]+$", "")


def mentions(col: Column | str) -> Column:
    """All @-mentions of a text, lower-cased, in order of appearance (repeats kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(F.regexp_extract_all(c, _lit(MENTION), F.lit(1)), lambda h: F.lower(h))


def hashtags(col: Column | str) -> Column:
    """All hashtags of a text without the #, lower-cased, in order (repeats kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(F.regexp_extract_all(c, _lit(HASHTAG), F.lit(1)), lambda h: F.lower(h))


def leading_mention(col: Column | str) -> Column:
    """The lower-cased handle a text starts with (after white space), or null."""
    c = F.col(col) if isinstance(col, str) else col
    h = F.regexp_extract(c, LEADING_MENTION, 1)
    return F.when(h != "", F.lower(h))


def is_blank(col: Column | str) -> Column:
    """True for null, empty or all-white-space strings.

    An anchored match stops at the first character that is not white space, so
    a long line is not copied or scanned to its end.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.rlike(f"^[{WHITESPACE}]*$")

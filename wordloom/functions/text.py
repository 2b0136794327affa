"""Column expressions for tokenising and cleaning text.

Every function here returns a built-in Spark ``Column`` so that it runs inside
whole-stage code generation on the executors; none of them evaluates Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions (Java syntax) shared by the operators.
# A whitespace token: a maximal run of characters other than space, TAB, LF, CR
# and FF.  Vertical tab, no-break space and U+3000 belong to tokens.
TOKEN = r"[^ \t\n\r\f]+"
# Characters kept by the cleaned count: ASCII letters, digits and U+4E00-U+9FA5.
NON_WORD = r"[^a-zA-Z0-9\x{4E00}-\x{9FA5}]"
# Segmentable runs of a lower-cased line: basic Han ideographs, or ASCII
# lower-case letters and digits.
HAN_RUN = r"[\x{4E00}-\x{9FA5}]+"
SEGMENT_RUN = r"[\x{4E00}-\x{9FA5}]+|[a-z0-9]+"
# A line holding at least one character above U+0020.
NON_BLANK = r"[^\x00-\x20]"
# Characters up to U+0020 at either end of a string.
PADDING = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
# Trailing TAB characters, removed before splitting on TAB.
END_TABS = r"\t+\z"
# A signed decimal integer made of ASCII digits only.
SIGNED_INT = r"\A[+-]?[0-9]+\z"
# Unicode white space (U+3000 included) at either end of a string.
UNICODE_PADDING = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
# A term made wholly of basic Han ideographs.
ALL_HAN = r"\A[\x{4E00}-\x{9FA5}]+\z"
# Han ideographs of the basic block, extension A and extension B.
HAN_IDEOGRAPH = r"[\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{20000}-\x{2A6DF}]"
# Characters above U+FFFF, which take two UTF-16 code units.
SUPPLEMENTARY = r"[\x{10000}-\x{10FFFF}]"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(c: Column | str) -> Column:
    """Array of whitespace tokens of a string; NULL text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(TOKEN), 0), F.array().cast("array<string>"))


def space_pieces(c: Column | str) -> Column:
    """Pieces of a line cut at every single space.

    Leading and doubled spaces give empty pieces, trailing spaces give nothing,
    a line made only of spaces gives nothing and an empty line gives one empty
    piece.
    """
    c = _col(c)
    trimmed = F.regexp_replace(c, F.lit(" +\\z"), F.lit(""))
    return (
        F.when(c.isNull(), F.array().cast("array<string>"))
        .when((F.length(trimmed) == 0) & (F.length(c) > 0), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def strip_non_word(c: Column | str) -> Column:
    """Deletes every character except ASCII letters, digits and U+4E00-U+9FA5."""
    return F.regexp_replace(_col(c), F.lit(NON_WORD), F.lit(""))


def trim_control(c: Column | str) -> Column:
    """Removes characters up to U+0020 from both ends."""
    return F.regexp_replace(_col(c), F.lit(PADDING), F.lit(""))


def trim_unicode_space(c: Column | str) -> Column:
    """Removes Unicode white space, U+3000 included, from both ends."""
    return F.regexp_replace(_col(c), F.lit(UNICODE_PADDING), F.lit(""))


def starts_lowercase_ascii(c: Column | str) -> Column:
    """True when the first character is a-z."""
    return F.coalesce(F.ascii(_col(c)).between(97, 122), F.lit(False))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: a character above U+FFFF counts as two."""
    c = _col(c)
    return (F.length(c) + F.regexp_count(c, F.lit(SUPPLEMENTARY))).cast("int")


def length_bucket(c: Column | str, threshold: int = 5) -> Column:
    """1 for a word of at most ``threshold`` UTF-16 units, else 0."""
    return F.when(utf16_length(c) <= threshold, 1).otherwise(0).cast("int")


def parse_int32(c: Column | str) -> Column:
    """Parses an optional sign and ASCII digits within the signed 32-bit range.

    Anything else (fractions, exponents, suffixes, non-ASCII digits, values out
    of range) gives NULL.
    """
    c = _col(c)
    return F.when(c.rlike(SIGNED_INT), c.try_cast("int")).cast("long")


def lower_ascii(c: Column | str) -> Column:
    """Lower-cases A-Z only; other characters are left unchanged."""
    return F.translate(_col(c), ASCII_UPPER, ASCII_LOWER)


def is_blank(c: Column | str) -> Column:
    """True when a string holds no character above U+0020."""
    return ~_col(c).rlike(NON_BLANK)


def file_name(path: Column | str) -> Column:
    """Base name of a path: the part after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def parent_folder(path: Column | str) -> Column:
    """The folder of a path: the path up to its last '/'."""
    p = _col(path)
    return F.regexp_replace(p, F.lit("/[^/]*\\z"), F.lit(""))


def tab_fields(c: Column | str) -> Column:
    """Splits a line on TAB after removing trailing TABs, so trailing empty fields vanish."""
    return F.split(F.regexp_replace(_col(c), F.lit(END_TABS), F.lit("")), "\t", -1)


def tsv_line(*cols: Column | str) -> Column:
    """Joins fields with TAB; NULL fields are written as empty strings."""
    return F.concat_ws("\t", *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])

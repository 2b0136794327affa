"""Line-to-token operators (one line in, many rows out).

Each operator keeps any requested carry-over columns (for example ``path``)
next to the produced token so that per-file variants reuse the same code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import (
    parse_int32,
    space_pieces,
    starts_lowercase_ascii,
    strip_non_word,
    trim_control,
    whitespace_tokens,
)

# The token after a lowercase-initial token.  Matching resumes after the
# captured follower, so the follower itself is never tested; an empty capture
# means the tested token ended the line and had no follower.
FOLLOWER = r"(?:\A|[ \t\n\r\f])[a-z][^ \t\n\r\f]*[ \t\n\r\f]*([^ \t\n\r\f]*)"


def tokenize_whitespace(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per whitespace token: ``(*keep, word)``."""
    return lines.select(*keep, F.explode(whitespace_tokens(line)).alias("word"))


def tokenize_space_cleaned(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per single-space piece, with all but ASCII letters, digits and
    U+4E00-U+9FA5 deleted; empty words are kept."""
    return lines.select(*keep, F.explode(F.transform(space_pieces(line), strip_non_word)).alias("word"))


def follower_tokens(line: Column | str) -> Column:
    """Array of tokens emitted by the follower rule; ``""`` marks a tested
    token that ended its line."""
    c = F.col(line) if isinstance(line, str) else line
    return F.coalesce(F.regexp_extract_all(c, F.lit(FOLLOWER), 1), F.array().cast("array<string>"))


def tokenize_followers(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per emitted follower token; line-ending tests emit nothing."""
    return (
        lines.select(*keep, F.explode(follower_tokens(line)).alias("word"))
        .where(F.length("word") > 0)
    )


def lines_ending_on_test(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines whose last token passed the lowercase test and so had no follower."""
    return lines.where(F.array_contains(follower_tokens(line), ""))


def filter_lowercase_initial(words: DataFrame, word: str = "word") -> DataFrame:
    """Keeps tokens whose first character is a-z."""
    return words.where(starts_lowercase_ascii(word))


# Two consecutive whitespace tokens; matching from the line start pairs tokens
# 1-2, 3-4, ... and leaves an odd last token unmatched.
PAIR = r"([^ \t\n\r\f]+)[ \t\n\r\f]+([^ \t\n\r\f]+)"


def count_pairs(line: Column | str) -> Column:
    """Array of ``struct(pair_no, word, cnt)`` read two tokens at a time.

    An odd last token is ignored.  Both tokens are trimmed of characters up to
    U+0020; ``cnt`` is NULL when the count is not a signed 32-bit integer.
    """
    c = F.col(line) if isinstance(line, str) else line
    words = F.regexp_extract_all(c, F.lit(PAIR), 1)
    counts = F.regexp_extract_all(c, F.lit(PAIR), 2)
    return F.transform(
        F.coalesce(F.arrays_zip(words.alias("w"), counts.alias("c")), F.array().cast("array<struct<w:string,c:string>>")),
        lambda p, i: F.struct(
            i.alias("pair_no"),
            trim_control(p["w"]).alias("word"),
            parse_int32(trim_control(p["c"])).alias("cnt"),
        ),
    )


def parse_count_pairs(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per pair of a saved count line: ``(*keep, pair_no, word, cnt)``;
    ``cnt`` is NULL for a malformed pair."""
    return lines.select(*keep, F.inline(count_pairs(line)))


def token_count(line: Column | str) -> Column:
    """Number of whitespace tokens of a line."""
    return F.size(whitespace_tokens(line))


def bigrams(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per pair of consecutive whitespace tokens of a line: ``(*keep, first, second)``."""
    toks = lines.select(*keep, whitespace_tokens(line).alias("_toks"))
    n = F.size("_toks")
    pairs = F.arrays_zip(
        F.slice("_toks", 1, n - 1).alias("first"),
        F.slice("_toks", 2, n - 1).alias("second"),
    )
    return toks.where(n > 1).select(*keep, F.inline(pairs))

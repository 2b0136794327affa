"""Jobs over unspaced Han prose and its segmentation dictionary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.text import ALL_HAN, HAN_IDEOGRAPH, HAN_RUN
from wordloom.operators.frequency import count_by_key
from wordloom.operators.segment import (
    Dictionary,
    WeightedDictionary,
    dictionary_keys,
    line_runs,
    segment_distinct_runs,
    segment_lines,
)
from wordloom.session import checkpoint_root
from wordloom.sources.tables import distinct_lines, read_lexicon, read_line_table, table_path

HAN_TABLE = "han_lines"
LEXICON_TABLE = "lexicon"


def han_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_lines(read_line_table(spark, table_path(tables_dir, HAN_TABLE)))


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lexicon(spark, table_path(tables_dir, LEXICON_TABLE))


# ---------------------------------------------------------------- pure forms


def segmented_frequencies(lines: DataFrame, dictionary: Dictionary) -> DataFrame:
    return segment_distinct_runs(lines, dictionary).groupBy("word").agg(F.sum("n").alias("cnt"))


def segmented_frequencies_per_file(lines: DataFrame, dictionary: Dictionary) -> DataFrame:
    return count_by_key(segment_lines(lines, dictionary), "path", "word")


def word_sequence(lines: DataFrame, dictionary: Dictionary) -> DataFrame:
    """``(path, byte_offset, seq, word)``: each line's words in order."""
    words = segment_lines(lines, dictionary)
    order = Window.partitionBy("path", "byte_offset").orderBy("run_idx", "widx")
    return words.select(
        "path", "byte_offset", (F.row_number().over(order) - 1).cast("int").alias("seq"), "word"
    )


def term_usage(lines: DataFrame, dictionary: Dictionary) -> DataFrame:
    """How often each usable term is chosen as a dictionary match, zeros included."""
    hits = count_by_key(segment_lines(lines, dictionary).where(F.col("matched")), "word", name="hits")
    return dictionary.terms.join(hits, dictionary.terms["term"] == hits["word"], "left").select(
        "term", F.coalesce("hits", F.lit(0)).cast("long").alias("hits")
    )


def fallback_chars(lines: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Han characters emitted alone because no term starts at their position."""
    singles = segment_lines(lines, dictionary).where(~F.col("matched") & F.col("word").rlike(ALL_HAN))
    return count_by_key(singles.select(F.col("word").alias("ch")), "ch")


def ideograph_frequencies(lines: DataFrame) -> DataFrame:
    """Frequency of every Han ideograph, extension blocks and supplementary planes included."""
    chars = lines.select(F.explode(F.regexp_extract_all("line", F.lit(HAN_IDEOGRAPH), 0)).alias("ch"))
    return count_by_key(chars, "ch")


def lexicon_report(lex: DataFrame) -> DataFrame:
    """``(term, entries, usable)`` per distinct trimmed, non-empty term."""
    return dictionary_keys(lex).groupBy("term").agg(F.count(F.lit(1)).alias("entries")).withColumn(
        "usable", F.col("term").rlike(ALL_HAN)
    )


def lexicon_problems(lex: DataFrame) -> DataFrame:
    """Blank and repeated lexicon rows: ``(term, problem, rows)``."""
    keyed = lex.select("term", F.regexp_replace("term", r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "").alias("key"))
    blank = keyed.where(F.length("key") == 0).groupBy("term").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "problem", F.lit("blank")
    )
    repeated = keyed.where(F.length("key") > 0).groupBy(F.col("key").alias("term")).agg(
        F.count(F.lit(1)).alias("rows")
    ).where(F.col("rows") > 1).withColumn("problem", F.lit("repeated"))
    return blank.select("term", "problem", "rows").unionByName(repeated.select("term", "problem", "rows"))


def _frequent_sequences(lines: DataFrame, min_count: int) -> DataFrame:
    """``(g, len, freq, p)``: every Han character sequence that occurs ``min_count`` times or more.

    A sequence can only be frequent if the one without its last character is,
    so each length is counted among continuations of the length before, until
    none is left.  ``p`` is the share among all sequences of the same length.
    """
    checkpoint_root(lines.sparkSession)
    han_runs = line_runs(lines).where(F.col("run").rlike("^" + HAN_RUN))
    runs = han_runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    found: list[DataFrame] = []
    while not found or not found[-1].isEmpty():
        size = len(found) + 1
        places = F.length("run") - (size - 1)
        long_enough = runs.where(places > 0)
        total = long_enough.agg(F.sum(F.col("n") * places)).first()[0]
        grams = long_enough.select("run", "n", F.explode(F.sequence(F.lit(1), places)).alias("at")).select(
            F.substring("run", F.col("at"), F.lit(size)).alias("g"), "n"
        )
        if found:
            head = found[-1].select(F.col("g").alias("head"))
            grams = grams.join(head, F.substring("g", 1, size - 1) == F.col("head"), "left_semi")
        counts = grams.groupBy("g").agg(F.sum("n").alias("freq")).where(F.col("freq") >= min_count)
        found.append(
            counts.select("g", F.lit(size).alias("len"), "freq", (F.col("freq") / F.lit(total)).alias("p")).checkpoint()
        )
    return reduce(DataFrame.union, found)


def new_word_candidates(
    lines: DataFrame, dictionary: Dictionary, min_count: int = 5, min_cohesion: float = 2.0
) -> DataFrame:
    """Frequent, cohesive Han character sequences missing from the dictionary.

    Sequences of two or more characters of any length are considered, and
    overlapping occurrences count each.  A sequence's cohesion is the smallest
    pointwise mutual information over its binary splits,
    ``ln(p(w) / (p(left) * p(right)))``, with probabilities taken among
    sequences of the same length.  Sequences at least ``min_count`` times
    frequent and at least ``min_cohesion`` cohesive that are not dictionary
    terms are returned: ``(word, freq, cohesion)``.
    """
    probs = _frequent_sequences(lines, min_count)
    cands = probs.where(F.col("len") >= 2)
    splits = cands.select(
        "g", "freq", "p", F.explode(F.sequence(F.lit(1), F.col("len") - 1)).alias("k")
    ).select("g", "freq", "p", F.substring("g", F.lit(1), F.col("k")).alias("a"),
             F.expr("substring(g, k + 1)").alias("b"))
    pa = probs.select(F.col("g").alias("a"), F.col("p").alias("pa"))
    pb = probs.select(F.col("g").alias("b"), F.col("p").alias("pb"))
    pmi = splits.join(pa, "a").join(pb, "b").select(
        "g", "freq", F.log(F.col("p") / (F.col("pa") * F.col("pb"))).alias("pmi")
    )
    cohesive = pmi.groupBy("g", "freq").agg(F.min("pmi").alias("cohesion")).where(F.col("cohesion") >= min_cohesion)
    known = dictionary.terms.select(F.col("term").alias("g"))
    return cohesive.join(known, "g", "left_anti").select(F.col("g").alias("word"), "freq", "cohesion")


# ---------------------------------------------------------------- table forms


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Dictionary]:
    return han_lines(spark, tables_dir), Dictionary(lexicon(spark, tables_dir))


def word_count_segmented(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmented_frequencies(*_inputs(spark, tables_dir))


def most_probable_han_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts where overlapping terms are resolved by their corpus weights."""
    return segmented_frequencies(han_lines(spark, tables_dir), WeightedDictionary(lexicon(spark, tables_dir)))


def segmented_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmented_frequencies_per_file(*_inputs(spark, tables_dir))


def segment_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_sequence(*_inputs(spark, tables_dir))


def lexicon_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return term_usage(*_inputs(spark, tables_dir))


def unmatched_han_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fallback_chars(*_inputs(spark, tables_dir))


def han_char_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ideograph_frequencies(han_lines(spark, tables_dir))


def lexicon_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lexicon_report(lexicon(spark, tables_dir))


def lexicon_entry_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lexicon_problems(lexicon(spark, tables_dir))


def lexicon_induction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_word_candidates(*_inputs(spark, tables_dir))


# ------------------------------------------------------- the same results as DuckDB SQL
# The segmentation statement uses a different method from the Spark job: one
# regular expression whose alternatives are the usable terms longest first,
# then a single Han character, then an ASCII run.  DuckDB builds it from the
# lexicon table itself.

# Unicode White_Space characters, U+3000 included.
_WS = "[\\x{9}-\\x{d}\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
_TRIMMED_TERM = f"regexp_replace(term, '^{_WS}+|{_WS}+$', '', 'g')"
_TERMS = f"(SELECT DISTINCT {_TRIMMED_TERM} AS term FROM lexicon)"

_USABLE = f"(SELECT term FROM {_TERMS} WHERE regexp_full_match(term, '[\\x{{4E00}}-\\x{{9FA5}}]+'))"

_SEGMENTED = f"""(
  WITH pattern AS (
    SELECT coalesce(string_agg(term, '|' ORDER BY length(term) DESC, term), '') AS alts FROM {_USABLE}),
  l AS (SELECT DISTINCT path, byte_offset, line FROM han_lines)
  SELECT l.path, l.byte_offset, w.word, w.i AS seq
  FROM l, pattern,
       LATERAL (SELECT unnest(regexp_extract_all(lower_ascii, pattern.alts || CASE WHEN pattern.alts = '' THEN '' ELSE '|' END
                                                  || '[\\x{{4E00}}-\\x{{9FA5}}]|[a-z0-9]+')) AS word,
                       generate_subscripts(regexp_extract_all(lower_ascii, pattern.alts || CASE WHEN pattern.alts = '' THEN '' ELSE '|' END
                                                  || '[\\x{{4E00}}-\\x{{9FA5}}]|[a-z0-9]+'), 1) - 1 AS i
                FROM (SELECT translate(l.line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_ascii)) w)"""

WORD_COUNT_SEGMENTED_SQL = f"SELECT word, count(*)::BIGINT AS cnt FROM {_SEGMENTED} GROUP BY word"

SEGMENTED_COUNT_PER_FILE_SQL = f"SELECT path, word, count(*)::BIGINT AS cnt FROM {_SEGMENTED} GROUP BY path, word"

SEGMENT_LINES_TABLE_SQL = f"SELECT path, byte_offset, seq::INTEGER AS seq, word FROM {_SEGMENTED}"

HAN_CHAR_COUNT_SQL = """
SELECT ch, count(*)::BIGINT AS cnt FROM (
  SELECT unnest(regexp_extract_all(line, '[\\x{3400}-\\x{4DBF}\\x{4E00}-\\x{9FFF}\\x{20000}-\\x{2A6DF}]')) AS ch
  FROM (SELECT DISTINCT path, byte_offset, line FROM han_lines)) GROUP BY ch
"""

LEXICON_CLEAN_SQL = f"""
SELECT term, count(*)::BIGINT AS entries, regexp_full_match(term, '[\\x{{4E00}}-\\x{{9FA5}}]+') AS usable
FROM (SELECT {_TRIMMED_TERM} AS term FROM lexicon) WHERE term <> '' GROUP BY term
"""

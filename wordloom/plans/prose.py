"""Word-frequency jobs over a table of English prose lines.

Each query has a pure form taking the line table as a DataFrame and a table
form ``name(spark, tables_dir)`` that reads ``book_lines`` from a folder of
tables.  All of them start from :func:`distinct_lines`, whose exchange on
``(path, byte_offset)`` both removes repeated loads of a line and spreads a
single-row-group input over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.text import (
    is_blank,
    length_bucket,
    utf16_length,
    whitespace_tokens,
)
from wordloom.operators.frequency import count_by_key, top_n_per_group, with_position
from wordloom.operators.hotkeys import join_per_key
from wordloom.operators.tokens import (
    bigrams,
    filter_lowercase_initial,
    lines_ending_on_test,
    tokenize_followers,
    tokenize_space_cleaned,
    tokenize_whitespace,
)
from wordloom.sources.tables import distinct_lines, read_line_table, table_path

PROSE_TABLE = "book_lines"


def prose_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines of the prose table in a folder of tables."""
    return distinct_lines(read_line_table(spark, table_path(tables_dir, PROSE_TABLE)))


# ---------------------------------------------------------------- pure forms


def word_frequencies(lines: DataFrame) -> DataFrame:
    """``(word, cnt)`` for every whitespace token, case and punctuation kept."""
    return count_by_key(tokenize_whitespace(lines), "word")


def clean_word_frequencies(lines: DataFrame) -> DataFrame:
    """``(word, cnt)`` of single-space pieces with non-word characters deleted;
    the empty word is counted."""
    return count_by_key(tokenize_space_cleaned(lines), "word")


def bucketed_word_frequencies(lines: DataFrame, threshold: int = 5) -> DataFrame:
    """Word frequencies with ``bucket`` 1 for words of at most ``threshold``
    UTF-16 units and 0 for longer ones."""
    return word_frequencies(lines).withColumn("bucket", length_bucket("word", threshold))


def follower_frequencies(lines: DataFrame) -> DataFrame:
    """Counts of the token emitted after each lowercase-initial test token."""
    return count_by_key(tokenize_followers(lines), "word")


def lowercase_word_frequencies(lines: DataFrame) -> DataFrame:
    """Frequencies of tokens whose first character is a-z."""
    return count_by_key(filter_lowercase_initial(tokenize_whitespace(lines)), "word")


def ordered_word_frequencies(lines: DataFrame) -> DataFrame:
    """Word frequencies with their 1-based position by ascending count, then word."""
    return with_position(word_frequencies(lines), "cnt", "word")


def per_file_word_frequencies(lines: DataFrame) -> DataFrame:
    """``(path, word, cnt)``: token frequency within each source file."""
    return count_by_key(tokenize_whitespace(lines, keep=["path"]), "path", "word")


def top_words(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words of each file, ties broken by word."""
    ranked = top_n_per_group(
        per_file_word_frequencies(lines), "path", [F.col("cnt").desc(), F.col("word").asc()], n
    )
    return ranked.select("path", F.col("rank").cast("int").alias("rank"), "word", "cnt")


def text_profile(lines: DataFrame) -> DataFrame:
    """Per file: lines, empty and blank lines, tokens, distinct words and the
    longest line in UTF-16 units."""
    per_line = lines.select(
        "path",
        F.size(whitespace_tokens("line")).alias("ntok"),
        (F.col("line") == "").alias("empty"),
        utf16_length("line").alias("len"),
    )
    line_stats = per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("empty"), 1)).alias("empty_lines"),
        F.count(F.when(~F.col("empty") & (F.col("ntok") == 0), 1)).alias("blank_lines"),
        F.sum("ntok").cast("long").alias("tokens"),
        F.max("len").cast("int").alias("max_line_length"),
    )
    vocab = per_file_word_frequencies(lines).groupBy("path").agg(F.count(F.lit(1)).alias("distinct_words"))
    return line_stats.join(vocab, "path", "left").select(
        "path",
        "lines",
        "empty_lines",
        "blank_lines",
        "tokens",
        F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"),
        "max_line_length",
    )


def files_per_word(lines: DataFrame) -> DataFrame:
    """Inverted index: for each word the sorted distinct files containing it."""
    pairs = per_file_word_frequencies(lines).select("word", "path")
    return pairs.groupBy("word").agg(
        F.count(F.lit(1)).alias("df"),
        F.sort_array(F.collect_list("path")).alias("files"),
    )


def bigram_frequencies(lines: DataFrame) -> DataFrame:
    """``(first, second, cnt)`` for consecutive tokens within a line."""
    return count_by_key(bigrams(lines), "first", "second")


def bigram_model(lines: DataFrame) -> DataFrame:
    """Maximum-likelihood next-token probabilities ``P(second | first)``.

    The per-``first`` totals are an aggregate joined back on ``first``; very
    frequent first tokens are spread over tasks.
    """
    counts = bigram_frequencies(lines)
    totals = counts.groupBy("first").agg(F.sum("cnt").alias("_total"), F.count(F.lit(1)).alias("_pairs"))
    return join_per_key(counts, totals, "first", "_pairs").select(
        "first", "second", (F.col("cnt") / F.col("_total")).alias("prob")
    )


def likeliest_next_tokens(lines: DataFrame) -> DataFrame:
    """``(first, next, prob)``: the token that most often follows each token; the smallest of equally frequent ones."""
    best = bigram_frequencies(lines).groupBy("first").agg(
        F.min(F.struct((-F.col("cnt")).alias("less"), "second")).alias("_b"), F.sum("cnt").alias("_total")
    )
    return best.select("first", F.col("_b.second").alias("next"), (-F.col("_b.less") / F.col("_total")).alias("prob"))


def tfidf(lines: DataFrame) -> DataFrame:
    """``tf * ln(N / df)`` for every (file, word); N is the number of files.

    A file adds one row at most to a word, so no word holds a large part of the rows.
    """
    tf = per_file_word_frequencies(lines).withColumnRenamed("cnt", "tf")
    df = F.count(F.lit(1)).over(Window.partitionBy("word"))
    n_files = lines.select(F.count_distinct("path")).scalar()
    return tf.withColumn("df", df).select(
        "path",
        "word",
        "tf",
        "df",
        (F.col("tf") * F.ln(n_files / F.col("df"))).alias("tfidf"),
    )


def bucket_totals(lines: DataFrame, threshold: int = 5) -> DataFrame:
    """Distinct words and token occurrences per length bucket."""
    return bucketed_word_frequencies(lines, threshold).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("words"), F.sum("cnt").cast("long").alias("tokens")
    )


def estimated_distinct_words(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct words per file from mergeable HyperLogLog sketches.

    Sketches are merged across tasks instead of shuffling the words; small
    files stay exact (coupon lists), and ``lg_k`` 14 keeps the error of large
    ones near 0.8%, well inside a 5% bound.
    """
    return (
        tokenize_whitespace(lines, keep=["path"])
        .groupBy("path")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double").alias("distinct_words_est"))
    )


def heavy_hitters(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Words holding at least ``support`` of all tokens, with their counts.

    Counts are aggregated partially on every task before the shuffle, so the
    exchange carries one row per word and task; the token total arrives as a
    scalar subquery, never as a cross join.
    """
    counts = word_frequencies(lines)
    total = counts.select(F.sum("cnt")).scalar()
    return counts.where(F.col("cnt") >= F.lit(support) * total).select(
        "word", F.col("cnt").cast("double").alias("est_cnt")
    )


def sampled_frequencies(lines: DataFrame, rate: float = 0.01, seed: int = 17) -> DataFrame:
    """Word frequencies scaled up from a Bernoulli sample of lines.

    A line is kept when a seeded hash of ``(path, byte_offset)`` falls below
    ``rate``, so the sample is independent per line, repeatable for a seed
    and the same for every copy of a line whatever the partitioning.  The
    sample is taken before de-duplication, so only sampled lines are
    shuffled.
    """
    buckets = 1 << 30
    keep = F.pmod(F.xxhash64("path", "byte_offset", F.lit(seed)), F.lit(buckets)) < F.lit(int(rate * buckets))
    sampled = distinct_lines(lines.where(keep))
    scale = 1.0 / rate
    return word_frequencies(sampled).select("word", (F.col("cnt") * F.lit(scale)).alias("est_cnt"))


def line_length_percentiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile line length per file."""
    q = F.percentile_approx(utf16_length("line"), [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("path").agg(q.alias("_q")).select(
        "path",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def follower_error_lines(lines: DataFrame) -> DataFrame:
    """Lines whose last token passed the test, where the original job stops."""
    return lines_ending_on_test(lines).select("path", "byte_offset", "line")


# ---------------------------------------------------------------- table forms


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_frequencies(prose_lines(spark, tables_dir))


def word_count_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_word_frequencies(prose_lines(spark, tables_dir))


def word_count_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bucketed_word_frequencies(prose_lines(spark, tables_dir))


def word_count_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follower_frequencies(prose_lines(spark, tables_dir))


def word_count_lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lowercase_word_frequencies(prose_lines(spark, tables_dir))


def sorted_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordered_word_frequencies(prose_lines(spark, tables_dir))


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_file_word_frequencies(prose_lines(spark, tables_dir))


def top_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words(prose_lines(spark, tables_dir))


def file_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_profile(prose_lines(spark, tables_dir))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files_per_word(prose_lines(spark, tables_dir))


def bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bigram_frequencies(prose_lines(spark, tables_dir))


def bigram_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bigram_model(prose_lines(spark, tables_dir))


def bigram_next_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    return likeliest_next_tokens(prose_lines(spark, tables_dir))


def tfidf_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf(prose_lines(spark, tables_dir))


def length_bucket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bucket_totals(prose_lines(spark, tables_dir))


def approx_distinct_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimated_distinct_words(prose_lines(spark, tables_dir))


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitters(prose_lines(spark, tables_dir))


def sampled_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampled_frequencies(read_line_table(spark, table_path(tables_dir, PROSE_TABLE)))


def line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_length_percentiles(prose_lines(spark, tables_dir))


# ------------------------------------------------------- the same results as DuckDB SQL
# Each statement reads the tables as views named after them and states what
# the query of the same name returns; the tests compare both.

_DISTINCT_PROSE = "(SELECT DISTINCT path, byte_offset, line FROM book_lines)"
_PROSE_TOKENS = (
    f"(SELECT path, byte_offset, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word "
    f"FROM {_DISTINCT_PROSE})"
)

DISTINCT_PROSE_LINES_SQL = f"SELECT line FROM {_DISTINCT_PROSE}"

WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS cnt FROM {_PROSE_TOKENS} GROUP BY word"

WORD_COUNT_CLEAN_SQL = f"""
WITH l AS {_DISTINCT_PROSE},
pieces AS (
  SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS piece FROM l)
SELECT regexp_replace(piece, '[^a-zA-Z0-9\\x{{4E00}}-\\x{{9FA5}}]', '', 'g') AS word, count(*)::BIGINT AS cnt
FROM pieces GROUP BY 1
"""

WORD_COUNT_BY_LENGTH_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt,
       CASE WHEN length(word) + length(regexp_replace(word, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) <= 5
            THEN 1 ELSE 0 END::INTEGER AS bucket
FROM {_PROSE_TOKENS} GROUP BY word
"""

WORD_COUNT_LOWERCASE_SQL = (
    f"SELECT word, count(*)::BIGINT AS cnt FROM {_PROSE_TOKENS} "
    "WHERE ascii(word) BETWEEN 97 AND 122 GROUP BY word"
)

# Window form of the follower rule: a token is emitted when the run of
# lowercase-initial tokens directly before it has odd length.
WORD_COUNT_FOLLOWERS_SQL = f"""
WITH t AS (
  SELECT path, byte_offset, tok.w AS word, tok.i AS pos,
         (ascii(tok.w) BETWEEN 97 AND 122) AS low
  FROM {_DISTINCT_PROSE} AS l,
       LATERAL (SELECT unnest(regexp_extract_all(l.line, '[^ \\t\\n\\r\\f]+')) AS w,
                       generate_subscripts(regexp_extract_all(l.line, '[^ \\t\\n\\r\\f]+'), 1) AS i) AS tok),
g AS (
  SELECT *, sum(CASE WHEN low THEN 0 ELSE 1 END) OVER (PARTITION BY path, byte_offset ORDER BY pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS grp FROM t),
r AS (
  SELECT *, count(*) FILTER (WHERE low) OVER (PARTITION BY path, byte_offset, coalesce(grp, 0) ORDER BY pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run_before FROM g)
SELECT word, count(*)::BIGINT AS cnt FROM r WHERE run_before % 2 = 1 GROUP BY word
"""

SORTED_WORD_COUNT_SQL = f"""
SELECT word, cnt, row_number() OVER (ORDER BY cnt, word)::BIGINT AS position
FROM ({WORD_COUNT_SQL})
"""

WORD_COUNT_PER_FILE_SQL = f"SELECT path, word, count(*)::BIGINT AS cnt FROM {_PROSE_TOKENS} GROUP BY path, word"

TOP_WORDS_PER_FILE_SQL = f"""
SELECT path, rank::INTEGER AS rank, word, cnt FROM (
  SELECT path, word, cnt, row_number() OVER (PARTITION BY path ORDER BY cnt DESC, word) AS rank
  FROM ({WORD_COUNT_PER_FILE_SQL})) WHERE rank <= 10
"""

FILE_TEXT_PROFILE_SQL = f"""
WITH l AS (SELECT path, line, len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS ntok FROM {_DISTINCT_PROSE}),
s AS (SELECT path, count(*)::BIGINT AS lines,
             count(*) FILTER (WHERE line = '')::BIGINT AS empty_lines,
             count(*) FILTER (WHERE line <> '' AND ntok = 0)::BIGINT AS blank_lines,
             sum(ntok)::BIGINT AS tokens,
             max(length(line) + length(regexp_replace(line, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))::INTEGER
               AS max_line_length
      FROM l GROUP BY path),
w AS (SELECT path, count(DISTINCT word)::BIGINT AS distinct_words FROM {_PROSE_TOKENS} GROUP BY path)
SELECT s.path, lines, empty_lines, blank_lines, tokens, coalesce(distinct_words, 0)::BIGINT AS distinct_words,
       max_line_length
FROM s LEFT JOIN w USING (path)
"""

INVERTED_INDEX_SQL = f"""
SELECT word, count(*)::BIGINT AS df, list(path ORDER BY path) AS files
FROM (SELECT DISTINCT word, path FROM {_PROSE_TOKENS}) GROUP BY word
"""

BIGRAM_COUNT_SQL = f"""
WITH t AS (SELECT regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS toks FROM {_DISTINCT_PROSE}),
b AS (SELECT toks[i] AS first, toks[i + 1] AS second FROM t, range(1, len(toks)) AS r(i))
SELECT first, second, count(*)::BIGINT AS cnt FROM b GROUP BY first, second
"""

BIGRAM_LANGUAGE_MODEL_SQL = f"""
SELECT first, second, cnt / sum(cnt) OVER (PARTITION BY first) AS prob FROM ({BIGRAM_COUNT_SQL})
"""

BIGRAM_NEXT_WORD_SQL = f"""
SELECT first, second AS next, prob FROM ({BIGRAM_LANGUAGE_MODEL_SQL})
QUALIFY row_number() OVER (PARTITION BY first ORDER BY prob DESC, second) = 1
"""

TFIDF_PER_FILE_SQL = f"""
WITH tf AS ({WORD_COUNT_PER_FILE_SQL}),
df AS (SELECT word, count(*)::BIGINT AS df FROM tf GROUP BY word),
n AS (SELECT count(DISTINCT path) AS n FROM book_lines)
SELECT path, word, cnt AS tf, df, cnt * ln(n.n / df) AS tfidf FROM tf JOIN df USING (word), n
"""

LENGTH_BUCKET_TOTALS_SQL = f"""
SELECT bucket, count(*)::BIGINT AS words, sum(cnt)::BIGINT AS tokens
FROM ({WORD_COUNT_BY_LENGTH_SQL}) GROUP BY bucket
"""

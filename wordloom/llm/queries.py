"""The corpus operators applied to the tables of a folder, each with its production parameters.

Each function takes ``(spark, tables_dir)`` and returns one small row per
document, page or piece, from which texts and files can be traced.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import (
    attention_lm,
    decontamination,
    line_dedup,
    near_dedup,
    packing,
    permutation_index,
    source_mix,
    toxicity,
    url_model,
    vector_codes,
    warc,
)
from wordloom.llm.tables import Scratch
from wordloom.sources.tables import table_path

#: Hosts and paths that are allowed or blocked; the longest fitting rule decides.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file, by default from the folder that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), width=2, percent=80)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return url_model.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items."""
    documents, benchmark = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return decontamination.contamination(documents, benchmark, window=13, least_percent=5)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 4096 subword ids, each piece with the checksum of its ids."""
    pieces = packing.pack_documents(
        _table(spark, tables_dir, "documents"), tokenizer_json("word_bpe_49k.json"), end_id=2, length=4096
    )
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it comes back from the archives it was written to."""
    return warc.archive_round_trip(_table(spark, tables_dir, "pages"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside a held-out quarter."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    scores = toxicity.toxicity(_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return permutation_index.nearest_neighbours(_table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every document with the first line that it repeats, exactly or nearly."""
    return line_dedup.repeated_lines(_table(spark, tables_dir, "documents"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every text, by word counts and by the attention model; a seventh is held out."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    scores = attention_lm.log_probabilities(documents, held_out, tokenizer_json("word_bpe_49k.json"), end_id=2)
    return (
        attention_lm.unigram_scores(documents, held_out)
        .join(scores, "doc_id")
        .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
    )


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector in four bytes, with its error, that of all vectors of its label, and a digest of the codebooks."""
    vectors = _table(spark, tables_dir, "embeddings")
    codes, books = vector_codes.compress_vectors(vectors, keep=["vec_id", "label"])
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    # Written, so that the planner knows its size.
    labels = Scratch(spark, "label-errors").write(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return codes.join(labels, codes["label"].eqNullSafe(labels["of"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times all documents takes from each of them."""
    mix = source_mix.mix_sources(_table(spark, tables_dir, "documents"))
    taken = mix.pieces.groupBy("source_no", "begin").agg(F.sum("length").alias("taken"))
    # Texts without words begin where another one does, and take nothing.
    begin = F.when(F.col("size") > 0, F.col("begin"))
    return (
        mix.documents.withColumn("begin", begin)
        .join(taken, ["source_no", "begin"], "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )

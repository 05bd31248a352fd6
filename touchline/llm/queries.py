"""Queries that apply the corpus operators to full tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.embeddings import group_near_duplicate_embeddings
from touchline.llm.html_text import extract_text
from touchline.llm.mixing import SourceMix
from touchline.llm.packing import pack_documents
from touchline.llm.quality import score_quality
from touchline.llm.secrets import (
    BASE_DETECTORS,
    EXAMPLE,
    LIVE,
    OWNED_DETECTOR,
    scan_secrets,
)
from touchline.llm.sharding import assign_shards
from touchline.llm.simhash import simhash_groups
from touchline.llm.token_counts import count_tokens
from touchline.sources.tables import table_path

SOURCE_WEIGHTS = (1, 2, 3)
TOKEN_LIMIT = 512


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base signals, filter decision and probability of being good."""
    return score_quality(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, group and group representative flag."""
    return group_near_duplicate_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and verdict.

    Spans cover the full match, so an assignment's span starts at the variable name.
    """

    def count_spans(field: str, value: str) -> Column:
        matching = F.filter("spans", lambda span: span[field] == value)
        return F.size(matching).cast("long").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.match_start, span.end)
        )
        return F.concat_ws(",", labels)

    base_spans = F.filter("spans", lambda span: span.kind != OWNED_DETECTOR.kind)
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans("kind", detector.kind) for detector in BASE_DETECTORS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        *(count_spans("verdict", verdict) for verdict in (LIVE, EXAMPLE)),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of nearly equal byte size.

    With this strategy, adding a shard moves every boundary, so ``grown_shard`` is always null.
    """
    return assign_shards(read_corpus_table(spark, data_dir, "documents")).select(
        *("doc_id", "size", "text_crc32"),
        F.lit("bytes").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage, with source weights cycling through 1, 2 and 3."""
    return SourceMix.plan(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in 1024-token sequences."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), with_ids=False
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and formatted visible text."""
    return extract_text(read_corpus_table(spark, data_dir, "pages"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds 512, and how many code points fit."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), budgets=[TOKEN_LIMIT]
    )
    return counts.select(
        *("doc_id", "n_bytes", "n_tokens"),
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        F.col("chars_within")[0].alias("chars_within_limit"),
    )

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written to the cluster's shared storage
and read back as the next stage's ``docs``, so losing an executor only recomputes part of one stage.
Every stage except the last preserves its input columns. See the operators' docstrings for how
nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.mixing import SourceMix
from touchline.llm.packing import pack_documents
from touchline.llm.quality import filter_quality
from touchline.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from touchline.llm.secrets import redact_secrets
from touchline.llm.simhash import drop_near_duplicates
from touchline.sources.folders import new_run_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules."""
    return filter_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with redaction markers without dropping any documents."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to reach each source's target share of words."""
    return SourceMix.plan(docs, SOURCE_WEIGHTS).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a 1024-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("secret_scan", blank_out_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces."""
    run_dir = new_run_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs

"""Small tables for the corpus tests. All prose is synthetic, generated from random syllables."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ba de ki lo mu ne pa ri so tu van wer zil".split()

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row key size kept words votes quality n_words carried copies fingerprint node".split(),
    *"spans row_id owner range shard slot origin item length ids number part content".split(),
    "a.b",
    "back`tick",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "a\x0bb\x0cc\rd",
    "é\xa0😀 \u2003x y\u0085z É",
)


def generate_prose(num_words, seed):
    """Generate random text with ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def frame(spark, records, schema):
    """Create a DataFrame with three partitions from tuples."""
    columns = [[record[i] for record in records] for i in range(len(schema))]
    return spark.createDataFrame(pa.table(columns, schema=schema)).repartition(3)


def documents(spark, records):
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    full_records = [
        (doc_id, text, "xx", source[0] if source else "web", len(text or ""))
        for doc_id, text, *source in records
    ]
    return frame(spark, full_records, DOCUMENTS_SCHEMA)


def with_edge_case_rows(texts):
    """Assign ids to the texts and edge cases; add a duplicate row, duplicate id and two null ids."""
    records = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *records,
        records[0],
        (1, generate_prose(70, "twin")),
        (None, generate_prose(80, "lone")),
        (None, None),
    ]


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )

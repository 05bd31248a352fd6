"""Carry decisions that were made on narrow tables back to the whole rows of a corpus.

Ids may be null or repeated, and further columns may have any name. So a row is known by its
content, and travels inside one struct, where its columns cannot clash with an operator's own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.schema import quoted
from touchline.session import get_parallelism, rows_per_task


def row_struct() -> Column:
    """All columns in one struct ``row``, which ``select("row.*")`` restores."""
    return F.struct("*").alias("row")


def row_key(docs: DataFrame) -> Column:
    """A small ``key`` that the rows of ``docs`` share if they are equal in every column."""
    others = F.struct(*(quoted(name) for name in docs.columns if name != "text"))
    digest = F.xxhash64("text", F.to_json(others))
    return F.struct("doc_id", digest.alias("digest")).alias("key")


def select_rows_by_key(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows that ``wanted`` names by ``key``, each as many times as its ``copies`` say.

    Equal rows are folded before the texts are shuffled, and a row that is wanted very often is
    written out by several tasks.
    """
    spark = docs.sparkSession
    lot = rows_per_task(spark)
    found = (
        docs.select(row_key(docs), row_struct())
        .dropDuplicates(["key"])
        .join(wanted, "key")
    )
    copies = F.col("copies")
    lots = (
        found.filter(copies > lot)
        .withColumn("written", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(lot))))
        .repartition(get_parallelism(spark), "key", "written")
        .select("row", F.least(copies - F.col("written"), F.lit(lot)).alias("copies"))
    )
    return (
        found.filter(copies <= lot)
        .select("row", "copies")
        .union(lots)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
        .select("row.*")
    )

"""Stored table for full roster rows, which are wide and therefore expensive to shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.operators import roster
from touchline.schema import EDITION_KEY
from touchline.sources.store import SNAPSHOT, KeyedTable


class RosterTable(KeyedTable):
    """Table with one row per player and edition, and one column per style rating."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema, EDITION_KEY)

    def replace_with_latest(self, records: DataFrame) -> None:
        """Overwrite the table with the latest row per key in ``records``.

        A single shuffle serves both deduplication and the bucketed write. Range partitioning
        spreads a large bucket across tasks without each task writing a file for every bucket.
        """
        df = roster.narrow_ratings(roster.deduplicate_hot_keys(self._conform(records)))
        df = self._with_bucket(df).repartitionByRange("_bucket", *self.keys)
        latest_df = roster.latest_rows(df, within=["_bucket"])
        unpacked_df = roster.unpack_style_ratings(roster.widen_ratings(latest_df))
        self._commit(unpacked_df.select(*self.schema.names, "_bucket"), SNAPSHOT, None)

    def read_packed(self) -> DataFrame:
        """Read the table with its ratings packed into ``style_ratings``.

        Merging many changes into the existing rows shuffles both, so ratings are narrowed first.
        """
        commits = self._live_commits()
        if not commits:
            return roster.pack_style_ratings(self._empty())
        df = self._combine(commits, None, roster.narrow_ratings)
        return roster.widen_ratings(df).drop("_deleted")

"""Ingest roster files and the roster change feed into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.roster import rejected_updates, latest_rows, newer_records
from touchline.schema import EDITION_KEY, PLAYER_TYPES, TABLE_TYPES, to_ddl
from touchline.session import run_concurrently
from touchline.sources.folders import checkpoint_to_shared_folder
from touchline.sources.roster_files import (
    QUARANTINE_SCHEMA,
    RosterFiles,
    get_quarantined_lines,
    get_valid_records,
)
from touchline.sources.roster_table import RosterTable
from touchline.sources.store import StoredTable

ROSTER_SCHEMA = to_ddl({**PLAYER_TYPES, "update_id": "bigint", "action": "string"})
KEYLESS_SCHEMA = to_ddl({**TABLE_TYPES["player_updates"], "reason": "string"})


def load_roster_files(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Load CSV files into ``<output_path>/players``, partitioned by edition, and return the table.

    Records are deduplicated, and columns outside the roster schema are kept as strings. Lines
    without a valid player ID or edition go to ``<output_path>/quarantine``. Both tables are fully
    overwritten, so the job is idempotent and safe to rerun at any point.
    """
    files = RosterFiles.read(spark, input_path)
    records = checkpoint_to_shared_folder(files.records(files.roster_types()))
    valid_df = get_valid_records(records).select("record.*").distinct()
    players = StoredTable(spark, f"{output_path}/players", valid_df.schema)
    quarantine = StoredTable(spark, f"{output_path}/quarantine", QUARANTINE_SCHEMA)
    write_tasks = [
        lambda: players.replace(valid_df, partition_by=["fifa_version"]),
        lambda: quarantine.replace(get_quarantined_lines(records)),
    ]
    run_concurrently(spark, write_tasks)
    return players.read()


class RosterStore:
    """Persisted roster with one row per player and edition, updated from the change feed.

    ``update_id`` identifies the update that a row came from. ``action`` is the row's change type
    relative to the initial load: 'kept', 'updated' or 'inserted'.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.roster = RosterTable(spark, f"{path}/roster", ROSTER_SCHEMA)
        self.quarantine = StoredTable(spark, f"{path}/quarantine", KEYLESS_SCHEMA)

    def initialise(self, players: DataFrame) -> None:
        """Write the initial roster if the table does not already exist."""
        if not self.roster.exists():
            lineage_cols = {
                "update_id": F.lit(None).cast("bigint"),
                "action": F.lit("kept"),
            }
            self.roster.replace_with_latest(players.withColumns(lineage_cols))

    def merge(self, feed: DataFrame) -> None:
        """Upsert feed rows newer than the stored rows, and quarantine rows with a missing key.

        The result is the same however the feed is batched, ordered or replayed.
        """
        updates = newer_records(feed, self.roster.read(), EDITION_KEY, carry=["action"])
        action = F.expr(
            "IF(replaced.action IN ('kept', 'updated'), 'updated', 'inserted')"
        )
        rejected = rejected_updates(feed).distinct()
        newly_rejected = rejected.join(self.quarantine.read(), "update_id", "left_anti")
        write_tasks = [
            lambda: self.roster.upsert(updates.withColumn("action", action)),
            lambda: self.quarantine.append(newly_rejected),
        ]
        run_concurrently(self.spark, write_tasks)

"""Versioned Parquet tables that stay consistent across job failures and retries.

Each write goes to a new subfolder and becomes visible only once its commit marker exists. Files are
never renamed, overwritten or deleted, so this is safe on object stores and for concurrent readers.
Each table supports one writer at a time.
"""

import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.grouping import last_per_key
from touchline.operators.requests import PlayerIds, collect_ids, filter_by_player_ids
from touchline.schema import quoted
from touchline.session import get_store_bucket_count
from touchline.sources import folders

COMMIT_MARKER = "_COMMITTED"
# Three commit kinds supersede data up to and including their own version: "folded" supersedes the
# buckets it contains, "merged" all "additions" commits, and "snapshot" the whole table.
COMMIT_KINDS = ("additions", "changes", "folded", "merged", "snapshot")
ADDITIONS, CHANGES, FOLDED, MERGED, SNAPSHOT = COMMIT_KINDS
COMPACT_AFTER = 16
# Take IDs modulo this prime before bucketing, so evenly spaced IDs still spread across all buckets.
BUCKET_PRIME = 1_000_003


class Commit(NamedTuple):
    """A committed write. ``parts`` maps each of its live buckets to a data path."""

    version: int
    kind: str
    folder: str
    parts: dict[str, str]


class StoredTable:
    """A versioned table that supports appends and full overwrites.

    Streaming jobs pass the batch ID as the write ``version``. Only one write per version is read,
    which makes batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        by_player: bool = False,
    ):
        """Initialize the table. If ``schema`` is given, a table with no commits reads as empty.

        ``by_player`` buckets the rows and sorts each file by ``player_id``.
        """
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.by_player = by_player

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._commits())

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max((commit.version for commit in self._commits()), default=-1) + 1

    def read(
        self, before: int | None = None, among: PlayerIds | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        ``among`` filters by player ID. Small ID sets also enable bucket pruning.
        """
        commits = self._live_commits(before)
        if commits and among is not None and (ids := collect_ids(among)) is not None:
            among = ids
            if self.by_player:
                num_buckets = self._bucket_count(commits)
                commits = _prune_commits(
                    commits,
                    {f"{i % BUCKET_PRIME % num_buckets}of{num_buckets}" for i in ids},
                )
        return (
            self._conform(self._combine(commits, among)) if commits else self._empty()
        )

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows, which must not already be in the table."""
        self._write(self._conform(df), ADDITIONS, version)
        self._compact()

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``df``. Readers see the old data until the write commits."""
        self._write(self._conform(df), SNAPSHOT, None, partition_by)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, safe to delete while no job is running."""
        last_version = self.next_version() - 1
        # Retain the previous version too, since a stream reads it when replaying its last batch.
        required_commits = self._live_commits() + self._live_commits(
            before=last_version
        )
        retained_folders = {
            commit.folder for commit in required_commits + self._commits()[-1:]
        }
        all_folders = folders.glob_paths(
            self.spark, f"{self.path}/*-{{{','.join(COMMIT_KINDS)}}}-*"
        )
        return [folder for folder in all_folders if folder not in retained_folders]

    def _compact(self) -> None:
        """Compact appends once they exceed ``COMPACT_AFTER``. Each row is rewritten only once."""
        additions = [
            commit for commit in self._live_commits() if commit.kind == ADDITIONS
        ]
        if len(additions) > COMPACT_AFTER:
            self._write(self._combine(additions, None), MERGED, additions[-1].version)

    def _combine(self, commits: list[Commit], among: PlayerIds | None) -> DataFrame:
        return self._scan(commits, self.schema, among)

    def _scan(
        self, commits: list[Commit], schema: StructType | None, among: PlayerIds | None
    ) -> DataFrame:
        paths = [path for commit in commits for path in commit.parts.values()]
        df = self.spark.read.load(paths, "parquet", schema)
        if isinstance(among, DataFrame):
            return df.join(among, "player_id", "left_semi")
        return df if among is None else filter_by_player_ids(df, among)

    def _empty(self) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        # limit(0) tells the optimizer that the relation is empty, which avoids a shuffle in joins.
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _conform(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.schema is None
            else df.selectExpr(*map(quoted, self.schema.names))
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        version: int | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        if self.by_player:
            # AQE splits large buckets across tasks and keeps each small bucket in a single file.
            df = self._with_bucket(df).hint("rebalance", "_bucket")
        self._commit(df, kind, version, partition_by)

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        version: int | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write ``df`` without repartitioning, then create the commit marker."""
        if version is None:
            version = self.next_version()
        if self.by_player:
            df = df.sortWithinPartitions("_bucket", "player_id")
            partition_by = ["_bucket"]
        folder = f"{self.path}/{version:010d}-{kind}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(folder)
        folders.touch(self.spark, f"{folder}/{COMMIT_MARKER}")

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        num_buckets = self._bucket_count(self._live_commits())
        bucket = F.expr(
            f"concat(pmod(player_id, {BUCKET_PRIME}) % {num_buckets}, 'of{num_buckets}')"
        )
        return df.withColumn("_bucket", bucket)

    def _bucket_count(self, commits: list[Commit]) -> int:
        """Return the bucket count of the existing data, falling back to the session setting."""
        counts = (
            int(bucket.partition("of")[2])
            for commit in commits
            for bucket in commit.parts
        )
        return next(counts, None) or get_store_bucket_count(self.spark)

    def _commits(self) -> list[Commit]:
        commits = {}
        for marker in folders.glob_paths(self.spark, f"{self.path}/*/{COMMIT_MARKER}"):
            folder = marker.rpartition("/")[0]
            version, kind, _ = folder.rpartition("/")[2].split("-")
            commits.setdefault(
                (version, kind), Commit(int(version), kind, folder, {"": folder})
            )
        return sorted(commits.values())

    def _live_commits(self, before: int | None = None) -> list[Commit]:
        buckets_by_folder = defaultdict(dict)
        if self.by_player:
            for path in folders.glob_paths(self.spark, f"{self.path}/*/_bucket=*"):
                folder, _, bucket = path.rpartition("/_bucket=")
                buckets_by_folder[folder][bucket] = path

        live_commits = []
        compacted_buckets = set()
        later_kinds = set()
        for commit in reversed(self._commits()):
            if before is not None and commit.version >= before:
                continue
            if SNAPSHOT in later_kinds or (
                commit.kind == ADDITIONS and MERGED in later_kinds
            ):
                continue
            parts = buckets_by_folder[commit.folder] if self.by_player else commit.parts
            live_commits += _prune_commits(
                [commit._replace(parts=parts)], parts.keys() - compacted_buckets
            )
            later_kinds.add(commit.kind)
            compacted_buckets.update(parts if commit.kind == FOLDED else ())
        return live_commits[::-1]


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per non-null key.

    Write cost is proportional to the number of changed rows. If the key includes ``player_id``, the
    table is bucketed by it. A bucket is compacted once it has more than ``COMPACT_AFTER`` commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema, by_player="player_id" in keys)
        self.keys = list(keys)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows with new keys. Appends with different versions may run concurrently."""
        self._write(self._conform(df), ADDITIONS, version)

    def upsert(
        self, df: DataFrame, version: int | None = None, delete: DataFrame | None = None
    ) -> None:
        """Atomically upsert ``df`` and delete the keys in ``delete``.

        Each key may appear at most once across both inputs.
        """
        changes = self._conform(df).withColumn("_deleted", F.lit(False))
        if delete is not None:
            tombstones = delete.select(*self.keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(changes, CHANGES, version)
        self._compact()

    def mirror(self, df: DataFrame) -> None:
        """Sync the table to match ``df``, writing only the inserts, updates and deletes."""
        if not self.exists():
            self.replace(df)
            return
        df, existing_df = self._conform(df), self.read()
        self.upsert(
            df.subtract(existing_df),
            delete=existing_df.join(df, self.keys, "left_anti"),
        )

    def _compact(self) -> None:
        commits = self._live_commits()
        commit_counts = Counter(bucket for commit in commits for bucket in commit.parts)
        if buckets_to_compact := [
            bucket for bucket, count in commit_counts.items() if count > COMPACT_AFTER
        ]:
            df = self._conform(
                self._combine(_prune_commits(commits, buckets_to_compact), None)
            )
            self._write(df, FOLDED, commits[-1].version)

    def _combine(
        self,
        commits: list[Commit],
        among: PlayerIds | None,
        project: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        # Sort compacted (FOLDED) commits first: they hold the oldest live data in their buckets.
        commits = sorted(commits, key=lambda commit: commit.kind != FOLDED)
        first_change_idx = next(
            (i for i, c in enumerate(commits) if i and c.kind == CHANGES), None
        )
        read_schema = StructType(list(self.schema)).add("_deleted", "boolean")
        df = project(self._scan(commits[:first_change_idx], read_schema, among))
        if first_change_idx:
            # Deduplicate only the changes; the larger base data just needs an anti join on the key.
            change_dfs = (
                self._scan([commit], read_schema, among).withColumn(
                    "_version", F.lit(commit.version)
                )
                for commit in commits[first_change_idx:]
            )
            changes = project(reduce(DataFrame.unionByName, change_dfs))
            latest_changes = last_per_key(changes, self.keys, ["_version"]).drop(
                "_version"
            )
            df = df.join(changes, self.keys, "left_anti").unionByName(latest_changes)
        return df.filter("_deleted IS NOT TRUE")


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the stored table at ``path`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def _prune_commits(commits: list[Commit], buckets: Collection[str]) -> list[Commit]:
    """Restrict each commit to ``buckets``, dropping commits that contain none of them."""
    pruned_parts = (
        {b: path for b, path in commit.parts.items() if b in buckets}
        for commit in commits
    )
    return [
        commit._replace(parts=parts)
        for commit, parts in zip(commits, pruned_parts, strict=True)
        if parts
    ]

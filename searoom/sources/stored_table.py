"""A Parquet table that commits data and job progress metadata atomically.

A job that merges into a table must tolerate a failure between writing rows and recording its
progress. Overwriting partitions in place cannot guarantee that, so every write goes to new folders
and becomes visible only once a small commit file references them:

    <path>/data/[<partition column>=<value>/]write=<id>/*.parquet
    <path>/commits/<number>.json

Writes never delete files, so concurrent readers are unaffected; `superseded_folders` lists what a
retention policy may remove. A table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from searoom.sources.files import Files


class StoredTable:
    """A table at `path`, optionally partitioned by a date, numeric or simple string column."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.path = path
        self._spark = spark
        self._files = Files(spark)
        self._partition_by = partition_by
        commit_paths = self._files.glob(f"{path}/commits/*.json")
        empty_commit = {
            "number": 0,
            "schema": None,
            "folders": [],
            "added": [],
            "progress": {},
        }
        self._commit = (
            self._files.read_json(commit_paths[-1]) if commit_paths else empty_commit
        )
        # Maps each folder written by this instance to the last commit that referenced it.
        self._last_used: dict[str, int] = {}

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self._commit["number"] > 0

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata accumulated across all commits."""
        return self._commit["progress"]

    def partitions(self, of_last_write: bool = False) -> list[str]:
        """Return the partition values as strings, for the whole table or only the last write."""
        folders = self._commit["added" if of_last_write else "folders"]
        return sorted({folder.split("/")[0].split("=")[1] for folder in folders})

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), unaffected by later writes."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(self._commit["schema"])
        paths = [
            f"{self.path}/data/{folder}" for folder in self._folders_of(partitions)
        ]
        reader = self._spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", f"{self.path}/data")
        return reader.parquet(*paths).select(*schema.names)

    def together_with(
        self, rows: DataFrame, partitions: Iterable[Any] | None = None
    ) -> DataFrame:
        """Union `rows` with the stored rows, if the table exists."""
        return rows.unionByName(self.read(partitions)) if self.exists else rows

    def append(self, rows: DataFrame, **progress: Any) -> None:
        """Atomically append rows and update the progress metadata."""
        self._write(rows, [], progress)

    def replace(
        self, rows: DataFrame, partitions: Iterable[Any] | None = None, **progress: Any
    ) -> None:
        """Atomically drop the given partitions (default: all), append rows and update progress."""
        self._write(rows, self._folders_of(partitions), progress)

    def replace_last_write(self, rows: DataFrame, **progress: Any) -> None:
        """Replace the rows added by the last write, so a job can rerun its last step."""
        self._write(rows, self._commit["added"], progress)

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders, either replaced or left behind by uncommitted writes."""
        unreferenced = set(self._folders_on_disk("*")) - set(self._commit["folders"])
        return [f"{self.path}/data/{folder}" for folder in sorted(unreferenced)]

    def discard_own_superseded(self, retained_versions: int = 0) -> None:
        """Delete the folders that this instance wrote and later replaced.

        Folders used by the previous `retained_versions` versions are kept for in-flight readers.
        """
        for folder, last_used in list(self._last_used.items()):
            if last_used < self._commit["number"] - retained_versions:
                self._files.remove(f"{self.path}/data/{folder}")
                del self._last_used[folder]

    def _write(
        self, rows: DataFrame, dropped_folders: list[str], progress: dict[str, Any]
    ) -> None:
        write_id = f"w{uuid.uuid4().hex}"
        if self._partition_by:
            # Rebalance so each small partition goes to one task and large ones are split up.
            rebalanced_df = rows.hint("rebalance", self._partition_by)
            writer = rebalanced_df.withColumn("write", lit(write_id)).write.mode(
                "append"
            )
            writer.partitionBy(self._partition_by, "write").parquet(f"{self.path}/data")
        else:
            rows.write.parquet(f"{self.path}/data/write={write_id}")

        added_folders = self._folders_on_disk(write_id)
        commit = {
            "number": self._commit["number"] + 1,
            "schema": rows.schema.jsonValue(),
            "folders": sorted(
                {*self._commit["folders"], *added_folders} - set(dropped_folders)
            ),
            "added": added_folders,
            "progress": self.progress | progress,
        }
        self._files.publish_json(
            f"{self.path}/commits/{commit['number']:010d}.json", commit
        )
        self._commit = commit
        active_folders = {*self._last_used, *added_folders} & set(commit["folders"])
        self._last_used |= dict.fromkeys(active_folders, commit["number"])

    def _folders_of(self, partitions: Iterable[Any] | None) -> list[str]:
        if partitions is None:
            return self._commit["folders"]
        prefixes = tuple(f"{self._partition_by}={value}/" for value in partitions)
        return [
            folder for folder in self._commit["folders"] if folder.startswith(prefixes)
        ]

    def _folders_on_disk(self, write_id: str) -> list[str]:
        segments = (
            ["*", f"write={write_id}"] if self._partition_by else [f"write={write_id}"]
        )
        paths = self._files.glob("/".join([self.path, "data", *segments]))
        return ["/".join(path.split("/")[-len(segments) :]) for path in paths]

"""A Parquet table with atomic commits, for clusters without a table format that supports ``MERGE INTO``.

::

    data/part=<id>/            data files from one write
    versions/<version>.json    manifest of the parts that make up that version
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from supplylake.files import FileSystem, escape_glob_paths
from supplylake.operators.joins import join_null_safe

MAX_PARTS = 8


@dataclass(frozen=True)
class Manifest:
    """One table version: its schema, its parts with their sizes in bytes (oldest first), and its commit metadata."""

    schema: dict
    parts: dict[str, int]
    note: dict[str, str]


@dataclass(frozen=True)
class ChangeSet:
    """Before and after images of the rows affected by a merge."""

    before: DataFrame
    after: DataFrame


class VersionedTable:
    """A merge-on-read table in which each write adds a part and then publishes a manifest of the active parts.

    Readers see the previous manifest until the new one is published. A merge writes only its own rows, and readers
    ``combine`` the parts. When a merge would exceed ``max_parts``, the newest parts are compacted together with older
    parts of comparable size, so each row is rewritten only a logarithmic number of times. Files are never modified or
    deleted. Only one writer at a time is supported.

    Args:
        combine: Reduces the rows to one per key. The result must not depend on how the parts are grouped.
        partition_by: Columns to partition by within each part.
        compression: Parquet codec for new parts. Defaults to the session's codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_by: Sequence[str] = (),
        max_parts: int = MAX_PARTS,
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.files = FileSystem(spark, self.path)
        self.combine = combine
        self.partition_by = list(partition_by)
        self.max_parts = max_parts
        self.compression = compression

    def latest_version(self) -> int:
        """Return the latest committed version number, starting at 0, or -1 if there are no commits."""
        return max(self._versions(), default=-1)

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        manifest = self._latest()
        return self._resolve(manifest, list(manifest.parts))

    def uncombined(self) -> DataFrame:
        """Read the active parts without applying ``combine``, so a key may appear once per part."""
        manifest = self._latest()
        return self._scan(manifest, manifest.parts)

    def folders(self) -> list[str]:
        """Return the active part directories. An overwrite-only table has just one, readable as plain Parquet."""
        return list(map(self._folder, self._latest().parts))

    def note(self) -> dict[str, str]:
        """Return the metadata of the latest commit, or an empty dict if there are no commits."""
        return self._latest().note if self.latest_version() >= 0 else {}

    def last_merge(self) -> tuple[DataFrame, DataFrame]:
        """Return the uncombined rows from before the last merge, and the rows that the merge added."""
        manifest = self._latest()
        *previous_parts, latest_part = manifest.parts
        added_df = self._scan(manifest, [latest_part])
        return (
            self._scan(manifest, previous_parts)
            if previous_parts
            else added_df.limit(0)
        ), added_df

    def last_change(self, key_cols: Sequence[str]) -> ChangeSet:
        """Return the change set of the last merge, for incrementally updating derived tables."""
        previous_df, added_df = self.last_merge()
        affected_df = join_null_safe(
            previous_df, added_df.select(*key_cols), key_cols, "left_semi"
        )
        return ChangeSet(
            self.combine(affected_df), self.combine(affected_df.union(added_df))
        )

    def replace(
        self,
        df: DataFrame,
        note: Mapping[str, str] | None = None,
        should_commit: Callable[[], bool] = lambda: True,
    ) -> None:
        """Overwrite the table with ``df``, unless ``should_commit``, called once the data is written, returns False."""
        self._commit(self.latest_version() + 1, {}, df, note, should_commit)

    def merge(
        self,
        changes_df: DataFrame,
        version: int | None = None,
        note: Mapping[str, str] | None = None,
        should_commit: Callable[[], bool] = lambda: True,
    ) -> None:
        """Merge ``changes_df``, which must have at most one row per key, into the table as a new version.

        Args:
            version: Version to commit. Streams pass their batch ID so that replaying a batch is idempotent.
            note: Metadata committed together with the rows, such as which inputs they reflect.
            should_commit: See ``replace``.
        """
        current_version = self.latest_version()
        version = current_version + 1 if version is None else version
        if version < current_version:
            raise ValueError(
                f"{self.path} is already at version {current_version}; was the stream's checkpoint lost?"
            )
        if version > current_version:
            self._commit(
                version,
                (
                    self._compacted(self._listing(current_version))
                    if current_version >= 0
                    else {}
                ),
                changes_df,
                note,
                should_commit,
            )

    def expirable(self, keep_versions: int = 2) -> list[str]:
        """List part directories that no retained version references. Delete them only while no write is running."""
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        retained_versions = sorted(self._versions())[-keep_versions:]
        referenced_parts = {
            part
            for version in retained_versions
            for part in self._listing(version).parts
        }
        return [
            self._folder(part)
            for part in self.files.names(f"{self.path}/data")
            if part not in referenced_parts
        ]

    def write_part(self, df: DataFrame) -> dict[str, int]:
        """Write ``df`` as a new, uncommitted part and return ``{part name: size in bytes}``."""
        part = f"part=x{uuid.uuid4().hex}"
        df.write.parquet(
            self._folder(part),
            partitionBy=self.partition_by or None,
            compression=self.compression,
        )
        return {part: self.files.total_size(self._folder(part))}

    def _commit(
        self,
        version: int,
        retained_parts: dict,
        df: DataFrame,
        note: Mapping | None,
        should_commit: Callable,
    ) -> None:
        manifest = Manifest(
            df.schema.jsonValue(),
            retained_parts | self.write_part(df),
            dict(note or {}),
        )
        if should_commit():
            self.files.publish_line(
                f"{self.path}/versions/{version}.json", json.dumps(asdict(manifest))
            )

    def _compacted(self, manifest: Manifest) -> dict[str, int]:
        """Return the manifest's parts, compacting them if needed to make room for one more."""
        retained_parts = dict(manifest.parts)
        parts_to_compact = {}
        if len(retained_parts) < self.max_parts:
            return retained_parts
        while retained_parts and (
            len(parts_to_compact) < 2
            or next(reversed(retained_parts.values()))
            <= 2 * sum(parts_to_compact.values())
        ):
            parts_to_compact.update([retained_parts.popitem()])
        return retained_parts | self.write_part(
            self._resolve(manifest, list(parts_to_compact))
        )

    def _versions(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self.files.names(f"{self.path}/versions")
        ]

    def _latest(self) -> Manifest:
        version = self.latest_version()
        if version < 0:
            raise FileNotFoundError(f"{self.path} has not been built yet")
        return self._listing(version)

    def _listing(self, version: int) -> Manifest:
        return Manifest(
            **json.loads(self.files.first_line(f"{self.path}/versions/{version}.json"))
        )

    def _folder(self, part: str) -> str:
        return f"{self.path}/data/{part}"

    def _resolve(self, manifest: Manifest, parts: Sequence[str]) -> DataFrame:
        df = self._scan(manifest, parts)
        return self.combine(df).select(*df.columns) if len(parts) > 1 else df

    def _scan(self, manifest: Manifest, parts: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        options = {"basePath": f"{self.path}/data"} if self.partition_by else {}
        part_dirs = escape_glob_paths(map(self._folder, parts))
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*part_dirs)
            .select(*schema.names)
        )

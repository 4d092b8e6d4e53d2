"""Atomic, versioned publishing of gold datasets.

Each publish writes a new immutable version directory and commits it with a small numbered release manifest.
Readers use the highest-numbered manifest. No directory is renamed, so publishing is also atomic on object
stores, and in-flight readers keep a consistent snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tierlake.lake import Lake
from tierlake.sources import files
from tierlake.sources.parquet import (
    RELEASES_DIR,
    get_latest_release,
    read_parquet,
    write_parquet,
)
from tierlake.sources.workspace import ScratchDir


class ReleaseRejected(Exception):
    """Raised when a new version fails validation. The current release is unchanged."""


@dataclass(frozen=True)
class Release:
    """Metadata for a published version. ``falls_back_to`` is the release number that a rollback would restore."""

    number: int
    version: str
    n_rows: int
    falls_back_to: int | None


class ReleasedDataset:
    """A gold dataset with atomic publishing and rollback. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, lake: Lake, dataset: str):
        self._spark = spark
        self._root = lake.path("gold", dataset)

    def current(self) -> Release | None:
        """Return the current release, or None if nothing has been published."""
        release = get_latest_release(self._spark, self._root)
        return release and Release(**release)

    def read(self, release: Release | None = None) -> DataFrame:
        """Read the given release, defaulting to the current one."""
        release = release or self.current()
        if release is None:
            raise FileNotFoundError(f"{self._root} has no release")
        return read_parquet(self._spark, f"{self._root}/{release.version}")

    def publish(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], bool] | None = None,
    ) -> Release:
        """Write a new version and make it current if the written data passes ``check``.

        If the write or validation fails, the uncommitted version is deleted and nothing else changes.
        """
        previous = self.current()
        version_dir = ScratchDir(self._spark, "version", parent=self._root)
        try:
            n_rows = write_parquet(df, version_dir.path, partition_by)
            if check and not check(read_parquet(self._spark, version_dir.path)):
                raise ReleaseRejected(
                    f"the new version of {self._root} failed its check"
                )
        except Exception:
            version_dir.remove()
            raise
        prev_number = previous.number if previous else 0
        return self._release(
            Release(
                prev_number + 1,
                version_dir.path.rsplit("/", 1)[1],
                n_rows,
                prev_number or None,
            )
        )

    def roll_back(self) -> Release:
        """Restore the previous version. Repeated calls restore successively older versions."""
        current = self.current()
        if current is None or current.falls_back_to is None:
            raise ValueError(f"{self._root} has no earlier release")
        previous = Release(
            **files.read_json(self._spark, self._release_file(current.falls_back_to))
        )
        return self._release(replace(previous, number=current.number + 1))

    def _release(self, release: Release) -> Release:
        files.write_json(
            self._spark, self._release_file(release.number), asdict(release)
        )
        return release

    def _release_file(self, number: int) -> str:
        return f"{self._root}/{RELEASES_DIR}/{number:010d}.json"

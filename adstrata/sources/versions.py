"""Versioned tables. Each overwrite adds a new version, so a failure cannot corrupt the table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from adstrata.sources import files

_VERSION_PREFIX = "version-"
_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of ``version-N`` subfolders, where the latest committed version is current."""

    spark: SparkSession
    path: str

    def current(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        folders = (
            self._folder(version) for version in sorted(self._numbers(), reverse=True)
        )
        return next(
            (
                f
                for f in folders
                if files.exists(self.spark, files.child(f, _COMMIT_MARKER))
            ),
            None,
        )

    @contextmanager
    def adding(self) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without an error."""
        folder = self._folder(max(self._numbers(), default=0) + 1)
        yield folder
        files.create_text(self.spark, files.child(folder, _COMMIT_MARKER), "")

    def _numbers(self) -> list[int]:
        names = files.list_names(self.spark, self.path)
        return [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        ]

    def _folder(self, version: int) -> str:
        return files.child(self.path, f"{_VERSION_PREFIX}{version}")

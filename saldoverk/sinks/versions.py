"""Versioned output folders with atomic multi-file commits.

A run writes a draft to a staging folder, moves it into place when it is complete, and commits it with an empty
marker file::

    <root>/_drafts/v00000002-full-export-1f3a9c07/...
    <root>/v00000002-full-export-1f3a9c07/...
    <root>/_published/0000/00/v00000002-full-export-1f3a9c07

A failed or interrupted run cleans up its own draft. A killed run leaves it under `_drafts`, which readers
ignore; a run never deletes another run's output. Readers rely on the commit markers, so this is also safe on
object stores, where renames are not atomic. Markers are sharded into folders of 100, which keeps looking up
the latest version cheap as the history grows. Each folder supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from saldoverk.filesystem import create_marker, list_names, get_fs_and_path
from saldoverk.frames import union_all
from saldoverk.scratch import compressed_writer

# Identifies the update that a version applies: either a name or a streaming batch ID.
VersionLabel = str | int

_VERSION_NAME_PATTERN = re.compile(r"v([0-9]{8})-(full|part|from[0-9]+)-(.*)-[0-9a-f]+")
_MAX_VERSION_NUMBER = 99_999_999


@dataclass(frozen=True)
class Version:
    """A version that holds the data of versions `first` through `number`, superseding earlier ones in that range."""

    root: str
    name: str
    number: int
    first: int
    label: str

    @property
    def draft(self) -> str:
        return f"{self.root}/_drafts/{self.name}"

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    @property
    def marker(self) -> str:
        return f"{self.root}/_published/{self.name[1:5]}/{self.name[5:7]}/{self.name}"


class VersionedFolder:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def published(self) -> list[Version]:
        """Return all published versions, oldest first."""
        return list(self._newest_first())[::-1]

    def current(self) -> list[Version]:
        """Return the versions that make up the current snapshot, oldest first."""
        versions: list[Version] = []
        for version in self._newest_first(
            lambda: versions[0].first - 1 if versions else _MAX_VERSION_NUMBER
        ):
            versions.insert(0, version)
        return versions

    def superseded(self) -> list[Version]:
        """Return the versions that new readers do not need. Their folders may be deleted, but not their markers."""
        current = self.current()
        return [version for version in self.published() if version not in current]

    def abandoned(self) -> list[str]:
        """Return orphaned folders left by killed runs. They are safe to delete while no run is writing."""
        published = {version.name for version in self.published()}
        uncommitted = sorted(
            set(
                filter(
                    _VERSION_NAME_PATTERN.fullmatch, list_names(self.spark, self.root)
                )
            )
            - published
        )
        drafts = [
            f"_drafts/{name}" for name in list_names(self.spark, f"{self.root}/_drafts")
        ]
        return [f"{self.root}/{name}" for name in [*uncommitted, *drafts]]

    def latest(self) -> Version:
        for version in self._newest():
            return version
        raise FileNotFoundError(f"Nothing has been published in {self.root}")

    def labels(self) -> list[str]:
        """Return the labels of all published versions, in commit order."""
        return [version.label for version in self.published()]

    def has_applied(self, label: VersionLabel) -> bool:
        """Return whether `label` was applied. Batch IDs are ordered, so they only need the latest version checked."""
        if isinstance(label, int):
            return any(
                version.label.isdigit() and int(version.label) >= label
                for version in self._newest()
            )
        return any(version.label == label for version in self._newest_first())

    @contextmanager
    def publish(
        self,
        label: VersionLabel,
        *,
        full: bool = False,
        replacing: Sequence[Version] = (),
    ) -> Iterator[Version]:
        """Yield a new version and commit its `draft` if the block exits without an error.

        The version is incremental unless it is a `full` snapshot or is `replacing` the most recent current versions.
        """
        previous = self._newest()
        number = previous[0].number + 1 if previous else 1
        kind = "full" if full else f"from{replacing[0].first}" if replacing else "part"
        version = self._version(
            f"v{number:08d}-{kind}-{quote(str(label), safe='')}-{uuid.uuid4().hex[:8]}"
        )
        (fs, draft_path), (_, final_path) = get_fs_and_path(
            self.spark, version.draft
        ), get_fs_and_path(self.spark, version.path)
        fs.mkdirs(draft_path)
        fs.deleteOnExit(draft_path)
        try:
            yield version
            if self._newest() != previous:
                raise RuntimeError(
                    f"Another run published to {self.root} while this one was writing"
                )
            if not fs.rename(draft_path, final_path):
                raise OSError(f"Could not move {version.draft} into place")
            create_marker(self.spark, version.marker)
        except BaseException:
            if not fs.exists(get_fs_and_path(self.spark, version.marker)[1]):
                fs.delete(draft_path, True)
                fs.delete(final_path, True)
            raise
        fs.cancelDeleteOnExit(draft_path)

    def read(
        self, table: str, schema: StructType | str, *, partitioned: bool = False
    ) -> DataFrame:
        """Read a Parquet table spread across all current versions. The result is empty if none are published."""
        return self.read_versions(
            self.current(), table, schema, partitioned=partitioned
        )

    def read_latest(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet table stored in full in each version. The result is empty if none are published."""
        return self.read_versions(self._newest(), table, schema)

    def read_versions(
        self,
        versions: Sequence[Version],
        table: str,
        schema: StructType | str,
        *,
        partitioned: bool = False,
    ) -> DataFrame:
        paths = [f"{version.path}/{table}" for version in versions]
        reader = self.spark.read.schema(schema)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        if partitioned:
            # Spark's partition discovery only supports one root path per read.
            return union_all(map(reader.parquet, paths))
        return reader.parquet(*paths)

    def _newest(self) -> list[Version]:
        return list(islice(self._newest_first(), 1))

    def _newest_first(
        self, get_upper_bound: Callable[[], int] = lambda: _MAX_VERSION_NUMBER
    ) -> Iterator[Version]:
        """Yield published versions, pruning marker folders above a bound that may decrease during iteration."""

        def walk(folder: str, prefix: str) -> Iterator[Version]:
            for name in reversed(list_names(self.spark, folder)):
                if name.isdigit():
                    if (
                        get_upper_bound()
                        and prefix + name <= f"{get_upper_bound():08d}"
                    ):
                        yield from walk(f"{folder}/{name}", prefix + name)
                elif (version := self._version(name)).number <= get_upper_bound():
                    yield version

        return walk(f"{self.root}/_published", "")

    def _version(self, name: str) -> Version:
        number, kind, label = _VERSION_NAME_PATTERN.fullmatch(name).groups()
        first = {"full": "1", "part": number}.get(kind, kind.removeprefix("from"))
        return Version(self.root, name, int(number), int(first), unquote(label))


def replace_table(
    df: DataFrame, root: str, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically replace the Parquet table at `root` and return a DataFrame backed by the new files."""
    with VersionedFolder(df.sparkSession, root).publish(label, full=True) as version:
        compressed_writer(df).partitionBy(*partition_by).parquet(
            f"{version.draft}/rows"
        )
    return df.sparkSession.read.schema(df.schema).parquet(f"{version.path}/rows")


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest table published to `root` by `replace_table`."""
    return spark.read.parquet(f"{VersionedFolder(spark, root).latest().path}/rows")

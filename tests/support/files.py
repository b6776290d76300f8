"""Helpers for reading exported files without Spark."""

import csv
import io
from pathlib import Path


def pieces(path: str | Path) -> list[Path]:
    return sorted(Path(path).glob("part-*"))


def read_file_bytes(path: str | Path) -> bytes:
    """Read and concatenate the part files under `path` in filename order."""
    return b"".join(part_file.read_bytes() for part_file in pieces(path))


def read_csv_rows(path: str | Path) -> list[list[str]]:
    return list(
        csv.reader(io.StringIO(read_file_bytes(path).decode(), newline=""), strict=True)
    )


def snapshot_mtimes(folder: str) -> dict[Path, int]:
    """Map every file under the folder to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def find_unpublished_versions(folder: str) -> list[Path]:
    """Recursively find version folders that have no commit marker, including drafts."""
    versions = list(Path(folder).rglob("v[0-9]*-*"))
    markers = {path.name for path in versions if path.is_file()}
    return [path for path in versions if path.name not in markers]

"""Versioned JSON manifests that describe a table. The highest version is current; older ones may be deleted."""

import json
from collections.abc import Iterator

from loadwright.errors import ConcurrentWriteError
from loadwright.sources.filesystem import FileSystem


def read_latest(fs: FileSystem, table_path: str) -> tuple[int, dict]:
    """Return the latest version and its manifest, or `(0, {})` if the table does not exist."""
    version = _get_latest_version(fs, table_path)
    return version, next(read_history(fs, table_path, version), {})


def read_history(fs: FileSystem, table_path: str, version: int) -> Iterator[dict]:
    """Yield manifests in descending order from `version`, stopping at the first missing one."""
    while fs.exists(_manifest_path(table_path, version)):
        yield json.loads(fs.read_text(_manifest_path(table_path, version)))
        version -= 1


def publish(fs: FileSystem, table_path: str, version: int, manifest: dict) -> None:
    conflict_error = ConcurrentWriteError(
        f"{table_path} changed since version {version - 1}"
    )
    if _get_latest_version(fs, table_path) >= version:
        raise conflict_error
    try:
        fs.create_text(_manifest_path(table_path, version), json.dumps(manifest))
    except FileExistsError as error:
        raise conflict_error from error


def _get_latest_version(fs: FileSystem, table_path: str) -> int:
    file_names = fs.children_descending(f"{table_path}/manifests")
    return next(
        (
            int(stem)
            for name in file_names
            if (stem := name.removesuffix(".json")).isdigit()
        ),
        0,
    )


def _manifest_path(table_path: str, version: int) -> str:
    return f"{table_path}/manifests/{version:08d}.json"

"""Find expired table folders that no job needs any more.

Folders are reported rather than deleted: only the table's owner knows whether a reader still has an old version open.
"""

import re

from skyledger.operators.upsert import find_pending_backups
from skyledger.sources import folders
from skyledger.sources.table import Table

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)(-spare(?:-\w+)?)?")


def find_expired_folders(table: Table, keep_versions: int = 1) -> dict[str, int]:
    """Return the size in bytes, by path, of obsolete backups and of versions older than the latest ``keep_versions``.

    Versions newer than the current one may have a write in progress and are never listed.
    """
    if keep_versions < 1:
        raise ValueError("at least the version in force must be kept")
    pending_paths = {backup.path for backup in find_pending_backups(table)}
    oldest_retained = table.versions()[:keep_versions][-1]
    matches = filter(
        None,
        map(
            _VERSION_FOLDER_PATTERN.fullmatch,
            sorted(folders.list_matching_names(table.spark, f"{table.path}/v*")),
        ),
    )
    paths = [
        f"{table.path}/{match[0]}"
        for match in matches
        if match[2] or int(match[1]) < oldest_retained
    ]
    return {
        path: folders.stored_bytes(table.spark, path)
        for path in paths
        if path not in pending_paths
    }

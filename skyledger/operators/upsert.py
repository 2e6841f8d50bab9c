"""Upserts into a stored table, either by rewriting the affected partitions or by appending to a change log."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from skyledger import schemas
from skyledger.operators.dedupe import greatest_per_key
from skyledger.sources import folders
from skyledger.sources.table import Table

RESTORED_MARKER = "_RESTORED"
# Number of appends between checks of a change log's size.
APPENDS_PER_SIZING = 32


def get_affected_partitions(table: Table, df: DataFrame) -> list[str]:
    """Return the partition labels in ``df``. Only one short string per partition is collected to the driver."""
    return [label for (label,) in df.select(table.label).distinct().collect()]


def upsert(
    table: Table, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> None:
    """Merge ``changes`` into ``table``, keeping the greatest row by ``order_by`` for each key.

    Only affected partitions are read and rewritten, so all rows of a key must have the same partition label. The
    merge is idempotent and independent of the order and batching of changes. ``changes`` is evaluated twice.
    """
    changes = schemas.conform_to_schema(changes, table.schema)
    _rewrite_partitions(
        table,
        changes,
        lambda existing: greatest_per_key(existing.union(changes), keys, order_by),
    )


def overwrite_by_key(table: Table, changes: DataFrame, keys: Sequence[str]) -> None:
    """Like ``upsert``, but ``changes`` always replace existing rows with the same keys. Keys must not be null."""
    changes = schemas.conform_to_schema(changes, table.schema)
    _rewrite_partitions(
        table,
        changes,
        lambda existing: existing.join(changes, list(keys), "left_anti").unionByName(
            changes
        ),
    )


def find_pending_backups(table: Table) -> list[Table]:
    """Return the complete backups left by an interrupted rewrite, which the next rewrite will restore."""
    names = folders.list_matching_names(table.spark, f"{table.location()}-spare-*")
    backups = [replace(table, path=f"{table.path}/{name}") for name in names]
    return [
        backup
        for backup in backups
        if backup.exists()
        and not folders.exists(backup.spark, f"{backup.path}/{RESTORED_MARKER}")
    ]


def _rewrite_partitions(
    table: Table, changes: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Overwrite the partitions affected by ``changes`` with the result of applying ``merge`` to their existing rows.

    Spark overwrites a partition by deleting it and then moving the new one in, so a failure in between would lose
    data. The merged partitions are therefore written to a backup first, which is deleted once the overwrite succeeds.
    """
    for backup in find_pending_backups(table):
        table.overwrite_partitions(backup.read(), clustered=True)
        folders.write_bytes(table.spark, f"{backup.path}/{RESTORED_MARKER}", b"")
    affected_partitions = get_affected_partitions(table, changes)
    merged = merge(table.read_partitions(affected_partitions))
    if not set(affected_partitions).isdisjoint(table.partitions()):
        with folders.removed_on_success(
            table.spark, f"{table.location()}-spare-{uuid.uuid4().hex}"
        ) as backup_path:
            table.overwrite_partitions(
                replace(table, path=backup_path).replace(merged).read(), clustered=True
            )
    elif affected_partitions:
        table.overwrite_partitions(merged)


@dataclass
class ChangeLog:
    """A merge-on-read table of the greatest row by ``order`` for each key, suited to frequent, scattered changes.

    Changes are appended and deduplicated on read, so write cost is proportional to their size and replays are
    idempotent. The log is compacted whenever it has doubled in size, which at most doubles that cost.
    """

    table: Table
    keys: Sequence[str]
    order: Sequence[str]
    _appends: int = 0
    _compacted_bytes: int = 0

    def read(self, where: Column | None = None) -> DataFrame:
        return greatest_per_key(self.table.read(where), self.keys, self.order)

    def add(self, changes: DataFrame) -> None:
        self.table.append(changes)
        self._appends += 1
        if (
            self._appends % APPENDS_PER_SIZING == 0
            and self._stored_bytes() >= 2 * self._compacted_bytes
        ):
            self.table.replace(self.read())
            self._compacted_bytes = self._stored_bytes()

    def _stored_bytes(self) -> int:
        return folders.stored_bytes(self.table.spark, self.table.location())

"""Pointer records that readers and publishers use to resolve an alias to a table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Literal

from lakepub.storage.queue import Commit

Role = Literal["live", "standby"]
ROLES: tuple[Role, ...] = ("live", "standby")

POINTER_DDL = (
    "table_alias string, live_table string, standby_table string, live_snapshot string, "
    "standby_snapshot string, standby_loading boolean, last_snapshot string, "
    "last_committed_at string, version bigint"
)


@dataclass(frozen=True)
class Pointer:
    """The live and standby tables for an alias. An unset table name defaults to the alias.

    ``standby_loading`` stays set until a load completes, indicating that the standby table may be
    incomplete. ``last_snapshot`` and ``last_committed_at`` identify the last published commit.
    They are preserved on rollback so the next scheduled run doesn't republish the bad snapshot.
    ``version`` is incremented each time the pointer is saved.
    """

    table_alias: str
    live_table: str | None = None
    standby_table: str | None = None
    live_snapshot: str | None = None
    standby_snapshot: str | None = None
    standby_loading: bool = False
    last_snapshot: str | None = None
    last_committed_at: str | None = None
    version: int = 0

    def table(self, role: Role) -> str:
        """Return the table name for ``role``, falling back to the alias."""
        name = {"live": self.live_table, "standby": self.standby_table}[role]
        return self.table_alias if name is None else name

    @property
    def tables(self) -> set[str]:
        """The distinct table names (one or two) that the alias resolves to."""
        return {self.table(role) for role in ROLES}

    @property
    def names_two_tables(self) -> bool:
        """Whether the live and standby table names are both set and distinct."""
        return (
            None not in (self.live_table, self.standby_table) and len(self.tables) == 2
        )

    def has_seen(self, commit: Commit) -> bool:
        """Return whether this commit or a newer one has been published."""
        if self.last_snapshot is None:
            return False
        return commit <= Commit(
            datetime.fromisoformat(self.last_committed_at), self.last_snapshot
        )

    def swapped(self) -> Pointer:
        """Return a copy with live and standby swapped."""
        return replace(
            self,
            live_table=self.table("standby"),
            standby_table=self.table("live"),
            live_snapshot=self.standby_snapshot,
            standby_snapshot=self.live_snapshot,
        )

    def after_loading(self, commit: Commit) -> Pointer:
        """Return a copy with ``commit`` marked as published and the standby promoted to live."""
        return replace(
            self.swapped() if len(self.tables) == 2 else self,
            live_snapshot=commit.snapshot_name,
            standby_loading=False,
            last_snapshot=commit.snapshot_name,
            last_committed_at=commit.committed_at.isoformat(),
        )


def group_disjoint_aliases(pointers: Iterable[Pointer]) -> list[list[str]]:
    """Greedily group aliases so that no two aliases in a group share a table."""
    groups: list[list[Pointer]] = []
    for pointer in pointers:
        candidates = [
            g for g in groups if all(pointer.tables.isdisjoint(p.tables) for p in g)
        ]
        if candidates:
            candidates[0].append(pointer)
        else:
            groups.append([pointer])
    return [[pointer.table_alias for pointer in group] for group in groups]

"""Source table specs, and the operation codes and metadata columns of change events."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

# CDC operation codes: create, update, snapshot read, delete.
OPS = ("c", "u", "r", "d")

# Commit order: event time in epoch milliseconds, then the position in the source's log.
POSITION_COLUMNS = ("ts_ms", "lsn")

CHANGE_HEADER = {"op": "string", "ts_ms": "bigint", "lsn": "bigint"}

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]{0,63}")
_RESERVED_COLUMNS = {
    *CHANGE_HEADER,
    "source_table",
    "image_json",
    "dq_failures",
    "quarantined_at",
    "effective_from",
    "effective_to",
    "is_current",
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


@dataclass(frozen=True)
class TableSpec:
    """The schema, primary key, quality rules and history tracking of a source table.

    Attributes:
        name: The table's name in the change envelopes.
        fields: Field names and their Spark SQL types, in column order.
        keys: The primary key fields.
        rules: Data quality rules by name, each a SQL predicate that a valid row satisfies.
        tracked: Fields whose changes create a new row version. If any are set, silver keeps SCD Type 2
            history for the table; otherwise it keeps only the current state.
    """

    name: str
    fields: Mapping[str, str]
    keys: tuple[str, ...] = ("id",)
    rules: Mapping[str, str] = field(default_factory=dict)
    tracked: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if invalid := [
            name
            for name in (self.name, *self.fields, *self.rules)
            if not _IDENTIFIER_PATTERN.fullmatch(name)
        ]:
            raise ValueError(
                f"{self.name}: names must be letters, digits and underscores: {invalid}"
            )
        if reserved := sorted(_RESERVED_COLUMNS.intersection(self.fields)):
            raise ValueError(f"{self.name}: these field names are reserved: {reserved}")
        if not self.keys:
            raise ValueError(f"{self.name}: a table needs a key")
        if unknown := [
            name for name in (*self.keys, *self.tracked) if name not in self.fields
        ]:
            raise ValueError(
                f"{self.name}: key or tracked fields are not declared: {unknown}"
            )

    @property
    def change_fields(self) -> dict[str, str]:
        """The schema of this table's typed change events."""
        return {**CHANGE_HEADER, **self.fields}

    def with_fields(self, **fields: str) -> TableSpec:
        """Return a copy of this spec with the given fields appended."""
        return replace(self, fields={**self.fields, **fields})

    def only_keys(self) -> TableSpec:
        """Return a spec with only the key fields, for jobs that do not need to decode the rest."""
        return TableSpec(
            self.name, {key: self.fields[key] for key in self.keys}, self.keys
        )

    def only_checked(self) -> TableSpec:
        """Return a spec with the same rules, pruned to the key and the fields that the rules reference."""
        identifiers = set(
            _IDENTIFIER_PATTERN.findall(" ".join(self.rules.values()).lower())
        )
        fields = {
            name: dtype
            for name, dtype in self.fields.items()
            if name in self.keys or name.lower() in identifiers
        }
        return TableSpec(self.name, fields, self.keys, self.rules)


def get_union_fields(specs: Iterable[TableSpec]) -> dict[str, str]:
    """Merge the schemas of several tables so that their rows can be unioned."""
    fields: dict[str, str] = {}
    for spec in specs:
        for name, dtype in spec.fields.items():
            if fields.setdefault(name, dtype) != dtype:
                raise ValueError(
                    f"cannot stack tables in which {name} is both {fields[name]} and {dtype}"
                )
    return fields


def get_common_keys(specs: Iterable[TableSpec]) -> tuple[str, ...]:
    """Return the primary key that all the tables must share for their rows to be unioned."""
    keys = {tuple(spec.keys) for spec in specs}
    if len(keys) != 1:
        raise ValueError(f"cannot stack tables with different keys: {sorted(keys)}")
    return keys.pop()

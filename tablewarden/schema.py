"""Schema definitions: tables, column types and constraints."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from enum import Enum
from typing import Any

from pyspark.sql.types import DataType, StructField, StructType


class OnDelete(str, Enum):
    """The referential action applied to a child row when its parent row is deleted."""

    CASCADE = "CASCADE"
    SET_NULL = "SET NULL"


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` limits a string column's length, in code points."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None

    def to_json(self) -> dict[str, Any]:
        metadata = {"max_length": self.max_length}
        return StructField(
            self.name, self.type, not self.required, metadata
        ).jsonValue()

    @classmethod
    def from_json(cls, value: dict[str, Any]) -> Field:
        field = StructField.fromJson(value)
        return cls(
            field.name, field.dataType, not field.nullable, field.metadata["max_length"]
        )


@dataclass(frozen=True)
class ForeignKey:
    """Every non-null value of ``column`` must exist in ``parent_column`` of table ``parent``."""

    column: str
    parent: str
    parent_column: str
    on_delete: OnDelete = OnDelete.CASCADE

    @classmethod
    def from_json(cls, value: dict[str, Any]) -> ForeignKey:
        return cls(**{**value, "on_delete": OnDelete(value["on_delete"])})


@dataclass(frozen=True)
class Table:
    """A table definition with its constraints. ``serial`` names an auto-increment column."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    serial: str | None = None

    def __post_init__(self) -> None:
        constrained_columns = {column for key in self.keys for column in key}
        constrained_columns |= {foreign_key.column for foreign_key in self.foreign_keys}
        constrained_columns |= {self.serial} if self.serial else set()
        if unknown := constrained_columns - set(self.columns):
            raise ValueError(
                f"{self.name} has constraints on unknown columns {sorted(unknown)}"
            )
        if not all(self.field(column).required for column in self.primary_key):
            raise ValueError(f"the primary key columns of {self.name} must be required")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def struct(self) -> StructType:
        """The Spark schema. Every field is nullable because Parquet enforces no constraints."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def keys(self) -> list[tuple[str, ...]]:
        """The primary key, if any, and all unique keys."""
        return [key for key in (self.primary_key, *self.unique) if key]

    @property
    def offered_fields(self) -> list[Field]:
        """The fields that an insert supplies: all except the serial column."""
        return [field for field in self.fields if field.name != self.serial]

    @property
    def offered_keys(self) -> list[tuple[str, ...]]:
        """The keys an insert can violate. Keys with a generated serial id are always unique."""
        return [key for key in self.keys if self.serial not in key]

    @property
    def sequence(self) -> str:
        """The name of the serial column's sequence in SQL backups."""
        return f"{self.name}_{self.serial}_seq"

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def to_json(self) -> dict[str, Any]:
        return {
            "name": self.name,
            "fields": [field.to_json() for field in self.fields],
            "primary_key": list(self.primary_key),
            "unique": [list(key) for key in self.unique],
            "foreign_keys": [asdict(foreign_key) for foreign_key in self.foreign_keys],
            "serial": self.serial,
        }

    @classmethod
    def from_json(cls, value: dict[str, Any]) -> Table:
        return cls(
            name=value["name"],
            fields=tuple(map(Field.from_json, value["fields"])),
            primary_key=tuple(value["primary_key"]),
            unique=tuple(map(tuple, value["unique"])),
            foreign_keys=tuple(map(ForeignKey.from_json, value["foreign_keys"])),
            serial=value["serial"],
        )


@dataclass(frozen=True)
class Schema:
    """Related tables in dependency order, with parents before their children."""

    tables: tuple[Table, ...]

    def __post_init__(self) -> None:
        declared_names: set[str] = set()
        for table in self.tables:
            if table.name in declared_names:
                raise ValueError(f"{table.name} is declared twice")
            for foreign_key in table.foreign_keys:
                if foreign_key.parent not in declared_names:
                    raise ValueError(
                        f"{foreign_key.parent} must be declared before {table.name}"
                    )
            declared_names.add(table.name)

    def __iter__(self) -> Iterator[Table]:
        return iter(self.tables)

    def __getitem__(self, name: str) -> Table:
        return {table.name: table for table in self.tables}[name]

    @property
    def names(self) -> list[str]:
        return [table.name for table in self.tables]

    @property
    def serial_tables(self) -> list[Table]:
        return [table for table in self.tables if table.serial]

    def to_json(self) -> list[dict[str, Any]]:
        return [table.to_json() for table in self.tables]

    @classmethod
    def from_json(cls, value: list[dict[str, Any]]) -> Schema:
        return cls(tuple(map(Table.from_json, value)))

"""Versioned tables under one root, with atomic multi-table commits.

A dataset consists of plain data folders and a small JSON manifest::

    <root>/_manifests/00000003.json     the current folders, id counters and metadata notes
    <root>/employees/<random name>/part-*.parquet

Every write goes to a new folder, and the manifest is written last. A failed job therefore leaves
the previous version intact, and readers keep the snapshot they opened. Nothing is overwritten,
and files from earlier applications are never deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import copy
import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tablewarden.operators.deletes import DeleteEffect
from tablewarden.operators.relational import union_all
from tablewarden.runtime import files
from tablewarden.runtime.sizing import is_small
from tablewarden.runtime.threads import run_concurrently
from tablewarden.schema import Table

_log = logging.getLogger(__name__)

# Folders this application wrote with ``Transaction.supersede`` and hasn't deleted, keyed by root.
_own_outputs: dict[str, set[str]] = {}


class Dataset(Mapping[str, DataFrame]):
    """A snapshot of the tables under ``root``, as a mapping from table name to DataFrame."""

    def __init__(
        self, spark: SparkSession, root: str, manifest: dict[str, Any]
    ) -> None:
        self.spark = spark
        self.root = root
        self.manifest = manifest
        self._scans: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Dataset:
        """Open the latest version, or an empty dataset if ``root`` has no commits."""
        root = files.qualify_path(spark, str(root))
        names = files.list_names(spark, f"{root}/_manifests")
        versions = [
            int(name[:-5]) for name in names if re.fullmatch(r"[0-9]+\.json", name)
        ]
        if not versions:
            return cls(
                spark, root, {"version": 0, "tables": {}, "last_ids": {}, "notes": {}}
            )
        manifest_json = files.read_text(spark, _manifest_path(root, max(versions)))
        return cls(spark, root, json.loads(manifest_json))

    def __getitem__(self, name: str) -> DataFrame:
        """Return a scan of a table. Its files are listed only on first access."""
        if name not in self._scans:
            entry = self.manifest["tables"][name]
            df = _scan_entry(self.spark, entry)
            if "waiting" in entry:
                remaining_df = _get_pending_delete_effect(self.spark, entry).apply(df)
                df = union_all(
                    [remaining_df, *_scan_pending_inserts(self.spark, entry)]
                )
            self._scans[name] = df
        return self._scans[name]

    def __contains__(self, name: object) -> bool:
        return name in self.manifest["tables"]

    def __iter__(self) -> Iterator[str]:
        return iter(self.manifest["tables"])

    def __len__(self) -> int:
        return len(self.manifest["tables"])

    @property
    def version(self) -> int:
        return self.manifest["version"]

    @property
    def notes(self) -> Mapping[str, Any]:
        """Small metadata values committed with the data, such as streaming progress."""
        return self.manifest["notes"]

    def paths(self, name: str) -> list[str]:
        """Return the folders a table is read from. They change whenever its rows may change."""
        entry = self.manifest["tables"][name]
        pending = entry.get("waiting", {})
        parts = [
            entry,
            *(part for pending_parts in pending.values() for part in pending_parts),
        ]
        return [path for part in parts for path in part["paths"]]

    def obsolete_folders(self) -> list[str]:
        """Return the folders of this version's tables used only by older versions or failed jobs.

        A retention job may delete them as long as no job is writing, or reading an older version.
        """
        obsolete = []
        for name in self:
            table_dir = f"{self.root}/{name}"
            referenced = {path.rpartition("/")[2] for path in self.paths(name)}
            unreferenced = set(files.list_names(self.spark, table_dir)) - referenced
            obsolete += [f"{table_dir}/{folder}" for folder in sorted(unreferenced)]
        return obsolete

    def last_id(self, table: Table) -> int:
        """Return the id counter of ``table``, falling back to its maximum id and then to 0."""
        if table.name in self.manifest["last_ids"]:
            return self.manifest["last_ids"][table.name]
        if table.name not in self:
            return 0
        return self[table.name].agg(F.max(table.serial)).first()[0] or 0

    def newest(self) -> Dataset:
        """Return the latest version, reusing this one if there are no newer commits."""
        is_stale = files.exists(self.spark, _manifest_path(self.root, self.version + 1))
        return Dataset.open(self.spark, self.root) if is_stale else self

    def with_note(self, name: str, value: Any) -> Dataset:
        """Return a copy of this version with a metadata note that the next commit persists."""
        notes = {**self.notes, name: value}
        return Dataset(self.spark, self.root, {**self.manifest, "notes": notes})

    def change(self) -> Transaction:
        return Transaction(self)


class Transaction:
    """A set of writes committed atomically as the next version of a dataset."""

    def __init__(self, base: Dataset) -> None:
        self._base = base
        self._manifest = {**copy.deepcopy(base.manifest), "version": base.version + 1}
        self._tables = self._manifest["tables"]
        self._pending: list[Callable[[], None]] = []
        self._written: list[str] = []

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        format: str = "parquet",
    ) -> Transaction:
        """Replace the contents of a table with ``rows``."""
        self._tables[name] = self._add(
            name, _build_manifest_entry(rows.schema, [], format, partition_by), rows
        )
        return self

    def append(self, name: str, rows: DataFrame) -> Transaction:
        """Append rows by column name, cast to the table's types. Creates the table if missing."""
        if name not in self._tables:
            return self.replace(name, rows)
        self._require_unpartitioned(name)
        entry = self._tables[name]
        self._add(
            name, entry["waiting"]["added"][0] if "waiting" in entry else entry, rows
        )
        return self

    def set_aside(self, name: str, rows: DataFrame) -> Transaction:
        """Append with schema evolution, for a table that several jobs write different columns to.

        New columns are added to the table schema, and missing columns are filled with nulls.
        """
        if name in self._tables:
            entry = self._tables[name]
            missing = [
                f
                for f in StructType.fromJson(entry["schema"])
                if f.name not in rows.columns
            ]
            rows = rows.select(
                "*", *(lit(None).cast(f.dataType).alias(f.name) for f in missing)
            )
            existing = {field["name"] for field in entry["schema"]["fields"]}
            new_fields = [
                field
                for field in rows.schema.toNullable()
                if field.name not in existing
            ]
            entry["schema"]["fields"] += [field.jsonValue() for field in new_fields]
        return self.append(name, rows)

    def delete(
        self, name: str, effect: DeleteEffect, defer: bool = False
    ) -> Transaction:
        """Rewrite a table, deleting the rows and nulling the references specified by ``effect``.

        Call this before making other changes to the table.

        With ``defer``, the delete keys are stored alongside the table instead, and readers apply
        them with a join (merge-on-read). Rows appended later are stored separately, so those keys
        don't affect them. The table is rewritten once the pending changes are too large to
        broadcast.
        """
        self._require_unpartitioned(name)
        spark = self._base.spark
        entry = self._tables[name]
        pending_deletes = _get_pending_delete_effect(spark, entry).then(effect)
        pending_inserts = _scan_pending_inserts(spark, entry)
        pending_dfs = [
            *pending_deletes.removed,
            *pending_deletes.detached,
            *pending_inserts,
        ]
        if not (
            defer and pending_deletes.is_order_free and all(map(is_small, pending_dfs))
        ):
            return self.replace(name, effect.apply(self._base[name]))

        def add_key_sets(key_sets: Sequence[DataFrame]) -> list[dict[str, Any]]:
            return [
                self._add(name, _build_manifest_entry(df.schema, []), df)
                for df in key_sets
            ]

        entry["waiting"] = {
            "removed": add_key_sets(pending_deletes.removed),
            "detached": add_key_sets(pending_deletes.detached),
            "added": [_build_manifest_entry(StructType.fromJson(entry["schema"]), [])],
        }
        for inserts_df in pending_inserts:
            self.append(name, effect.apply(inserts_df).coalesce(1))
        return self

    def drop(self, name: str) -> Transaction:
        """Drop a table, if it exists, from the next version without deleting its files."""
        self._tables.pop(name, None)
        return self

    def link(self, name: str, path: str, schema: StructType) -> Transaction:
        """Register existing Parquet files as a table without copying or modifying them."""
        self._tables[name] = _build_manifest_entry(
            schema, [files.qualify_path(self._base.spark, path)]
        )
        return self

    def set_last_id(self, table: Table, last_id: int) -> Transaction:
        self._manifest["last_ids"][table.name] = last_id
        return self

    def stage(self) -> Dataset:
        """Run pending writes concurrently and return a snapshot not visible to other readers."""
        run_concurrently(self._base.spark, self._pending)
        self._pending = []
        return Dataset(self._base.spark, self._base.root, copy.deepcopy(self._manifest))

    def commit(self) -> Dataset:
        """Commit the transaction. Raises ``FileExistsError`` if another writer committed first."""
        staged = self.stage()
        path = _manifest_path(staged.root, staged.version)
        files.create_text_atomically(
            staged.spark, path, json.dumps(staged.manifest, indent=1)
        )
        return staged

    def supersede(self) -> Dataset:
        """Commit and delete the replaced folders, for outputs that keep no version history.

        Only folders that this application wrote with ``supersede`` are deleted. Folders from
        earlier applications are logged and left for a retention job to clean up.
        """
        committed = self.commit()
        live_paths = {path for name in committed for path in committed.paths(name)}
        owned_paths = _own_outputs.get(committed.root, set()).union(self._written)
        _own_outputs[committed.root] = owned_paths & live_paths
        for folder in owned_paths - live_paths:
            fs, hadoop_path = files.get_fs_and_path(committed.spark, folder)
            fs.delete(hadoop_path, True)
        replaced_paths = {
            path for name in self._base for path in self._base.paths(name)
        } - live_paths
        if obsolete_paths := sorted(replaced_paths - owned_paths):
            _log.warning(
                "replaced, and free to be removed: %s", ", ".join(obsolete_paths)
            )
        return committed

    def _add(self, name: str, entry: dict[str, Any], rows: DataFrame) -> dict[str, Any]:
        """Queue a write of ``rows`` to a new folder and register the folder in ``entry``."""
        folder = f"{self._base.root}/{name}/{uuid.uuid4().hex}"
        entry["paths"].append(folder)
        self._written.append(folder)
        self._pending.append(partial(_write_entry, rows, entry, folder))
        return entry

    def _require_unpartitioned(self, name: str) -> None:
        if self._tables[name]["partition_by"]:
            raise ValueError(f"{name} is partitioned, so it can only be replaced")


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/_manifests/{version:08d}.json"


def _build_manifest_entry(
    schema: StructType,
    paths: list[str],
    format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> dict[str, Any]:
    return {
        "format": format,
        "schema": schema.toNullable().jsonValue(),
        "partition_by": list(partition_by),
        "paths": paths,
    }


def _scan_entry(spark: SparkSession, entry: Mapping[str, Any]) -> DataFrame:
    schema = StructType.fromJson(entry["schema"])
    df = spark.read.load(entry["paths"], entry["format"], schema)
    return df.select(*schema.names) if entry["partition_by"] else df


def _write_entry(rows: DataFrame, entry: Mapping[str, Any], folder: str) -> None:
    schema = StructType.fromJson(entry["schema"])
    typed_df = rows.select(*schema.names).to(schema)
    typed_df.write.save(folder, entry["format"], partitionBy=entry["partition_by"])


def _get_pending_delete_effect(
    spark: SparkSession, entry: Mapping[str, Any]
) -> DeleteEffect:
    return DeleteEffect(
        _scan_pending(spark, entry, "removed"), _scan_pending(spark, entry, "detached")
    )


def _scan_pending_inserts(
    spark: SparkSession, entry: Mapping[str, Any]
) -> list[DataFrame]:
    return _scan_pending(spark, entry, "added")


def _scan_pending(
    spark: SparkSession, entry: Mapping[str, Any], change_type: str
) -> list[DataFrame]:
    return [
        _scan_entry(spark, part)
        for part in entry.get("waiting", {}).get(change_type, ())
        if part["paths"]
    ]

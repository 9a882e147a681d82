"""Bulk edits to the config files and web pages of a fleet of web hosts.

Files are stored in a table with columns ``file_id``, ``host``, ``path`` and ``content``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

from tablewarden.operators.relational import filter_equals, union_all
from tablewarden.operators.text import (
    ReplacementRule,
    preview_replacements,
    replace_text,
)
from tablewarden.sources.dataset import Dataset

HOST_FILES = "host_files"
EDIT_LOG = "host_edits"

HOSTS_FILE_PATH = "/etc/hosts"
RESOLV_CONF_PATH = "/etc/resolv.conf"
SITE_CONFIG_DIR = "/etc/nginx/sites-available/"
WEB_ROOT_DIR = "/var/www/html/"

# Matches a listen directive and captures its port, which may be preceded by an address.
_LISTEN_PORT_PATTERN = r"(?<![^\s;{}])listen\s+(?:[^\s;]*:)?([0-9]+)(?![^\s;])"


class Rewrite(NamedTuple):
    """Replacement ``rules`` applied in order to the files under ``folder``."""

    folder: str
    rules: Sequence[ReplacementRule]

    @property
    def covers(self) -> Column:
        return col("path").startswith(self.folder)

    def apply(self, files: DataFrame) -> DataFrame:
        files = files.withColumnRenamed("replacements", "_earlier")
        files = replace_text(files, "content", self.rules, self.covers)
        total_replacements = col("replacements") + col("_earlier")
        return files.withColumn("replacements", total_replacements).drop("_earlier")


class Overwrite(NamedTuple):
    """Replacement ``content`` for the files at ``path``. A null leaves the file unchanged."""

    path: str
    content: Column

    def apply(self, files: DataFrame) -> DataFrame:
        new_content = when(col("path") == self.path, self.content)
        return files.withColumn("content", coalesce(new_content, "content"))


def build_port_rewrite(old_port: int, new_port: int) -> Rewrite:
    """Build a rewrite that changes a listen port in every site config, for IPv4 and IPv6."""
    rules = [
        ReplacementRule(f"listen {old_port}", f"listen {new_port}"),
        ReplacementRule(f"listen [::]:{old_port}", f"listen [::]:{new_port}"),
    ]
    return Rewrite(SITE_CONFIG_DIR, rules)


def build_page_rewrite(old_text: str, new_text: str) -> Rewrite:
    """Build a rewrite that replaces ``old_text`` with ``new_text`` in every web page."""
    return Rewrite(WEB_ROOT_DIR, [ReplacementRule(old_text, new_text)])


def build_host_mapping_edit(address: str, hostname: str) -> Overwrite:
    """Build an edit that appends ``hostname`` to each hosts file missing it (case-insensitive)."""
    content = col("content")
    is_mapped = content.rlike(
        rf"(?im)^[ \t]*[^\s#][^#\n]*[ \t]{re.escape(hostname)}(?![^\s#])"
    )
    line_ending = when(content.contains("\r\n"), "\r\n").otherwise("\n")
    return Overwrite(
        HOSTS_FILE_PATH,
        when(~is_mapped, _append_line(f"{address} {hostname}", line_ending)),
    )


def build_name_server_edit(address: str) -> Overwrite:
    """Build an edit that overwrites every resolv.conf, even if unreadable, with one name server."""
    return Overwrite(RESOLV_CONF_PATH, lit(f"nameserver {address}\n"))


def set_up_hosts(
    dataset: Dataset,
    run_id: str,
    address: str,
    hostname: str,
    rewrites: Sequence[Rewrite],
) -> Dataset:
    """Map ``hostname``, set it as the name server and apply ``rewrites`` in a single run.

    The hosts entry is appended even if it already exists. Unreadable files are left unchanged.
    """
    resolver_edit = build_name_server_edit(address)
    resolver_edit = resolver_edit._replace(
        content=when(isnotnull("content"), resolver_edit.content)
    )
    hosts_edit = Overwrite(
        HOSTS_FILE_PATH, _append_line(f"{address} {hostname}", lit("\n"))
    )
    return apply_edits(dataset, run_id, [hosts_edit, resolver_edit, *rewrites])


def apply_edits(
    dataset: Dataset, run_id: str, edits: Sequence[Rewrite | Overwrite]
) -> Dataset:
    """Apply ``edits`` in order to each stored file not yet processed under ``run_id``.

    Literal replacement isn't idempotent: a second pass would turn port 8080 into 808080. Processed
    files are therefore logged in the same commit. A rerun edits only newly added files, while a
    new ``run_id`` reprocesses all of them.
    """
    files, processed_dfs = dataset[HOST_FILES], []
    if (
        EDIT_LOG in dataset
        and not (
            processed_ids := _get_edit_log(dataset, run_id).select("file_id")
        ).isEmpty()
    ):
        processed_dfs = [files.join(processed_ids, "file_id", "left_semi")]
        files = files.join(processed_ids, "file_id", "left_anti")
        if files.isEmpty():
            return dataset
    edited = files.withColumns(
        {"_before": col("content"), "replacements": lit(0).cast("long")}
    )
    for edit in edits:
        edited = edit.apply(edited)
    is_changed = (~col("content").eqNullSafe(col("_before"))).alias("changed")
    log_entries = edited.select(
        lit(run_id).alias("run_id"), "file_id", "replacements", is_changed
    )
    all_files = union_all([edited.select(*dataset[HOST_FILES].columns), *processed_dfs])
    return (
        dataset.change()
        .replace(HOST_FILES, all_files)
        .append(EDIT_LOG, log_entries)
        .commit()
    )


def get_edited_files(dataset: Dataset, run_id: str) -> DataFrame:
    """Return the files a run processed, with their ``replacements`` count and ``changed`` flag."""
    return dataset[HOST_FILES].join(_get_edit_log(dataset, run_id), "file_id")


def add_files(dataset: Dataset, files: DataFrame) -> Dataset:
    """Append the ``files`` whose id isn't stored yet. Existing files keep their edits."""
    if HOST_FILES in dataset:
        files = files.join(dataset[HOST_FILES], "file_id", "left_anti")
    return dataset.change().append(HOST_FILES, files).commit()


def preview_rewrite(files: DataFrame, rewrite: Rewrite) -> DataFrame:
    """Return each line that ``rewrite`` would change, flagging those it would corrupt."""
    return preview_replacements(files.filter(rewrite.covers), "content", rewrite.rules)


def summarize_listen_ports(files: DataFrame) -> DataFrame:
    """Count the hosts and listen directives that use each port in the site configs.

    Comments are ignored. ``is_valid`` is false for out-of-range port numbers, such as those
    produced by a faulty rewrite.
    """
    site_configs = files.filter(col("path").startswith(SITE_CONFIG_DIR))
    without_comments = regexp_replace("content", r"#[^\n]*", "")
    ports = regexp_extract_all(without_comments, lit(_LISTEN_PORT_PATTERN), 1).try_cast(
        "array<bigint>"
    )
    return (
        site_configs.select("host", explode(ports).alias("port"))
        .groupBy("port")
        .agg(count_distinct("host").alias("hosts"), count("*").alias("directives"))
        .withColumn("is_valid", col("port").between(1, 65535).eqNullSafe(True))
    )


def _append_line(line: str, line_ending: Column) -> Column:
    """Append ``line`` to the content, first adding a trailing newline if it is missing."""
    content = col("content")
    is_terminated = (content == "") | content.endswith("\n")
    return concat(
        content, when(is_terminated, "").otherwise(line_ending), lit(line), line_ending
    )


def _get_edit_log(dataset: Dataset, run_id: str) -> DataFrame:
    return filter_equals(dataset[EDIT_LOG], "run_id", run_id).drop("run_id")

import pytest

from tablewarden.operators.text import ReplacementRule, grep_lines, replace_text
from tablewarden.plans import hosts
from tablewarden.plans.hosts import HOST_FILES
from tests.support import create_df, collect_rows

SITE_CONFIG_PATH = f"{hosts.SITE_CONFIG_DIR}default"


def stored(dataset, path, content):
    files_df = create_df(
        dataset.spark,
        HOST_FILES,
        [(1, "a", path, content), (2, "a", "/other", content)],
    )
    return dataset.change().replace(HOST_FILES, files_df).commit()


def read_host_file_contents(dataset):
    return [row[3] for row in sorted(collect_rows(dataset.newest()[HOST_FILES]))]


def test_replacement_rules_are_literal_and_applied_sequentially(spark):
    df = create_df(spark, "text string", [("é.é.éx",), (None,)])
    rules = [ReplacementRule("é.", "$1\\"), ReplacementRule("\\", "[::]")]
    assert collect_rows(replace_text(df, "text", rules)) == [
        ("$1[::]$1[::]éx", 4),
        (None, 0),
    ]
    assert collect_rows(grep_lines(df, "text", ".x")) == []
    with pytest.raises(ValueError, match="empty"):
        replace_text(df, "text", [ReplacementRule("", "x")])


def test_rerun_rewrites_only_new_files(spark, dataset):
    edits = [hosts.build_port_rewrite(80, 8080)]
    rewritten = hosts.apply_edits(
        stored(dataset, SITE_CONFIG_PATH, "listen 80;"), "move", edits
    )
    assert hosts.apply_edits(rewritten, "move", edits).version == rewritten.version

    incoming_df = create_df(
        spark,
        HOST_FILES,
        [
            (1, "a", SITE_CONFIG_PATH, "listen 80;"),
            (3, "b", SITE_CONFIG_PATH, "listen 80;"),
        ],
    )
    hosts.apply_edits(hosts.add_files(rewritten, incoming_df), "move", edits)
    assert read_host_file_contents(dataset) == [
        "listen 8080;",
        "listen 80;",
        "listen 8080;",
    ]


def test_port_rewrite_can_be_reverted_and_reapplied(dataset):
    dataset = stored(dataset, SITE_CONFIG_PATH, "listen 80;")
    for run_id, ports in {
        "there": (80, 8080),
        "back": (8080, 80),
        "again": (80, 8080),
    }.items():
        dataset = hosts.apply_edits(dataset, run_id, [hosts.build_port_rewrite(*ports)])
        assert read_host_file_contents(dataset)[0] == f"listen {ports[1]};"


def test_port_summary_flags_invalid_port_after_rewrite(dataset):
    dataset = stored(dataset, SITE_CONFIG_PATH, "listen 8080; # listen 80;")
    rewritten = hosts.apply_edits(dataset, "move", [hosts.build_port_rewrite(80, 8080)])
    assert collect_rows(hosts.summarize_listen_ports(rewritten[HOST_FILES])) == [
        (808080, 1, 1, False)
    ]


def test_host_mapping_edit_is_idempotent_and_case_insensitive(dataset):
    dataset = stored(dataset, hosts.HOSTS_FILE_PATH, "# relay")
    for hostname in ("RELAY", "relay"):
        dataset = hosts.apply_edits(
            dataset, hostname, [hosts.build_host_mapping_edit("192.0.2.1", hostname)]
        )
    assert read_host_file_contents(dataset) == ["# relay\n192.0.2.1 RELAY\n", "# relay"]

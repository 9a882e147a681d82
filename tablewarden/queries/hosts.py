"""Searches and rewrites across the files of a fleet of web hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.operators import text
from tablewarden.operators.relational import filter_equals
from tablewarden.plans import hosts
from tablewarden.plans.hosts import HOST_FILES, Overwrite, Rewrite
from tablewarden.queries.workspace import create_working_copy
from tablewarden.sources.dataset import Dataset
from tablewarden.sources.folder import InputFolder

PORT_REWRITE = hosts.build_port_rewrite(80, 8080)
GREETING_REWRITE = hosts.build_page_rewrite(
    "Welcome to the server!", "This site is ready"
)

FILE_LINES_SQL = """
SELECT file_id, host, path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (SELECT *, string_split(content, chr(10)) AS lines FROM host_files)
"""


def grep_lines(
    spark: SparkSession, data_dir: str, substring: str = "edge-dns"
) -> DataFrame:
    """Return the lines of every hosts file that contain ``substring``."""
    etc_hosts_df = filter_equals(
        InputFolder(spark, data_dir)[HOST_FILES], "path", hosts.HOSTS_FILE_PATH
    )
    return text.grep_lines(etc_hosts_df.drop("path"), "content", substring)


MATCHING_HOST_LINES_SQL = f"""
SELECT file_id, host, line_no, line FROM ({FILE_LINES_SQL})
WHERE path = '/etc/hosts' AND contains(line, 'edge-dns')
"""


def replace_text(
    spark: SparkSession, data_dir: str, old: str = "edge-dns", new: str = "core-dns"
) -> DataFrame:
    """Preview replacing ``old`` with ``new`` in every file, with a replacement count per file."""
    files = InputFolder(spark, data_dir)[HOST_FILES]
    return text.replace_text(files, "content", [text.ReplacementRule(old, new)])


FILES_AFTER_RENAME_SQL = """
SELECT file_id, host, path, replace(content, 'edge-dns', 'core-dns') AS content,
       coalesce(len(string_split(content, 'edge-dns')) - 1, 0) AS replacements
FROM host_files
"""


def rewrite_listen_ports(
    spark: SparkSession, data_dir: str, rewrite: Rewrite = PORT_REWRITE
) -> DataFrame:
    """Change listen port 80 to 8080 and return the site configs with replacement counts."""
    return _run_rewrite(spark, data_dir, rewrite)


REWRITTEN_SITE_CONFIGS_SQL = """
SELECT file_id, host, path,
       content.replace('listen 80', 'listen 8080').replace('listen [::]:80', 'listen [::]:8080')
           AS content,
       coalesce(len(string_split(content, 'listen 80'))
                + len(string_split(content, 'listen [::]:80')) - 2, 0) AS replacements
FROM host_files WHERE starts_with(path, '/etc/nginx/sites-available/')
"""


def rewrite_page_titles(
    spark: SparkSession, data_dir: str, rewrite: Rewrite = GREETING_REWRITE
) -> DataFrame:
    """Replace the default greeting and return the pages with replacement counts."""
    return _run_rewrite(spark, data_dir, rewrite)


REWRITTEN_PAGES_SQL = """
SELECT file_id, host, path,
       replace(content, 'Welcome to the server!', 'This site is ready') AS content,
       coalesce(len(string_split(content, 'Welcome to the server!')) - 1, 0) AS replacements
FROM host_files WHERE starts_with(path, '/var/www/html/')
"""


def rewrite_preview(
    spark: SparkSession, data_dir: str, rewrite: Rewrite = PORT_REWRITE
) -> DataFrame:
    """Dry-run the port rewrite, listing the affected lines and flagging any it would corrupt."""
    return hosts.preview_rewrite(
        InputFolder(spark, data_dir)[HOST_FILES], rewrite
    ).drop("path")


PORT_REWRITE_PREVIEW_SQL = rf"""
SELECT file_id, host, line_no, line AS old_line,
       line.replace('listen 80', 'listen 8080').replace('listen [::]:80', 'listen [::]:8080')
           AS new_line,
       regexp_matches(line, 'listen (\[::\]:)?80[0-9]') AS spoiled
FROM ({FILE_LINES_SQL})
WHERE starts_with(path, '/etc/nginx/sites-available/') AND new_line <> line
"""


def listen_port_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ports that sites listen on, with the number of hosts using each."""
    return hosts.summarize_listen_ports(InputFolder(spark, data_dir)[HOST_FILES])


LISTEN_PORTS_SQL = r"""
SELECT try_cast(regexp_extract(directive, '(?:^|\s)listen\s+(?:\S*:)?([0-9]+)(?:\s|$)', 1)
                AS BIGINT) AS port,
       count(DISTINCT host) AS hosts, count(*) AS directives, port BETWEEN 1 AND 65535 AS is_valid
FROM (
    SELECT host, unnest(regexp_split_to_array(regexp_replace(content, '#.*', '', 'g'), '[;{}]'))
               AS directive
    FROM host_files WHERE starts_with(path, '/etc/nginx/sites-available/')
)
WHERE port IS NOT NULL
GROUP BY port
"""


def add_host_mapping(
    spark: SparkSession,
    data_dir: str,
    address: str = "192.0.2.53",
    hostname: str = "edge-dns",
) -> DataFrame:
    """Add an entry for ``hostname`` where it is missing and return all hosts files."""
    return _run_overwrite(
        spark, data_dir, hosts.build_host_mapping_edit(address, hostname)
    )


UPDATED_HOSTS_FILES_SQL = rf"""
WITH mapped AS (
    SELECT file_id FROM ({FILE_LINES_SQL})
    WHERE list_contains(regexp_extract_all(split_part(lower(line), '#', 1), '\S+')[2:], 'edge-dns')
),
lists AS (
    SELECT *, content IS NOT NULL AND file_id NOT IN (FROM mapped) AS changed,
           if(contains(content, e'\r\n'), e'\r\n', e'\n') AS ending
    FROM host_files WHERE path = '/etc/hosts'
)
SELECT file_id, host, path,
       content || if(changed AND right(content, 1) NOT IN ('', e'\n'), ending, '')
               || if(changed, '192.0.2.53 edge-dns' || ending, '') AS content,
       changed
FROM lists
"""


def set_name_server(
    spark: SparkSession, data_dir: str, address: str = "192.0.2.53"
) -> DataFrame:
    """Point every resolv.conf at a single name server and return the resulting files."""
    return _run_overwrite(spark, data_dir, hosts.build_name_server_edit(address))


UPDATED_RESOLV_CONF_SQL = r"""
SELECT file_id, host, path, wanted AS content, files.content IS DISTINCT FROM wanted AS changed
FROM (SELECT *, e'nameserver 192.0.2.53\n' AS wanted FROM host_files) AS files
WHERE path = '/etc/resolv.conf'
"""


def host_setup(
    spark: SparkSession, data_dir: str, run_id: str = "first set-up"
) -> DataFrame:
    """Set up all hosts and return every file with a flag for whether it changed.

    The setup runs twice with the same run id; the second run is a no-op.
    """
    dataset = create_working_copy(InputFolder(spark, data_dir), linked=[HOST_FILES])
    for _ in range(2):
        reopened = Dataset.open(spark, dataset.root)
        rewrites = [PORT_REWRITE, GREETING_REWRITE]
        dataset = hosts.set_up_hosts(reopened, run_id, "8.8.8.8", "edge-dns", rewrites)
    return hosts.get_edited_files(dataset, run_id).drop("replacements")


FILES_AFTER_SETUP_SQL = r"""
SELECT file_id, host, path, edited AS content, edited IS DISTINCT FROM original AS changed
FROM (
    SELECT file_id, host, path, content AS original, CASE
        WHEN content IS NULL THEN NULL
        WHEN path = '/etc/hosts'
            THEN content || if(right(content, 1) IN ('', e'\n'), '', e'\n') || e'8.8.8.8 edge-dns\n'
        WHEN path = '/etc/resolv.conf' THEN e'nameserver 8.8.8.8\n'
        WHEN starts_with(path, '/etc/nginx/sites-available/') THEN content
            .replace('listen 80', 'listen 8080').replace('listen [::]:80', 'listen [::]:8080')
        WHEN starts_with(path, '/var/www/html/')
            THEN replace(content, 'Welcome to the server!', 'This site is ready')
        ELSE content END AS edited
    FROM host_files
)
"""


def _run_rewrite(spark: SparkSession, data_dir: str, rewrite: Rewrite) -> DataFrame:
    return _run_edit(spark, data_dir, rewrite).filter(rewrite.covers).drop("changed")


def _run_overwrite(spark: SparkSession, data_dir: str, edit: Overwrite) -> DataFrame:
    return filter_equals(_run_edit(spark, data_dir, edit), "path", edit.path).drop(
        "replacements"
    )


def _run_edit(
    spark: SparkSession, data_dir: str, edit: Rewrite | Overwrite
) -> DataFrame:
    dataset = create_working_copy(InputFolder(spark, data_dir), linked=[HOST_FILES])
    run_id = "query"
    return hosts.get_edited_files(hosts.apply_edits(dataset, run_id, [edit]), run_id)

"""Read and write ``.warc.zst`` archives of web pages, one file per task.

Tasks stream files through Arrow's file systems, so archives of any size are supported on shared
disks, HDFS and object stores. Archives on any other storage that Spark supports can still be
read, but each must fit in a task's memory.
"""

from __future__ import annotations

import base64
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    length,
    lit,
    raise_error,
    sha1,
    struct,
    when,
)

from tablewarden.llm.batches import Batches, iter_chunks, map_batches
from tablewarden.llm.corpus import stored, utf8
from tablewarden.llm.warc_format import format_record, read_archive, write_archive
from tablewarden.operators.joins import lookup_join
from tablewarden.runtime import files
from tablewarden.runtime.sizing import ensure_parallelism

MIN_REVISIT_BYTES = 1000

_SUFFIX = ".warc.zst"
_PAGE_ID_HEADER = "X-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 2**22
_ARROW_SCHEMES = ("file:", "hdfs:", "s3:", "s3a:", "s3n:", "gs:", "abfs:", "abfss:")

_RECORD_TYPES = {
    "path": ("string", pa.string()),
    "offset": ("long", pa.int64()),
    "headers": ("map<string, string>", pa.map_(pa.string(), pa.string())),
    "payload": ("binary", pa.binary()),
    "payload_digest": ("string", pa.string()),
    "error": ("string", pa.string()),
}


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each of ``pages`` (``page_id``, ``url``, ``html``) into an empty folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the largest
    id become response records and the rest become revisit records. Null ids sort first. Null html
    is written as an empty payload and a null or empty url as ``about:blank``. Characters not
    allowed in a header are percent-encoded. Each file is written to a temporary path and renamed
    when complete, so tasks are safe to retry.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    rows = pages.select(col("page_id").cast("long"), "url", utf8("html").alias("text"))
    rows = ensure_parallelism(rows).withColumn("digest", sha1("text"))
    by_payload = rows.filter(length("text") >= min_revisit_bytes).groupBy("digest")
    latest = by_payload.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*")
    )
    originals = stored(latest.filter(col("count(1)") > 1).select("digest", "original"))

    fs, output_path = files.get_fs_and_path(spark, folder)
    fs.mkdirs(output_path)
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    write = partial(
        _write_partition,
        folder=fs.makeQualified(output_path).toUri().toASCIIString(),
        date=captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ"),
    )
    written_paths = map_batches(
        lookup_join(rows, originals, ["digest"], "left"), write, "path string"
    )
    written_paths.write.format("noop").mode("append").save()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives under ``folder`` as one row per frame: ``path`` plus the ``Record`` fields.

    Headers, lengths, checksums and SHA-1 digests are validated. An invalid record contains only
    its ``path``, ``offset`` and ``error``, and never fails the job.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    archives = reader.load(folder, pathGlobFilter=f"*{_SUFFIX}")
    is_streamed = files.qualify_path(spark, folder).startswith(_ARROW_SCHEMES)
    content = lit(None).cast("binary") if is_streamed else col("content")
    archives = archives.select("_metadata.file_path", content.alias("content"))
    schema = ", ".join(
        f"{name} {sql_type}" for name, (sql_type, _) in _RECORD_TYPES.items()
    )
    return map_batches(archives, _read_files, schema)


def build_page_index(records: DataFrame) -> DataFrame:
    """Build a page index from records written by ``write_archives``, resolving revisits.

    Returns ``page_id``, the ``payload_bytes`` and ``payload_digest`` of the full payload, the
    ``record_type`` and, for revisits, the original page id in ``refers_to``. A record with an
    error fails the job, since a page would be missing from the index.
    """
    headers = when(col("error").isNull(), col("headers")).otherwise(
        raise_error(format_string("%s at %d: %s", "path", "offset", "error"))
    )
    entries = records.select(
        headers[_PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        headers["warc-type"].alias("record_type"),
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias("holder"),
        length("payload").cast("long").alias("stored_bytes"),
        "payload_digest",
    )
    entries = stored(entries)
    is_revisit = col("record_type") == "revisit"
    responses = entries.filter(~is_revisit).withColumn(
        "payload_bytes", col("stored_bytes")
    )
    originals = responses.select(
        "holder", "payload_bytes", col("page_id").alias("refers_to")
    )
    revisits = lookup_join(
        entries.filter(is_revisit), originals.distinct(), ["holder"], "left"
    )
    index = revisits.unionByName(responses, allowMissingColumns=True)
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _format_page_record(page: dict, date: str) -> bytes:
    page_id = page["page_id"]
    digest = page["digest"]
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[_PAGE_ID_HEADER] = str(page_id)
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, digest)
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original)
        headers["WARC-Refers-To-Date"] = date
    return format_record(
        headers,
        _HTTP_HEADER_TEMPLATE % len(page["text"]) + page["text"] * (not is_revisit),
    )


def _record_id(page: dict, digest: str) -> str:
    """Return a deterministic id so revisits can reference their original. Duplicate rows share it."""
    name = f"{_target_uri(page)} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe="%:/?#[]@!$&'()*+,;=")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="%:/@"))


def _write_partition(batches: Batches, folder: str, date: str) -> Batches:
    records = (
        _format_page_record(page, date)
        for batch in iter_chunks(batches)
        for page in batch.to_pylist()
    )
    if first_record := next(records, None):
        fs, path = _resolve_filesystem(folder)
        name = f"part-{TaskContext.get().partitionId():05d}{_SUFFIX}"
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as sink:
            write_archive(chain([first_record], records), sink)
        fs.move(temp_path, f"{path}/{name}")
        yield pa.record_batch({"path": [f"{folder}/{name}"]})


def _read_files(batches: Batches) -> Batches:
    row_type = pa.struct(
        [(name, arrow_type) for name, (_, arrow_type) in _RECORD_TYPES.items()]
    )
    for batch in batches:
        for uri, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            for rows in _read_file(uri, content):
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _open_archive(uri: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    fs, path = _resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_stream(path, compression=None), 2**20)


def _read_file(uri: str, content: pa.BinaryScalar) -> Iterator[list[tuple]]:
    rows, buffered_bytes = [], 0
    with _open_archive(uri, content) as source:
        for record in read_archive(source):
            rows.append((uri, *record))
            buffered_bytes += len(record.payload or b"") + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield rows
                rows, buffered_bytes = [], 0
    yield rows

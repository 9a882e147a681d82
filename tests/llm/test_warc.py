import hashlib
import io
import struct

import pyarrow as pa
import pytest
import zstandard

from tablewarden.llm.warc import build_page_index, read_archives, write_archives
from tablewarden.llm.warc_format import format_record, read_archive, write_archive
from tests.llm.corpora import generate_text, table
from tests.support import to_multiset, collect_rows

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2024-01-02T03:04:05Z",
    "WARC-Target-URI": "https://example.org/",
}
RECORD = format_record(HEADERS, b"hello")
BLOCKS = [
    b"",
    b"\r\n\r\n",
    b"\0" * 500_000,
    *(generate_text(n, 200).encode() for n in range(300)),
]


def build_archive(records):
    sink = io.BytesIO()
    write_archive(records, sink)
    return sink.getvalue()


def read(data):
    return list(read_archive(io.BytesIO(data)))


def test_record_frames_require_leading_dictionary():
    data = build_archive(format_record(HEADERS, block) for block in BLOCKS)
    records = read(data)
    assert [record.payload for record in records] == BLOCKS
    assert struct.unpack("<II", data[:8]) == (0x184D2A5D, records[0].offset - 8)
    last_frame = data[records[-1].offset :]
    assert read(last_frame)[0].error
    assert read(data[: records[0].offset] + last_frame)[0].payload == BLOCKS[-1]


def test_reads_uncompressed_dictionary_skippable_frames_and_folded_headers():
    samples = [format_record(HEADERS, block) for block in BLOCKS[3:]]
    dictionary = zstandard.train_dictionary(4096, samples)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress
    data = struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    data += struct.pack("<II", 0x184D2A50, 2) + b"xx"
    (record,) = read(
        data + compress(format_record({**HEADERS, "Note": "a\r\n  b"}, b"hello"))
    )
    assert (record.headers["note"], record.payload) == ("a b", b"hello")


# These records are intentionally malformed.
@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (RECORD.replace(b"WARC/1.1", b"WARC/9"), "version"),
        (RECORD.replace(b"Length: 5", b"Length: 4"), "Content-Length doesn't match"),
        (RECORD.replace(b"Length: 5", b"Length: -5"), "no number"),
        (RECORD.replace(b"WARC-Date", b"Date"), "missing header: warc-date"),
        (RECORD.replace(b"2024-01-02T", b"Tuesday "), "WARC-Date"),
        (RECORD.replace(b"WARC-Type: ", b""), "no name"),
        (RECORD + RECORD, "Content-Length doesn't match"),
        (
            format_record({**HEADERS, "WARC-Payload-Digest": "sha1:" + "A" * 32}, b"x"),
            "Digest",
        ),
        (format_record({**HEADERS, "WARC-Block-Digest": "sha1:é"}, b"x"), "Base32"),
    ],
)
def test_reports_malformed_record_and_continues(damaged, complaint):
    malformed, valid = read(build_archive([damaged, RECORD]))
    assert (
        complaint in malformed.error
        and malformed.payload is None
        and valid.payload == b"hello"
    )


def test_reports_corrupt_and_truncated_frames():
    frame = build_archive([RECORD])
    corrupt, valid = read(frame[:-1] + bytes([frame[-1] ^ 1]) + frame)
    assert "checksum" in corrupt.error and not valid.error
    for length in range(1, len(frame)):
        assert [bool(record.error) for record in read(frame + frame[:length])] == [
            False,
            True,
        ]
    assert read(b"") == [] and read(b"not an archive")[0].error


def test_pages_round_trip_with_revisits_resolved(large_scale_spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    huge = generate_text(1, 800_000)
    pages = [
        (1, "https://example.org/a b\r\nWARC-Type: x", large, 9),
        (9, None, large, None),
        (9, None, large, None),
        (None, "", large, 9),
        (2, "https://example.org/ü", small, None),
        (3, "https://example.org/", small, None),
        (4, "https://example.org/", None, None),
        (4, "https://example.org/", huge, None),
    ]
    schema = {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "text": pa.int64(),
    }
    pages_df = table(large_scale_spark, pages, **schema).repartition(3)
    output_dir = f"{tmp_path}/a b ü"
    write_archives(pages_df, output_dir)
    records_df = read_archives(large_scale_spark, output_dir)

    payloads = [
        (page_id, (html or "").encode(), refers_to)
        for page_id, _, html, refers_to in pages
    ]
    assert to_multiset(build_page_index(records_df)) == to_multiset(
        (
            page_id,
            len(data),
            hashlib.sha1(data).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, data, refers_to in payloads
    )
    assert to_multiset(records_df.select("payload")) == to_multiset(
        (b"" if refers_to else data,) for _, data, refers_to in payloads
    )
    target_uris = collect_rows(
        records_df.select(records_df["headers"]["warc-target-uri"])
    )
    assert ("https://example.org/a%20b%0D%0AWARC-Type:%20x",) in target_uris
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_page_index_fails_on_truncated_archive(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(build_archive([RECORD])[:-3])
    with pytest.raises(Exception, match="ends within a frame"):
        build_page_index(read_archives(spark, str(tmp_path)))


def test_reads_archives_from_hadoop_filesystem(spark, tmp_path):
    rows = [(page_id, None, generate_text(page_id, 50)) for page_id in range(20)]
    pages_df = table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    write_archives(pages_df, str(tmp_path))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawl.link./warc", tmp_path.as_uri()
    )
    payloads_df = read_archives(spark, "viewfs://crawl/warc").select("payload", "error")
    assert to_multiset(payloads_df) == to_multiset(
        (html.encode(), None) for _, _, html in rows
    )

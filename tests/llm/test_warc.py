"""Tests that pages round-trip through an archive and that its files are standard WARC."""

import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException

from tests.frames import create_df, collect_sorted_rows
from tests.llm.corpora import generate_text, with_conflicting_columns
from ullage.llm.corpus import CORPUS_SCHEMAS
from ullage.llm.warc import MAX_GAP_BYTES, MAX_READ_BYTES, WarcArchive, coalesce_ranges

# Synthetic pages with expected revisit targets. One URL and one payload mimic record headers.
PAGES = [
    *((n, f"http://example.com/{n}", "é" * 500, 299) for n in range(299)),
    *[(299, "http://example.com/299", "é" * 500, None)] * 2,
    (None, "http://example.com/none", "é" * 500, 299),
    *((n, "http://example.com/short", "a" * 999, None) for n in (300, 301)),
    (302, None, None, None),
    (303, "http://example.com/ü ß\r\n\r\nWARC-Type: revisit", "", None),
    (
        -304,
        "http://example.com/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00",
        None,
    ),
    (305, "http://example.com/long", generate_text(1, 800_000), None),
]


@pytest.fixture(scope="module")
def folder(either, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an [odd] name%20"
    pages_df = create_df(either, CORPUS_SCHEMAS["pages"], [page[:3] for page in PAGES])
    WarcArchive(either, str(archive_dir)).write(
        with_conflicting_columns(pages_df), max_file_bytes=20_000
    )
    return archive_dir


def test_records_round_trip_with_revisits_referring_to_max_page_id(spark, folder):
    archive = WarcArchive(spark, str(folder))
    expected = []
    for page_id, url, html, refers_to in PAGES:
        payload = (html or "").encode()
        content = (
            ("revisit", refers_to, None) if refers_to else ("response", None, payload)
        )
        expected.append(
            (page_id, url, len(payload), hashlib.sha1(payload).hexdigest(), *content)
        )
    assert sorted(
        collect_sorted_rows(archive.read(archive.index())), key=str
    ) == sorted(expected, key=str)


def test_read_pages_returns_selected_html_and_resolves_revisits(spark, folder):
    archive = WarcArchive(spark, str(folder))
    selected_df = archive.read_pages(
        archive.index().where("page_id IN (-304, 7, 8, 302)")
    )
    expected = [
        (n, url, html or "") for n, url, html, _ in PAGES if n in (-304, 7, 8, 302)
    ]
    assert collect_sorted_rows(selected_df) == sorted(expected)


def test_files_are_sequences_of_standard_warc_records(folder):
    headers = []
    files = list(folder.glob("records/*.warc.gz"))
    for remaining in (gzip.decompress(file.read_bytes()) for file in files):
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            assert header.startswith(b"WARC/1.1\r\n")
            headers.append(dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode())))
            length = int(headers[-1]["Content-Length"])
            assert remaining[length : length + 4] == b"\r\n\r\n"
            remaining = remaining[length + 4 :]
    assert len(files) > 5 and len(headers) == len(PAGES)
    [target_id] = {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    }
    assert {h["WARC-Page-ID"] for h in headers if h["WARC-Record-ID"] == target_id} == {
        "299"
    }


def test_corrupt_record_raises_and_unindexed_file_is_ignored(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(
        create_df(spark, CORPUS_SCHEMAS["pages"], [(1, None, generate_text(1, 500))])
    )
    [file] = tmp_path.glob("records/*.warc.gz")
    # Both files are corrupted on purpose.
    file.with_name("torn.warc.gz").write_bytes(file.read_bytes()[:99])
    assert collect_sorted_rows(archive.read(archive.index()), "page_id") == [(1,)]
    file.write_bytes(file.read_bytes()[:-9] + bytes(9))
    with pytest.raises(PythonException):
        archive.read(archive.index()).collect()


def test_coalesces_nearby_ranges_up_to_max_read_size():
    range_groups = [
        [("a", 0, 10), ("a", 10, 10), ("a", 10, 10), ("a", 20 + MAX_GAP_BYTES, 10)],
        [("a", 31 + 2 * MAX_GAP_BYTES, 10)],
        [("b", 0, MAX_READ_BYTES - 1), ("b", MAX_READ_BYTES - 1, 1)],
        [("b", MAX_READ_BYTES, 3 * MAX_READ_BYTES)],
    ]
    expected = [
        [dict(zip(("file", "offset", "length"), byte_range)) for byte_range in group]
        for group in range_groups
    ]
    assert list(coalesce_ranges(sum(expected, []))) == expected

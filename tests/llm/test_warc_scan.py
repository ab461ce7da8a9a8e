"""Tests for indexing WARC files from an external crawler. The crawl data is synthetic."""

import base64
import gzip
import hashlib
from itertools import accumulate

import pytest

from tests.frames import create_df, collect_sorted_rows
from tests.llm.corpora import generate_text
from ullage.llm.corpus import CORPUS_SCHEMAS
from ullage.llm.warc import WarcArchive

pytestmark = pytest.mark.side_by_side

HTTP_HEADER = b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n\r\n"
PAGE = generate_text(1, 3000).encode()
PAGE_SHA1 = hashlib.sha1(PAGE)


def _make_gzip_member(record_type, url_path, block, *fields, level=6):
    if block.startswith(HTTP_HEADER):
        fields = (*fields, "Content-Type: application/http;msgtype=response")
    header = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        f"WARC-Target-URI: <http://example.com/{url_path}>",
    ]
    header = "\r\n".join([*header, *fields, f"Content-Length: {len(block)}"])
    return gzip.compress(b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block), level)


NESTED_MEMBERS = _make_gzip_member("response", "nested", HTTP_HEADER + b"inside") * 30
MEMBERS = [
    _make_gzip_member("warcinfo", "", b"software: none"),
    _make_gzip_member("request", "a", b"GET /a HTTP/1.1\r\n\r\n"),
    _make_gzip_member(
        "response",
        "a",
        HTTP_HEADER + PAGE,
        f"WARC-Payload-Digest: sha1:{PAGE_SHA1.hexdigest()}",
    ),
    _make_gzip_member("response", "b", HTTP_HEADER + NESTED_MEMBERS, level=0),
    _make_gzip_member("response", "c", b"caf\xe9 without HTTP"),
    *(
        _make_gzip_member(
            "revisit", url_path, HTTP_HEADER, f"WARC-Payload-Digest: sha1:{digest}"
        )
        for url_path, digest in [
            ("d", base64.b32encode(PAGE_SHA1.digest()).decode()),
            ("e", "A" * 32),
        ]
    ),
]


@pytest.mark.parametrize(
    "stretch_bytes", [len(MEMBERS[0]) + len(MEMBERS[1]) + 1, 2**20]
)
def test_indexes_each_page_once_regardless_of_split_boundaries(
    spark, tmp_path, stretch_bytes
):
    archive = _create_archive(
        spark, tmp_path, {"day 1/x.warc.gz": b"".join(MEMBERS), "empty.warc.gz": b""}
    )
    archive.build_index(stretch_bytes)

    byte_ranges = list(zip(accumulate(map(len, MEMBERS), initial=0), map(len, MEMBERS)))
    assert collect_sorted_rows(archive.index(), "offset", "length") == byte_ranges[2:]
    payloads = [PAGE, NESTED_MEMBERS, b"caf\xe9 without HTTP", None, None]
    urls = [f"http://example.com/{url_path}" for url_path in "abcde"]
    assert collect_sorted_rows(archive.read(archive.index()), "url", "payload") == list(
        zip(urls, payloads)
    )
    html_by_url = dict(
        collect_sorted_rows(archive.read_pages(archive.index()), "url", "html")
    )
    assert [html_by_url[url] for url in urls[2:]] == [
        "caf� without HTTP",
        PAGE.decode(),
        None,
    ]


def test_scanned_index_matches_written_index(spark, tmp_path):
    pages = [
        (n, f"http://example.com/{n}", generate_text(n % 20, n % 20 * 30))
        for n in range(-5, 60)
    ]
    written = WarcArchive(spark, str(tmp_path / "written"))
    written.write(create_df(spark, CORPUS_SCHEMAS["pages"], pages))
    scanned = WarcArchive(
        spark, str(tmp_path / "scanned"), str(tmp_path / "written/records")
    )
    scanned.build_index(stretch_bytes=3000)
    assert collect_sorted_rows(scanned.index()) == collect_sorted_rows(written.index())


def test_error_lists_corrupt_files(spark, tmp_path):
    valid_bytes = b"".join(MEMBERS)
    # All but the first file are corrupted on purpose.
    files = {
        "good": valid_bytes,
        "holed": valid_bytes[:1000] + valid_bytes[1001:],
        "merged": gzip.compress(gzip.decompress(valid_bytes)),
        "torn": valid_bytes[:-1],
    }
    archive = _create_archive(
        spark, tmp_path, {f"{name}.warc.gz": data for name, data in files.items()}
    )
    with pytest.raises(
        ValueError, match=": holed.warc.gz, merged.warc.gz, torn.warc.gz$"
    ):
        archive.build_index()


def test_directory_without_warc_files_has_empty_index(spark, tmp_path):
    archive = _create_archive(spark, tmp_path, {"notes.txt": b"none yet"})
    archive.build_index()
    assert collect_sorted_rows(archive.read_pages(archive.index())) == []


def _create_archive(spark, base_dir, files):
    crawl_dir = base_dir / "a [crawl]%20"
    for name, data in files.items():
        (crawl_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (crawl_dir / name).write_bytes(data)
    return WarcArchive(spark, str(base_dir / "archive"), str(crawl_dir))

"""Encode and decode pages as WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import gzip
import hashlib
import re
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"

# The standard WARC profile for a revisit whose payload is identical to another record's.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record. Revisits have no ``payload``, only the original's size and hex SHA-1 digest."""

    page_id: int | None
    payload_bytes: int | None
    payload_digest: str | None
    record_type: str
    refers_to: int | None
    payload: bytes | None


def encode_record(record: Record, url: str | None, date: str) -> bytes:
    """Serialize and gzip a record. Page IDs use two extension fields, as the standard allows."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (record.payload_bytes, record.payload or b"")
    )
    digest = base64.b32encode(bytes.fromhex(record.payload_digest)).decode()
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": record.page_id,
    }
    if record.record_type == REVISIT:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD
        fields["WARC-Refers-To"] = _record_id(record.refers_to, record.payload_digest)
        fields["WARC-Refers-To-Page-ID"] = record.refers_to
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{key}: {value}" for key, value in fields.items() if value is not None),
    ]
    raw_record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    return gzip.compress(raw_record, compresslevel=3, mtime=0)


def decode_record(member: bytes | memoryview) -> Record:
    """Decompress and parse a record, raising ``ValueError`` on a length or digest mismatch."""
    record = parse_record(gzip.decompress(member))
    if record.payload is not None and _sha1(record.payload) != record.payload_digest:
        raise ValueError(f"a record does not match its digest {record.payload_digest}")
    return record


def parse_record(raw_record: bytes) -> Record:
    """Parse an uncompressed record of any type from any writer, raising on a length mismatch.

    The payload is the undecoded HTTP body, or the entire block for non-HTTP records. The digest is
    the SHA-1 declared in the header, and is computed only if none is declared.
    """
    header, _, rest = raw_record.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    length = _parse_int_field(fields, "content-length")
    if length is None or rest[length:] != _BLANK_LINE:
        raise ValueError(
            f"record {fields.get('warc-record-id')} does not have its stated length"
        )
    http_header, payload = b"", rest[:length]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)

    page_id = _parse_int_field(fields, "warc-page-id")
    record_type = fields.get("warc-type", "")
    digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
    if record_type == REVISIT:
        size = _parse_int_field(_parse_header_fields(http_header), "content-length")
        return Record(
            page_id,
            size,
            digest,
            record_type,
            _parse_int_field(fields, "warc-refers-to-page-id"),
            None,
        )
    return Record(
        page_id, len(payload), digest or _sha1(payload), record_type, None, payload
    )


def parse_target_url(raw_record: bytes) -> str | None:
    """Return the target URI of an uncompressed record, stripping any WARC 1.0 angle brackets."""
    url = _parse_header_fields(raw_record[: raw_record.find(_BLANK_LINE)]).get(
        "warc-target-uri"
    )
    return url[1:-1] if url and url.startswith("<") and url.endswith(">") else url


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    return (
        int(fields[name])
        if re.fullmatch("-?[0-9]{1,19}", fields.get(name, ""))
        else None
    )


def _sha1(payload: bytes) -> str:
    return hashlib.sha1(payload).hexdigest()


def _parse_sha1_digest(value: str) -> str | None:
    match = re.fullmatch("sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", value.lower())
    return match and (match[2] or base64.b32decode(match[1], casefold=True).hex())

"""Metadata and plain-text records derived from the responses of a web archive.

Every response gives two records that refer to it: one of its metadata, with the headers that the server sent,
and one of its text, where it has any. Both keep the response's address, date and digests, so they can be traced back and
verified without the archive itself. Damaged records give what can still be read of them.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.page_text import blocks, parse

COLUMNS = [
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "date",
    "source_digest",
    "source_block_digest",
    "source_headers",
    "block_digest",
    "block",
    "record",
    "payload_check",
]
CHARSET = re.compile(rb"charset=[\"']?([\w-]+)", re.I)
HEAD_END = re.compile(rb"\r?\n\r?\n")
CHUNK = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
MARKUP_TYPE = re.compile(r"text/html|application/xhtml\+xml")
TEXT_TYPE = re.compile(r"text/.*|application/(?:.*\+)?(?:xml|json)|application/(?:x-)?javascript")


def split_head(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, fields by lower-case name, and what follows the empty line."""
    end = HEAD_END.search(data)
    head, body = (data[: end.start()], data[end.end() :]) if end else (data, b"")
    first, *lines = re.split("\r?\n", head.decode("utf-8", "replace"))
    fields: dict[str, str] = {}
    name = None
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return first, fields, body


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def check_digest(stated: str | None, *payloads: bytes) -> str:
    """Whether one of the payloads has the stated digest: matches, differs, not stated, or unknown algorithm."""
    if not stated:
        return "not stated"
    algorithm, _, value = stated.partition(":")
    algorithm = algorithm.strip().lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha384", "sha512"):
        return "unknown algorithm"
    for payload in payloads:
        found = hashlib.new(algorithm, payload)
        if value.strip().lower().rstrip("=") in (found.hexdigest(), b32encode(found.digest()).decode().lower().rstrip("=")):
            return "matches"
    return "differs"


def without_chunks(data: bytes) -> bytes:
    """The payload of a chunked transfer, cut short or not; data that isn't chunked stays as it is."""
    found, at = [], 0
    while at < len(data):
        size = CHUNK.match(data, at)
        if not size:
            if not found or b"\n" in data[at:].lstrip(b"\r\n"):
                return data
            break  # cut within the line of a size
        at = size.end() + int(size[1], 16)
        if at == size.end():
            break
        found.append(data[size.end() : at])
    return b"".join(found)


def inflated(data: bytes) -> bytes:
    """Decompressed gzip or deflate data, up to where it is damaged; other data stays as it is."""
    for bits in (47, -15):  # with a header of either kind, or without any
        found, rest = [], data
        try:
            while rest:
                member = zlib.decompressobj(bits)
                found.append(member.decompress(rest[:1024]))
                for start in range(1024, len(rest), 1024):
                    if member.eof:
                        break
                    found.append(member.decompress(rest[start : start + 1024]))
                else:
                    start = len(rest)
                rest = member.unused_data + rest[start:] if member.eof else b""
        except zlib.error:
            pass
        if any(found):
            return b"".join(found)
    return data


def decoded_payload(payload: bytes, encodings: str) -> bytes | None:
    """The payload without its content encodings, last one first; None if one of them can't be undone."""
    for encoding in reversed([e.strip().lower() for e in encodings.split(",") if e.strip()]):
        if encoding in ("gzip", "x-gzip", "deflate"):
            payload = inflated(payload)
        elif encoding != "identity":
            try:
                payload.decode()  # crawlers may keep the header of an encoding that they have undone
            except UnicodeDecodeError:
                return None
    return payload


def plain_text(payload: bytes, content_type: str) -> str | None:
    """Text of a page or of another text file; None for other types. Without a type, data without zero bytes counts as a page."""
    kind = content_type.partition(";")[0].strip().lower()
    if not (TEXT_TYPE.fullmatch(kind) or MARKUP_TYPE.fullmatch(kind) or not kind and b"\0" not in payload):
        return None
    named = CHARSET.search(content_type.encode()) or CHARSET.search(payload[:1024])
    try:
        text = payload.decode(named[1].decode() if named else "utf-8", "replace")
    except (LookupError, ValueError):
        text = payload.decode("utf-8", "replace")
    return "\n".join(blocks(parse(text))) if not kind or MARKUP_TYPE.fullmatch(kind) else text


def derived_record(kind: str, source: dict[str, str], content_type: str, block: str, headers: str, check: str) -> tuple:
    """One row of COLUMNS. The id follows from the source's id, or else its address and digest, so a repeated run gives the same."""
    refers_to = source.get("warc-record-id", "")
    known_by = refers_to or source.get("warc-target-uri", "") + source["warc-block-digest"]
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + known_by)}>"
    data = block.encode("utf-8", "replace")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": source.get("warc-target-uri"),
        "WARC-Date": source.get("warc-date"),
        "WARC-Block-Digest": digest(data),
        "Content-Type": content_type,
        "Content-Length": str(len(data)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return (
        kind,
        record_id,
        refers_to,
        source.get("warc-target-uri"),
        source.get("warc-date"),
        source["warc-payload-digest"],
        source["warc-block-digest"],
        headers,
        fields["WARC-Block-Digest"],
        block,
        f"WARC/1.1\r\n{head}\r\n{data.decode()}\r\n\r\n",
        check,
    )


def derive(record: bytes) -> list[tuple]:
    """The metadata record of a response and, if it is text, the conversion record; nothing for other records.

    Digests that the record doesn't state are computed. A stated payload digest may cover the payload as sent or without
    its transfer encoding; payload_check tells whether it does.
    """
    _, source, content = split_head(record)
    if source.get("warc-type", "").lower() != "response":
        return []
    length = source.get("content-length", "")
    content = content[: int(length)] if re.fullmatch("[0-9]{1,18}", length) else content.removesuffix(b"\r\n\r\n")
    status, headers, payload = split_head(content)
    sent = content[: len(content) - len(payload)].rstrip(b"\r\n").decode("utf-8", "replace")
    whole = without_chunks(payload) if "chunked" in headers.get("transfer-encoding", "").lower() else payload
    check = check_digest(source.get("warc-payload-digest"), payload, whole)
    stated = source.setdefault("warc-payload-digest", digest(payload))
    source.setdefault("warc-block-digest", digest(content))
    facts = {"http-status": (status.split(" ") + [""])[1], "payload-digest": stated, "block-digest": source["warc-block-digest"], "payload-length": str(len(payload))}
    described = "".join(f"{k}: {v}\r\n" for k, v in (facts | {f"http-header-{k}": v for k, v in headers.items()}).items())
    derived = [derived_record("metadata", source, "application/warc-fields", described, sent, check)]
    page = decoded_payload(whole, headers.get("content-encoding", ""))
    text = None if page is None else plain_text(page, headers.get("content-type", ""))
    if text is not None:
        derived.append(derived_record("conversion", source, "text/plain", text, sent, check))
    return derived


def derive_records(archive: DataFrame, id_col: str, record_col: str = "record") -> DataFrame:
    """Two rows for each response of an archive: its metadata and its plain text. Images and other data have only the first.

    record_col holds whole records as bytes. Returns id_col, the source's fields, the
    new block and the new record as text, ready to be written. Null records and those of other types give no
    row; repeated ones give theirs again. Other columns aren't returned.
    """
    rows = archive.select(id_col, record_col)
    schema = f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, " + ", ".join(f"{c} string" for c in COLUMNS)

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [(i, row) for i, data in enumerate(part.column(1).to_pylist()) if data for row in derive(data)]
                ids = part.column(0).take(pa.array([i for i, _ in found], pa.int64()))
                columns = [pa.array([row[k] for _, row in found], pa.string()) for k in range(len(COLUMNS))]
                yield pa.RecordBatch.from_arrays([ids, *columns], names=[id_col, *COLUMNS])

    return rows.mapInArrow(run, schema)


def write_archive(derived: DataFrame, folder: str) -> None:
    """Write derived records as gzip-compressed WARC files, one for each partition."""
    text = F.expr("substring(record, 1, length(record) - 1)").alias("value")  # the writer adds the last line feed
    derived.select(text).write.option("compression", "gzip").option("lineSep", "\n").text(folder)

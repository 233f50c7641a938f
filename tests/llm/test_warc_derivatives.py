"""The archive's records are made up for the test."""

import gzip
import hashlib
import re
import zlib
from pathlib import Path

from rosterlens.llm import warc_derivatives as warc

PAYLOAD = "<html><body><h1>Title</h1><p>Grüße &amp; more</body></html>".encode()


def response(payload, stated=None):
    http = b"HTTP/1.1 404 Not Found\r\nContent-Type: text/html; charset=utf-8\r\nX-A: 1\r\nX-A: 2\r\n\r\n" + payload
    head = (
        "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\n"
        f"WARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Payload-Digest: {stated or warc.digest(payload)}\r\nContent-Length: {len(http)}\r\n\r\n"
    )
    return head.encode() + http + b"\r\n\r\n"


def test_records_refer_to_their_source(spark, tmp_path):
    request = response(b"").replace(b"response", b"request")
    archive = spark.createDataFrame([(1, response(PAYLOAD)), (2, request), (3, None)], "id long, record binary")
    derived = warc.derive_records(archive, "id")
    rows = {r.warc_type: r for r in derived.collect()}
    assert set(rows) == {"metadata", "conversion"} and {r.id for r in rows.values()} == {1}
    for r in rows.values():
        assert (r.refers_to, r.target_uri, r.date) == ("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z")
        assert r.source_digest == warc.digest(PAYLOAD) and "X-A: 2" in r.source_headers
        _, fields, rest = warc.split_head(r.record.encode())
        block = rest[: int(fields["content-length"])]
        assert rest == block + b"\r\n\r\n" and fields["warc-block-digest"] == warc.digest(block) == r.block_digest
    assert rows["conversion"].block == "Title\nGrüße & more"
    assert "http-status: 404" in rows["metadata"].block and "http-header-x-a: 1, 2" in rows["metadata"].block
    warc.write_archive(derived.coalesce(1), str(tmp_path / "out"))
    written = b"".join(gzip.open(p).read() for p in Path(tmp_path / "out").glob("*.gz")).decode()
    assert written == "".join(r.record for r in derived.collect())


def test_digests_are_computed_where_none_is_stated():
    record = response(PAYLOAD).replace(b"WARC-Payload-Digest", b"X-Other")
    block = warc.split_head(record)[2][:-4]
    for row in warc.derive(record):
        assert row[5:7] == (warc.digest(PAYLOAD), warc.digest(block))
    assert f"payload-digest: {warc.digest(PAYLOAD)}" in warc.derive(record)[0][9]


def test_the_text_has_menus_and_footers_too():
    page = b"<nav>Home</nav><div class='content has-sidebar'><p>Text</div><form>Search</form><footer>Imprint</footer>"
    assert warc.derive(response(page))[1][9] == "Home\nText\nSearch\nImprint"


def answer(headers, payload, stated=None):
    """A response with these HTTP headers."""
    http = b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n\r\n" + payload
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\nContent-Length: {len(http)}\r\n"
    return (head + (f"WARC-Payload-Digest: {stated}\r\n" if stated else "") + "\r\n").encode() + http + b"\r\n\r\n"


def checks_and_text(record):
    rows = warc.derive(record)
    return {r[-1] for r in rows}, rows[1][9] if len(rows) > 1 else None


def test_a_wrong_digest_is_reported():
    assert checks_and_text(response(PAYLOAD, "sha1:AAAA")) == ({"differs"}, "Title\nGrüße & more")
    assert checks_and_text(response(PAYLOAD, "sha256:" + hashlib.sha256(PAYLOAD).hexdigest()))[0] == {"matches"}
    assert checks_and_text(response(PAYLOAD, "crc:1"))[0] == {"unknown algorithm"}


def test_chunked_and_compressed_pages_are_read():
    html = b"Content-Type: text/html"
    chunks = b"".join(b"%x;a=b\r\n%s\r\n" % (len(c), c) for c in (PAYLOAD[:7], PAYLOAD[7:])) + b"0\r\n\r\n"
    text = "Title\nGrüße & more"
    chunked = html + b"\r\nTransfer-Encoding: chunked"
    for payload in (chunks, chunks[:-5], PAYLOAD):
        for stated in (warc.digest(PAYLOAD), warc.digest(payload)):
            assert checks_and_text(answer(chunked, payload, stated)) == ({"matches"}, text)
    packed = gzip.compress(PAYLOAD[:20]) + gzip.compress(PAYLOAD[20:])
    raw = zlib.compress(PAYLOAD)[2:-4]
    for name, payload in ((b"gzip", packed), (b"gzip", PAYLOAD), (b"deflate", zlib.compress(PAYLOAD)), (b"deflate", raw), (b"br", PAYLOAD)):
        assert checks_and_text(answer(html + b"\r\nContent-Encoding: " + name, payload)) == ({"not stated"}, text)
    long = b"<p>" + b" ".join(b"%d" % (i * i) for i in range(20_000))
    cut = checks_and_text(answer(html + b"\r\nContent-Encoding: gzip", gzip.compress(long)[:30_000]))[1]
    assert len(cut) > 10_000 and long.decode()[3:].startswith(cut)
    whole = checks_and_text(answer(html + b"\r\nContent-Encoding: gzip", gzip.compress(long) + gzip.compress(b" end")))[1]
    assert whole == long.decode()[3:] + " end"


def test_only_text_is_converted():
    image = b"\x89PNG\r\n\x1a\n\0\xff"
    assert checks_and_text(answer(b"Content-Type: image/png", image))[1] is None
    assert checks_and_text(answer(b"X: y", image))[1] is None
    assert checks_and_text(answer(b"Content-Type: text/html\r\nContent-Encoding: br", b"\x8b\xff\xfe"))[1] is None
    assert checks_and_text(answer(b"Content-Type: text/plain", b"a < b\n  c"))[1] == "a < b\n  c"


def test_damaged_records_stop_nothing():
    record = response(PAYLOAD)
    for cut in range(0, len(record), 7):
        assert len(warc.derive(record[:cut])) <= 2
    assert checks_and_text(re.sub(rb"Content-Length: \d+", b"Content-Length: many", record))[1] == "Title\nGrüße & more"
    assert checks_and_text(record.replace(b"\r\n", b"\n"))[1] == "Title\nGrüße & more"
    for charset in (b"undefined", b"base64", b"none-such"):
        assert checks_and_text(answer(b"Content-Type: text/html; charset=" + charset, PAYLOAD))[1] == "Title\nGrüße & more"


def test_no_records(spark):
    assert warc.derive_records(spark.createDataFrame([], "id long, record binary"), "id").collect() == []

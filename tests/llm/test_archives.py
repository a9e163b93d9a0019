"""ARC archives built by hand, converted to WARC and read back."""

import gzip

import pytest

from rowhouse.llm import archive_format, archives

V1 = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version: bytes, *records: tuple[bytes, bytes]) -> bytes:
    head = b"filedesc://a.arc 192.0.2.1 20080102030405 text/plain %d\n%s\n" % (len(version), version)
    return head + b"".join(b"%s %d\n%s\n" % (line, len(block), block) for line, block in records)


def page(number: int, payload: bytes) -> bytes:
    return b"HTTP/1.0 200 OK\r\nX-Number: %d\r\n\r\n%s" % (number, payload)


OLD = b"http://a.example/ 192.0.2.1 19970101120000 text/html"
NEW = b"http://b.example/a b 192.0.2.1 20010203 text/html; charset=utf-8 200 - - 0 a.arc"


def test_header_lines_of_both_versions():
    new = archive_format.header_fields(NEW + b" 12", archive_format.ARC_FIELDS[b"2"])
    assert (new["url"], new["type"], new["result"], new["length"]) == ("http://b.example/a b", "text/html; charset=utf-8", "200", "12")
    assert archive_format.warc_date(new["date"]) == "2001-02-03T00:00:00Z"
    old = archive_format.header_fields(OLD + b" 3", archive_format.ARC_FIELDS[b"1"])
    assert (old["ip"], archive_format.warc_date(old["date"])) == ("192.0.2.1", "1997-01-01T12:00:00Z")
    with pytest.raises(ValueError):
        archive_format.header_fields(b"<p>no header</p>", archive_format.ARC_FIELDS[b"1"])


@pytest.fixture
def converted(spark, tmp_path):
    """Two archives: equal payloads across them, empty ones, raw bytes, no HTTP head, and a cut block."""
    source = tmp_path / "arc"
    source.mkdir()
    binary = b"\r\n\r\n\xff\x00WARC/1.1\r\n"
    first = arc(V1, (OLD, page(9, b"same")), (OLD, page(2, b"")), (OLD, page(3, binary)), (b"dns:a.example 192.0.2.1 1997010112 text/dns", b"a 1"))
    second = arc(V2, (NEW, page(4, b"same")), (NEW, page(5, b"same")), (NEW, page(6, b"")), (NEW, page(7, b"cut off")))
    (source / "one.arc").write_bytes(first)
    (source / "two.arc.gz").write_bytes(gzip.compress(second[:-5]))
    archives.convert_archives(spark, str(source), str(tmp_path / "warc"), number_header="X-Number")
    return archives.warc_rows(spark, str(tmp_path / "warc"), ["X-Number"]), binary


def test_equal_payloads_are_stored_once(converted):
    records, binary = converted
    found = {int(r.http[0]): r for r in archives.captures(records).collect()}
    assert {n: r.type for n, r in found.items()} == {
        2: "response", 3: "response", 4: "response", 5: "revisit", 6: "revisit", 7: "response", 9: "revisit"
    }
    assert [found[n].first_http[0] for n in (5, 6, 9)] == ["4", "2", "4"]
    assert found[9].payload_bytes == 4 and found[9].payload_sha1 == archive_format.sha1_base32(b"same")
    assert found[3].payload_sha1 == archive_format.sha1_base32(binary)
    assert found[7].payload_bytes == len(b"cut")


def test_every_record_gets_an_id_and_a_type(converted):
    rows = converted[0].collect()
    assert len({row.id for row in rows}) == len(rows) == 10
    assert sorted(row.type for row in rows if row.type not in ("response", "revisit")) == ["resource", "warcinfo", "warcinfo"]
    revisits = [row for row in rows if row.type == "revisit"]
    assert all(row.stored_bytes == 0 and row.refers_to in {r.id for r in rows} for row in revisits)


def test_small_payloads_can_stay(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(arc(V1, (OLD, page(1, b"ab")), (OLD, page(2, b"ab"))))
    archives.convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), min_payload=3)
    assert [r.type for r in archives.captures(archives.warc_rows(spark, str(tmp_path / "warc"))).collect()] == ["response"] * 2


def test_long_archives_are_divided(monkeypatch):
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", 10)
    assert list(archives.volumes([b"1234", b"5678", b"x" * 30, b"9"], first=b"#", end=b"|")) == [b"#1234|5678", b"#" + b"x" * 30, b"#9"]

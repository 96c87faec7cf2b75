"""Round trips through packages, and ZIP directories that another library wrote."""

import io
import zipfile

import pytest

from zonecast.llm import warc_packages as wp


@pytest.mark.parametrize("limit", [None, 0])
def test_members_of_zip_and_zip64_files(monkeypatch, limit):
    if limit is not None:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", limit)
    out = io.BytesIO(b"some bytes before the package")
    out.seek(0, io.SEEK_END)
    with zipfile.ZipFile(out, "a") as z:
        z.writestr("a.txt", b"first")
        z.writestr("b.txt", b"packed" * 99, zipfile.ZIP_DEFLATED)
        z.writestr("é/c.txt", b"")
        z.writestr("d.txt", b"PK\x05\x06" * 9)
        z.comment = b"a comment with PK\x05\x06 in it, and more than a record's length of text"
    members = wp.stored_members(out, len(out.getvalue()))
    assert {n: out.getvalue()[m.start : m.start + m.size] for n, m in members.items()} == {"a.txt": b"first", "é/c.txt": b"", "d.txt": b"PK\x05\x06" * 9}


def test_no_zip_file():
    with pytest.raises(ValueError, match="not a ZIP file"):
        wp.stored_members(io.BytesIO(b"x" * 100), 100)


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wp, "PACKAGE_BYTES", 2000)
    html = {1: "<p>é\r\n\r\n</p>", 2: None, 3: "", 4: "x" * 3000, 5: "<p>é\r\n\r\n</p>", 6: "<p>é\r\n\r\n</p>", 7: "WARC/1.1\r\n\r\n"}
    pages = spark.createDataFrame([(k, None if k == 4 else f"http://a.example/{k}\n", h) for k, h in html.items()], "page_id long, url string, html string")
    packages = wp.write_packages(pages.repartition(2), str(tmp_path / "out")).cache()
    assert sum(r.n_records for r in packages.collect()) == 7
    rows = {r.key: r for r in wp.read_packages(packages).collect()}
    assert {k: r.refers_to for k, r in rows.items()} == {1: 6, 2: 3, 3: None, 4: None, 5: 6, 6: None, 7: None}
    for k, r in rows.items():
        data = (html[k] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), wp.payload_digest(data))
        assert r.payload == (None if r.refers_to else data) and r.record_type == ("revisit" if r.refers_to else "response")
    assert rows[1].url == "http://a.example/1%0A" and rows[4].url == "urn:page:4"


def test_small_payloads_are_all_kept(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    rows = wp.read_packages(wp.write_packages(pages, str(tmp_path), min_revisit_bytes=3).cache()).collect()
    assert {r.key: r.refers_to for r in rows} == {1: None, 2: None, 3: 4, 4: None}


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert wp.read_packages(wp.write_packages(pages, str(tmp_path)), payloads=False).count() == 0

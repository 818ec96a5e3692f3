"""Archive packages: written and read back, and ZIP directories of both kinds."""

import zipfile

import pyarrow as pa
import pytest

from ledgerlens.llm import web_archives
from ledgerlens.llm.web_archives import members, read_packages, stored_range, write_packages

PAGES = "page_id long, url string, html string"


def test_pages_survive_the_round_trip(spark, out_dir, monkeypatch):
    monkeypatch.setattr(web_archives, "PACKAGE_BYTES", 2000)
    long, short = "<p>é</p>\r\n\r\n" * 60, "<p>short</p>"
    rows = [(3, "http://a.example/", long), (1, "http://b.example/x y\n", long), (2, None, short), (4, "", short), (5, "u", None), (6, "u", ""),
            (None, "n", long), (7, "u", "\r\n\r\nWARC/1.1"), (8, "u", "x" * 50_000)]
    packages = write_packages(spark.createDataFrame(rows, PAGES), out_dir)
    got = {r.page_id: r for r in read_packages(packages).collect()}
    assert len(got) == len(rows) and packages.count() > 1
    for page_id, _, html in rows:
        r, whole = got[page_id], (html or "").encode()
        first = 1 if html == long and page_id != 1 else None
        assert (r.record_type, r.refers_to, r.payload_bytes) == ("revisit" if first else "response", first, len(whole))
        assert r.payload == (None if first else whole)
        assert r.payload_digest == got[first or page_id].payload_digest
    assert read_packages(write_packages(spark.createDataFrame([], PAGES), out_dir)).count() == 0


@pytest.mark.parametrize("files", [3, 66_000])
def test_zip_directories(tmp_path, files):
    """With more than 65,535 files a ZIP has a 64-bit directory."""
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as packed:
        for i in range(files):
            packed.writestr(f"f{i}", str(i))
        with packed.open(zipfile.ZipInfo("large"), "w", force_zip64=True) as member:
            member.write(b"sixty-four")
        packed.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
        packed.comment = b"PK\x05\x06 in a comment"
    with pa.OSFile(str(path)) as file:
        found = members(file)
        assert len(found) == files + 2
        for name, content in (("f2", b"2"), (f"f{files - 1}", str(files - 1).encode()), ("large", b"sixty-four")):
            start, size = stored_range(file, found[name])
            file.seek(start)
            assert file.read(size) == content
        with pytest.raises(ValueError, match="compressed"):
            stored_range(file, found["packed"])


def test_damaged_packages_are_refused(tmp_path):
    (tmp_path / "a.zip").write_bytes(b"not a package")
    with pa.OSFile(str(tmp_path / "a.zip")) as file, pytest.raises(ValueError, match="not a ZIP"):
        members(file)

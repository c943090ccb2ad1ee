"""File tree scanning on a small folder built by the test (contents are made up)."""

from __future__ import annotations

import hashlib

from quarry.sources.files import scan_files


def test_scan_files(spark, tmp_path):
    (tmp_path / "docs").mkdir()
    (tmp_path / "docs" / "a.md").write_text("# Title\nbody\n")
    (tmp_path / "img.png").write_bytes(b"\x89PNG\r\n")
    (tmp_path / "blob.dat").write_bytes(b"abc\x00def")
    (tmp_path / "keys").mkdir()
    (tmp_path / "keys" / "id_rsa").write_text("made-up key\n")
    (tmp_path / "u16.txt").write_bytes("hé".encode("utf-16"))
    (tmp_path / "big.txt").write_text("x" * (256 * 1024 + 1))
    rows = {r.path: r for r in scan_files(spark, str(tmp_path)).collect()}
    assert rows["docs/a.md"].text == "# Title\nbody\n"
    assert rows["docs/a.md"].sha256 == hashlib.sha256(b"# Title\nbody\n").hexdigest()
    assert rows["img.png"].binary and rows["img.png"].text is None
    assert rows["blob.dat"].binary and rows["blob.dat"].text is None
    key = rows["keys/id_rsa"]
    assert key.sensitive and key.sha256 is None and key.text is None
    assert rows["u16.txt"].text == "hé" and not rows["u16.txt"].binary
    assert rows["big.txt"].sha256 is None and rows["big.txt"].text is None and rows["big.txt"].size == 256 * 1024 + 1

"""Fetching and unpacking archives; a failed URL skips only itself."""

import io
import os
import zipfile

from newsloom.operators import acquire


def test_fetch_then_expand(spark, tmp_path):
    source = tmp_path / "published"
    source.mkdir()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        zf.writestr("20240101000000.gkg.csv", "line one\nline two\n")
    (source / "20240101000000.gkg.csv.zip").write_bytes(buffer.getvalue())
    urls = spark.createDataFrame(
        [(f"file://{source}/20240101000000.gkg.csv.zip",), (f"file://{source}/20240101001500.gkg.csv.zip",)],
        "gkg_url string",
    )
    target = tmp_path / "landing"
    target.mkdir()
    status = {os.path.basename(r["gkg_url"]): r for r in acquire.fetch_archives(urls, str(target)).collect()}
    assert status["20240101000000.gkg.csv.zip"]["status"] == "ok"
    assert status["20240101001500.gkg.csv.zip"]["status"].startswith("failed")
    fetched = spark.createDataFrame([(status["20240101000000.gkg.csv.zip"]["path"],)], "path string")
    unpacked = acquire.expand_archives(fetched, str(target)).collect()
    assert [r["status"] for r in unpacked] == ["ok"]
    assert (target / "20240101000000.gkg.csv").read_text() == "line one\nline two\n"
    assert not [p for p in os.listdir(target) if p.endswith(".part")]


def test_landing_keeps_feed_files_only(spark, tmp_path):
    def publish(url):
        name = url.rsplit("/", 1)[-1]
        if name.startswith("missing"):
            raise OSError("not there")
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr(name[:-4], "made up for the test\n" * 1000)
        body = buffer.getvalue()
        if name.startswith("damaged"):
            body = body[:40] + bytes(20) + body[60:]
        return io.BytesIO(body[:50] if name.startswith("cut") else body)

    names = ["20240101000000", "20240101001500", "missing", "damaged", "cut"]
    urls = spark.createDataFrame([(f"https://feed.example/{n}.gkg.csv.zip",) for n in names], "gkg_url string")
    (tmp_path / "older.zip").write_bytes(b"not from this run")
    rows = {r["gkg_url"].rsplit("/", 1)[-1].split(".")[0]: r for r in acquire.land_feed_files(urls, str(tmp_path), publish).collect()}
    assert [rows[n]["status"].split(":")[0] for n in names] == ["ok", "ok", "failed", "failed", "failed"]
    assert rows[names[0]]["bytes"] == 21_000
    assert {n for n in os.listdir(tmp_path) if not n.startswith(".")} == {f"{n}.gkg.csv" for n in names[:2]} | {"older.zip"}

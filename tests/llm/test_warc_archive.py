import base64
import gzip
from hashlib import sha1

import pytest

from tessera.llm import queries
from tessera.llm.warc_archive import read_warc, write_warc

FIELDS = "page_id long, url string, html string, digest string"
DATE = "2025-01-01T00:00:00Z"


def expected(pages, revisit_from=0):
    """Rows of (page_id, payload, type, refers_to) by plain grouping."""
    groups = {}
    for page_id, _, html, *_ in pages:
        groups.setdefault((html or "").encode(), []).append(page_id)
    found = []
    for payload, ids in groups.items():
        ids.sort(key=lambda i: (i is None, -(i or 0)))
        for k, page_id in enumerate(ids):
            revisit = k > 0 and len(payload) >= revisit_from
            found.append((page_id, len(payload), base64.b32encode(sha1(payload).digest()).decode(), "revisit" if revisit else "response", ids[0] if revisit else None))
    return sorted(found, key=str)


def read_back(spark, folder):
    rows = read_warc(spark, folder).collect()
    for row in rows:
        if row["payload"] is not None:
            assert base64.b32encode(sha1(row["payload"]).digest()).decode() == row["payload_digest"]
    number = lambda text: None if text is None else int(text)
    return sorted(((number(r["page_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], number(r["refers_to"])) for r in rows), key=str), rows


@pytest.fixture(scope="module")
def pages():
    """Made-up pages: copies, nulls, repeated rows, line ends in a URL, a long payload and a column with a clashing name."""
    rows = [(i, f"http://a.example/{i}", f"<p>page {i % 37}</p>" * (i % 5), "x") for i in range(300)]
    rows += [(None, None, None, None), (7, "http://a.example/7", "same", "x"), (7, "http://a.example/7", "same", "x"), (None, "http://b.example/é\r\nX: 1", "same", "x")]
    return [*rows, (900, "", "längere Seite\r\n\r\nWARC/1.1\r\n" * 20_000, None)]


@pytest.mark.parametrize("revisit_from, crowd", [(0, 10_000), (0, 3), (30, 3)])
def test_archive_round_trip(spark, tmp_path, pages, revisit_from, crowd):
    frame = spark.createDataFrame(pages, FIELDS).repartition(5)
    folder = str(tmp_path / "archive")
    files = write_warc(spark, frame, folder, DATE, revisit_from, shard_bytes=100_000, file_bytes=5_000, crowd=crowd).collect()
    found, rows = read_back(spark, folder)
    assert found == expected(pages, revisit_from)
    assert len({row["record_id"] for row in rows}) == len(pages)
    assert len({f["shard"] for f in files}) > 2 and max(f["part"] for f in files) > 0
    assert sum(f["records"] for f in files) == len(pages)
    names = {p.name for p in (tmp_path / "archive").iterdir() if not p.name.startswith("_")}
    assert names == {f["name"] for f in files}
    assert {p.name for p in (tmp_path / "archive").iterdir()} - names == {"_manifest"}


def test_equal_pages_give_equal_files(spark, tmp_path, pages):
    contents = []
    for k in (1, 7):
        folder = tmp_path / f"archive{k}"
        write_warc(spark, spark.createDataFrame(pages, FIELDS).repartition(k), str(folder), DATE, shard_bytes=100_000, crowd=5)
        contents.append({p.name: p.read_bytes() for p in folder.glob("*.warc.gz")})
    assert contents[0] == contents[1]


def test_a_response_record_follows_the_format(spark, tmp_path):
    write_warc(spark, spark.createDataFrame([(5, "http://a.example/x y", "<p>é</p>", None)], FIELDS), str(tmp_path / "one"), DATE)
    (file,) = (tmp_path / "one").glob("*.warc.gz")
    record = gzip.decompress(file.read_bytes()).split(b"WARC/1.1\r\n")[2].decode()
    head, http, payload = record.split("\r\n\r\n")[:3]
    fields = dict(line.split(": ", 1) for line in head.split("\r\n"))
    assert fields["WARC-Type"] == "response" and fields["WARC-Target-URI"] == "http://a.example/x%20y" and fields["WARC-Date"] == DATE
    assert int(fields["Content-Length"]) == len((http + "\r\n\r\n" + payload).encode()) and payload == "<p>é</p>"


def test_no_pages_and_folders_in_use(spark, tmp_path):
    folder = str(tmp_path / "empty")
    assert write_warc(spark, spark.createDataFrame([], FIELDS), folder, DATE).count() == 0
    assert read_warc(spark, folder).count() == 0
    with pytest.raises(FileExistsError):
        write_warc(spark, spark.createDataFrame([], FIELDS), folder, DATE)


def test_a_changed_payload_is_noticed(spark, tmp_path):
    folder = tmp_path / "changed"
    write_warc(spark, spark.createDataFrame([(1, "u", "payload", None)], FIELDS), str(folder), DATE)
    (file,) = folder.glob("*.warc.gz")
    file.write_bytes(gzip.compress(gzip.decompress(file.read_bytes()).replace(b"payload", b"pAyload")))
    with pytest.raises(Exception, match="does not match its digest"):
        read_warc(spark, str(folder)).count()


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_archive_of_the_page_table(spark, data_root, size):
    pages = queries.table(spark, f"{data_root}/{size}", "pages").select("page_id", "url", "html").collect()
    found = sorted((tuple(row) for row in queries.archived_pages(spark, f"{data_root}/{size}").collect()), key=str)
    assert found == expected([tuple(row) for row in pages])

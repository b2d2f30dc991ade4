"""Web archives: round trip, references to equal payloads, file rolling, repeated and null rows."""

import hashlib

import pytest

from draftlens.llm import warc

PAGES = "page_id long, url string, html string, extra int"
LONG = "<p>" + "é" * 60 + "</p>"


def _archive(spark, tmp_path, rows, **options):
    pages = spark.createDataFrame(rows, PAGES)
    manifest = warc.write_warc(pages, f"file://{tmp_path}/archive", **options)
    return manifest, {r["page_id"]: r for r in warc.read_warc(spark, f"file://{tmp_path}/archive").collect()}


def test_round_trip_and_revisits(spark, tmp_path):
    rows = [(7, "http://a/7", LONG, 1), (3, "http://a/3", LONG, 1), (9, "http://a/\r\n9", LONG, 1), (4, "u", "short", 1), (5, "u", "short", 1),
            (6, None, None, 1), (8, "", "", 1), (None, "http://a/none", LONG, 1)]
    _, found = _archive(spark, tmp_path, rows)
    assert len(found) == len(rows)
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        3: ("response", None), 7: ("revisit", 3), 9: ("revisit", 3), 4: ("response", None), 5: ("response", None), 6: ("response", None),
        8: ("response", None), None: ("response", None)}
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        assert found[page_id]["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert found[page_id]["payload_bytes"] == len(payload)
        assert found[page_id]["payload"] in (payload, None)
    assert found[9]["url"] == "http://a/%0D%0A9"


def test_repeated_rows_are_all_written(spark, tmp_path):
    warc.write_warc(spark.createDataFrame([(1, "u", LONG, 1)] * 2 + [(2, "u", LONG, 1)] * 2, PAGES), str(tmp_path / "twice"))
    found = warc.read_warc(spark, str(tmp_path / "twice"), payloads=False).collect()
    assert sorted((r["page_id"], r["record_type"]) for r in found) == [(1, "response")] * 2 + [(2, "revisit")] * 2


def test_files_roll_and_are_the_same_each_time(spark, tmp_path):
    rows = [(k, f"http://a/{k}", hashlib.sha256(b"%d" % k).hexdigest() * 20, 0) for k in range(60)]
    first, found = _archive(spark, tmp_path / "one", rows, file_bytes=2000)
    second, _ = _archive(spark, tmp_path / "two", rows[::-1], file_bytes=2000)
    assert len(found) == 60 and first.count() > 5
    assert first.agg({"records": "sum"}).first()[0] == 60
    assert sorted(r["sha256"] for r in first.collect()) == sorted(r["sha256"] for r in second.collect())


def test_empty_table(spark, tmp_path):
    assert _archive(spark, tmp_path, [])[1] == {}


def test_damage_is_noticed(spark, tmp_path):
    record = warc._record(1, "http://a", b"payload", None, "2000-01-01T00:00:00Z").replace(b"payload", b"PAYLOAD")
    import io
    with pytest.raises(ValueError, match="damaged"):
        list(warc._parse(io.BytesIO(record)))

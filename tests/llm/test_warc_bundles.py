"""Archives: an exact round trip, repeated payloads stored once, single records by their index entry."""

from __future__ import annotations

import base64
import hashlib

import zstandard

from railpulse.llm import warc_bundles


def test_round_trip(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc_bundles, "FRAME_BYTES", 2000)
    rows = [(k, f"http://a.org/{k}", f"page {k % 7}\r\n\r\né" * (k % 5 + 1)) for k in range(60)]
    rows += [(100, None, None), (101, "http://a b\r\n.org", ""), (None, "x", "page"), (102, "x", "long " * 5000), (102, "x", "long " * 5000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc_bundles.write_bundles(pages, f"{scratch_dir}/warc")
    got = sorted(map(str, warc_bundles.read_bundles(index).collect()))
    latest = {}
    for key, _, html in rows:
        latest[html or ""] = max(latest.get(html or "", -1), -1 if key is None else key)
    want = []
    for key, _, html in rows:
        body, last = (html or "").encode(), latest[html or ""]
        first = last in (key, -1)
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        kind = "response" if first else "revisit"
        want.append(f"Row(page_id={key}, payload_bytes={len(body)}, payload_digest='{digest}', record_type='{kind}', refers_to={None if first else last})")
    assert got == sorted(want)
    entry = index.where("page_id = 59").first()
    fields, payload = warc_bundles.parse_record(warc_bundles.read_record(entry.bundle, entry.frame, entry.offset, entry.length))
    assert fields["WARC-Target-URI"] == "http://a.org/59" and payload.decode() == rows[59][2]
    # An ordinary reader decompresses a whole bundle and skips the seek table.
    path = entry.bundle.removeprefix("file:")
    with open(path, "rb") as source:
        whole = zstandard.ZstdDecompressor().stream_reader(source, read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == index.where(index.bundle == entry.bundle).count()


def test_no_pages(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc_bundles.read_bundles(warc_bundles.write_bundles(pages, f"{scratch_dir}/warc")).collect() == []

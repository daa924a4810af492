"""Archives read back as they were written. The pages are made up."""

from __future__ import annotations

import base64
import hashlib

from cohortkit.llm import warc


def test_round_trip(spark, tmp_path):
    pages = [(i, f"http://example.org/{i} ä", f"<p>page {i % 40}\r\n\r\nWARC/1.1</p>" * (i % 40)) for i in range(300)]
    pages += [(300, None, None), (301, "u", ""), (7, "again", pages[7][2]), (None, "u", pages[8][2]), (302, "big", "é" * 3_000_000)]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder,
                        archive_bytes=2000)
    found = warc.read_archives(spark, folder).collect()
    first = {}
    for i, _, html in pages:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = []
    for i, _, html in pages:
        payload, origin = (html or "").encode(), first[html or ""]
        again = i is not None and i > origin
        want.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                     "revisit" if again else "response", origin if again else None))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {bytes(r.payload).decode() for r in found if r.payload is not None} == {p[2] or "" for p in pages}


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).count() == 0

import base64
import hashlib

from hubplan.llm.warc import read_archives, reached, write_archives


def test_round_trip_with_magic_bytes_in_pages(spark, tmp_path):
    fake = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up to mislead a reader
    pages = [None, "", "<p>é😀</p>", fake, "x\r\n\r\n" + fake * 3, "\r\n\r\n", "\r\r\n\r\n\r", "<p>é😀</p>", "y" * 300_000, fake, "WARC/1.0\r\n"]
    rows = [(i, f"http://a.example/{i}" if i else None, p, "clash") for i, p in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, id string")
    write_archives(frame, f"{tmp_path}/warc")
    found = {r.id: r for r in read_archives(spark, f"{tmp_path}/warc").collect()}
    assert sorted(found) == list(range(len(pages)))
    for i, p in enumerate(pages):
        data, first = (p or "").encode(), next(k for k, q in enumerate(pages) if (q or "") == (p or ""))
        r = found[i]
        assert r.payload_bytes == len(data) and r.digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r.type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert r.type == "revisit" or (bytes(r.payload) == data and r.intact)


def test_small_payloads_are_never_revisits_and_empty_table(spark, tmp_path):
    frame = spark.createDataFrame([(1, "u", "a"), (2, "u", "a"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    write_archives(frame, f"{tmp_path}/small", revisit_bytes=4)
    assert {r.id: r.type for r in read_archives(spark, f"{tmp_path}/small").collect()} == {1: "response", 2: "response", 3: "response", 4: "revisit"}
    write_archives(frame.filter("false"), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").collect() == []


def test_chain_ends_at_a_broken_record():
    assert reached([0, 10, 15, 30, 50], [10, 30, 30, 41, 60]) == [0, 1, 3]
    assert reached([5], [9]) == [] and reached([], []) == []

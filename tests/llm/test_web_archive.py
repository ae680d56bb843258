import gzip

from tillroll.llm.web_archive import coalesced, digest_of, parse_record, read_records, warc_record, write_archives


def test_round_trip(spark):
    pages = [(5, "http://a/\r\nx", "<p>é</p>"), (3, "http://b/", "<p>é</p>"), (9, None, None), (2, "u", ""), (None, "n", "<p>é</p>"), (7, "v", "x" * 300_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' AS digest").repartition(3)
    index = write_archives(table, file_bytes=100)
    read = {r["page_id"]: r for r in read_records(index).collect()}
    assert len(read) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = read[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), digest_of(payload))
        assert row["payload"] == (None if page_id in (5, 9) else payload)
    assert {i: read[i]["refers_to"] for i in read} == {5: 3, 9: 2, 3: None, 2: None, None: None, 7: None}
    assert [r["page_id"] for r in read_records(index.filter("page_id = 7")).collect()] == [7]


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, "a", "xy"), (2, "b", "xy")], "page_id long, url string, html string")
    assert write_archives(pages, min_revisit_bytes=3).filter("record_type = 'revisit'").count() == 0
    assert read_records(write_archives(pages.limit(0))).count() == 0


def test_records_are_gzip_members_of_known_length():
    record = warc_record(1, "u", b"a\r\n\r\nb", digest_of(b"a\r\n\r\nb"), None)
    assert parse_record(gzip.decompress(gzip.compress(record)))[-1] == b"a\r\n\r\nb"


def test_ranges_are_joined():
    assert [r[:2] for r in coalesced([(0, 10), (12, 5), (40, 5), (45, 100)], 3, 50)] == [(0, 17), (40, 45), (45, 145)]

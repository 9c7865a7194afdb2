import gzip

from tripflow.llm import warc

LONG = "<p>" + "é" * 60 + "</p>"
PAGES = [(3, "http://a", LONG), (1, "http://b\r\nX: y", LONG), (2, None, LONG), (4, "http://c", None), (5, "http://d", ""), (6, "u", "short"), (7, "u", "short"),
         (None, "u", LONG), (8, "u", "twice " * 40), (8, "u", "twice " * 40), (9, "u", "\r\n\r\n" * 40), (10, "u", "x" * 3_000_000)]


def test_archives_round_trip(spark, work):
    pages = spark.createDataFrame([(*p, "other", 0) for p in PAGES], "page_id long, url string, html string, file string, record int").repartition(3)
    captures = warc.archive_pages(pages, f"{work}/crawl")
    index = warc.normalise(captures, f"{work}/pages", warc.repeated_captures(captures))
    rows = warc.read_archives(spark, f"{work}/pages").collect()
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in rows]
    kinds = {3: ("revisit", 1), 2: ("revisit", 1), None: ("revisit", 1)}
    expected = [(i, len((h or "").encode()), *kinds.get(i, ("response", None))) for i, _, h in PAGES]
    expected[9] = (8, 240, "revisit", 8)  # of rows that repeat an id, the first stays
    assert sorted(got, key=str) == sorted(expected, key=str)
    texts = {i: (h or "").encode() for i, _, h in PAGES}
    assert all(r.payload == texts[r.page_id] for r in rows if r.record_type == "response")
    entry = index.where("page_id = 9").first()
    headers, block = warc.read_record(entry.file, entry.offset, entry.length)
    assert headers["WARC-Record-ID"] == "<urn:page:9>" and block.endswith(texts[9])


def test_every_record_is_a_member_of_its_own(spark, work):
    pages = spark.createDataFrame([(i, "u", f"page {i} " * 30) for i in range(5)], "page_id long, url string, html string").coalesce(1)
    captures = warc.archive_pages(pages, f"{work}/crawl")
    with gzip.open(captures.first().file.removeprefix("file://")) as file:
        whole = file.read()
    index = warc.normalise(captures, f"{work}/pages").orderBy("offset").collect()
    with open(index[0].file.removeprefix("file://"), "rb") as file:
        data = file.read()
    assert b"".join(gzip.decompress(data[r.offset : r.offset + r.length]) for r in index) == whole


def test_no_pages(spark, work):
    captures = warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{work}/crawl")
    warc.normalise(captures, f"{work}/pages", warc.repeated_captures(captures))
    assert warc.read_archives(spark, f"{work}/pages").count() == 0

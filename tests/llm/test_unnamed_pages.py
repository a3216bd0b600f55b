"""Pages without an id in the archive."""

from hirescope.llm import archive
from hirescope.session import new_run_folder


def test_pages_without_id_are_kept(spark):
    rows = [(1, "http://x/1", "shared"), (None, "http://x/2", "shared"), (None, "http://x/3", "alone"), (None, "http://x/4", "alone")]
    folder = new_run_folder(spark, "test")
    archive.write(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    records = [bytes(r.record) for r in archive.read(spark, folder).collect()]
    assert len(records) == len(rows)
    for _, url, html in rows:
        record, = (x for x in records if f"WARC-Target-URI: {url}\r\n".encode() in x)
        assert record.endswith(f"\r\n\r\n{html}\r\n\r\n".encode()) and b"WARC-Record-ID: <urn:" in record
    assert spark.read.parquet(f"{folder}/payloads").count() == 2

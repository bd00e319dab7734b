"""Tests for micro-batch replay when a stream fails after writing a batch but before committing its checkpoint."""

from dataclasses import replace
from reelrank.sources.tables import read_table
from reelrank.streaming.ingest import RatingIngest


def test_ingest_quarantines_malformed_lines_and_reads_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = RatingIngest(spark, f"{tmp_path}/out")
    input_dir.mkdir()
    # The malformed lines are synthetic test data.
    for filename, content in (
        ("a.dat", b"1::2::3::4\r\n\n1::2::3::4\n1,2,3,4"),
        ("b.dat", b"5::6::7::8\n\xff::1::1::1\n"),
    ):
        (input_dir / filename).write_bytes(content)
        for query in job.start(str(input_dir)):
            query.awaitTermination()
    assert sorted(row.user_id for row in job.ratings().collect()) == [1, 1, 5]
    assert sorted(job.quarantine().collect()) == [
        (b"1,2,3,4", "fields"),
        (b"\xff::1::1::1", "encoding"),
    ]

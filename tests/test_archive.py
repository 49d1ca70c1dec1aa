"""The article archive: equal results to a full scan, from fewer files."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import bag

from wirefeed.operators.search import filter_keyword, page_offset_limit
from wirefeed.plans import archive

SCHEMA = "id long, publish_time timestamp_ntz, title string, summary string"


@pytest.fixture(scope="module")
def stored(spark):
    # Articles made up for this test: equal and missing times, missing texts, and letters that change length in lower case.
    words = ["Harbour news", "ΟΔΟΣ opens", "İstanbul fair", "a\nb c", "x", None, "🙂🙂🙂 day", ""]
    rows = [(i, None if i % 7 == 0 else dt.datetime(2025, 1, 1 + i % 9), words[i % 8], f"summary {i} of many") for i in range(400)]
    rows[123] = (123, dt.datetime(2025, 1, 3), "Quokka seen", None)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("direction", ["ASC", "DESC"])
def test_deep_pages_read_only_their_files(spark, stored, scratch, direction):
    archive.build_archive(stored, scratch, direction=direction, files=10)
    every = len(archive.read_archive_page(spark, scratch, 0, 400).inputFiles())
    for offset, number in ((0, 10), (195, 17), (390, 50), (400, 5), (7, 0)):
        page = archive.read_archive_page(spark, scratch, offset, number)
        expected = page_offset_limit(stored, direction=direction, offset=offset, number=number)
        assert page.columns == expected.columns
        assert bag(page.collect()) == bag(expected.collect())
        assert len(page.inputFiles()) < every


def test_searches_read_only_files_that_can_match(spark, stored, scratch):
    archive.build_archive(stored, scratch, files=10)
    for q in ("QUOKKA", "harbour", "οδος", "ΟΔΟΣ", "i̇stanbul", "a\nB", "🙂🙂🙂", "summary 39", "nowhere", "aaaa"):
        found = archive.search_archive(spark, scratch, q)
        assert bag(found.collect()) == bag(filter_keyword(stored, q).collect()), q
    assert len(archive.search_archive(spark, scratch, "quokka").inputFiles()) == 1
    with pytest.raises(ValueError):
        archive.search_archive(spark, scratch, "ab")


def test_a_stopped_build_leaves_the_old_archive(spark, stored, scratch, monkeypatch):
    archive.build_archive(stored.where("id < 50"), scratch)
    write = archive.write_version

    def stop(df, table, *version):
        if table.endswith("/sequences"):
            raise OSError("stopped for this test")
        return write(df, table, *version)

    with monkeypatch.context() as patched:
        patched.setattr(archive, "write_version", stop)
        with pytest.raises(OSError):
            archive.build_archive(stored, scratch)
    assert archive.read_archive_page(spark, scratch, 0, 1000).count() == 50
    archive.build_archive(stored, scratch)
    assert archive.read_archive_page(spark, scratch, 0, 1000).count() == 400
    archive.build_archive(stored.limit(0), scratch)
    assert archive.read_archive_page(spark, scratch, 0, 1000).count() == 0
    assert archive.search_archive(spark, scratch, "summary").count() == 0

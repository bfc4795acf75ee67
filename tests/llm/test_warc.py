import hashlib
import io
import struct

import pytest
import zstandard

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import make_pages_df, generate_prose
from wordloom.llm import jobs
from wordloom.llm.warc import Archive, parse_records, write_archive

# Synthetic injection inputs: a page that mimics a record boundary and a URL with a forged header.
WARC_INJECTION_PAGE = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
HEADER_INJECTION_URL = "http://a.example/é x\r\nWARC-Type: revisit"

HTML = [
    None,
    "",
    WARC_INJECTION_PAGE,
    *["x" * 99, "é" * 50] * 2,
    generate_prose(0, 100_000),
]
HTML += [generate_prose(i if i % 3 else 1, 30) for i in range(240)]
URLS = [
    None,
    HEADER_INJECTION_URL,
    *(f"http://a.example/{n}?q=%20" for n in range(2, len(HTML))),
]
PAGES = list(zip(range(len(HTML)), URLS, HTML))


def expected_report(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages_df = make_pages_df(
        spark, [*reversed(PAGES), PAGES[4], (None, "http://a.example/", "no id")]
    )
    name_collision_df = pages_df.withColumns(
        dict.fromkeys(["payload", "digest", "original"], pages_df["url"])
    )
    write_archive(
        name_collision_df, str(archive_dir), frame_bytes=3000, bundle_bytes=9000
    )
    return archive_dir


def test_duplicates_become_revisit_records_of_lowest_page_id(
    spark, folder, like_a_cluster
):
    expected = expected_report(PAGES)
    assert_same_rows(Archive(spark, str(folder)).payload_report(), expected)
    assert [row[4] for row in expected[:7]] == [None] * 6 + [4]


def test_fetches_records_by_page_id_or_record_id(spark, folder):
    archive = Archive(spark, str(folder))
    fetched_df = archive.fetch(spark.range(7).toDF("page_id"), by="page_id")
    records = sorted(fetched_df.collect(), key=lambda record: record.page_id)
    assert [r.payload for r in records] == [
        *((html or "").encode() for html in HTML[:6]),
        None,
    ]
    escaped_url = "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit"
    assert [r.url for r in records] == ["about:blank", escaped_url, *URLS[2:7]]
    assert archive.fetch(
        fetched_df.select("refers_to").toDF("record_id")
    ).collect() == [records[4]]


def test_bundles_use_zstandard_seekable_format(folder):
    n_frames = 0
    page_ids = []
    bundles = list(folder.rglob("*.warc.zst"))
    for content in (path.read_bytes() for path in bundles):
        count, flags, magic = struct.unpack("<IBI", content[-9:])
        table_offset = len(content) - 9 - 8 * count
        assert (flags, magic) == (0, 0x8F92EAB1)
        assert struct.unpack_from("<II", content, table_offset - 8) == (
            0x184D2A5E,
            8 * count + 9,
        )
        compressed_size, decompressed_size = map(
            sum, zip(*struct.iter_unpack("<II", content[table_offset:-9]))
        )
        decompressed = zstandard.open(io.BytesIO(content)).read()
        assert (compressed_size, decompressed_size) == (
            table_offset - 8,
            len(decompressed),
        )
        page_ids += [record["page_id"] for record in parse_records(decompressed)]
        n_frames += count
    assert sorted(page_ids) == list(range(len(PAGES)))
    assert 2 < len(bundles) < n_frames < len(PAGES) / 3
    with pytest.raises(ValueError, match="no whole WARC record"):
        list(parse_records(decompressed[:-1]))


def test_empty_input(spark, tmp_path):
    assert (
        write_archive(make_pages_df(spark, []), str(tmp_path))
        .payload_report()
        .collect()
        == []
    )


def test_job_round_trips_every_page(spark, small_dir):
    pages = collect_rows(jobs.read_corpus_table(spark, small_dir, "pages"))
    assert_same_rows(jobs.web_archive(spark, small_dir), expected_report(pages))

import gzip
import hashlib
import re

import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text, run_reference_sql, table
from tests.rows import to_multiset
from timbreline.llm import queries
from timbreline.llm.shard_files import write_files
from timbreline.llm.warc import WarcSettings, read_warc, write_warc

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
SETTINGS = WarcSettings(shard_bytes=60_000, file_bytes=9000)

LARGE, SMALL = "é" * 500, "x" * 999
ROWS = [
    (page_id, f"https://example.org/{page_id}?a=b", generate_text(page_id, 200))
    for page_id in range(100, 220)
]
# Synthetic edge cases. Page 9 attempts to inject a WARC record and a header line.
ROWS += [
    *[
        (page_id, "https://example.org/large", LARGE)
        for page_id in (1, 1, 300, 300, None)
    ],
    *[(page_id, None, SMALL) for page_id in (2, 3)],
    (4, "", None),
    (5, None, ""),
    (None, None, "y" * 2000),
    (
        9,
        "https://example.org/ä b\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (-10, None, generate_text(10, 40_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "with space"
    return folder, sorted(
        write_warc(table(spark, ROWS, PAGES_SCHEMA), str(folder), SETTINGS).collect()
    )


def read_archive_bytes(folder):
    return {path.name: path.read_bytes() for path in folder.glob("*.warc.gz")}


def test_pages_round_trip_with_revisits_referencing_max_page_id(spark, archive):
    def make_expected_record(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 300
        type_and_payload = ("revisit", None) if is_revisit else ("response", payload)
        return (
            page_id,
            *type_and_payload,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            300 if is_revisit else None,
        )

    records_df = read_warc(spark, str(archive[0]))
    assert to_multiset(records_df.drop("url")) == to_multiset(
        make_expected_record(*row) for row in ROWS
    )
    urls = dict(records_df.select("page_id", "url").collect())
    assert (urls[4], urls[100]) == (None, "https://example.org/100?a=b")
    assert urls[9] == "https://example.org/%C3%A4%20b%0D%0AWARC-Type:%20forged"


def test_files_are_sorted_rolled_over_and_listed_in_manifest(archive):
    folder, manifest = archive
    assert {path.name for path in folder.iterdir()} == {
        "manifest",
        *(file.name for file in manifest),
    }
    assert manifest[-1].shard > 0 and any(file.part for file in manifest)
    assert all(
        file.n_bytes >= 9000
        for file, next_file in zip(manifest, manifest[1:])
        if next_file.part
    )
    text = b"".join(
        gzip.decompress((folder / file.name).read_bytes()) for file in manifest
    ).decode()
    assert list(map(int, re.findall(r"\nPage-ID: (\S+)", text))) == sorted(
        row[0] for row in ROWS if row[0] is not None
    )
    record_ids = set(re.findall(r"WARC-Record-ID: (\S+)", text))
    assert len(record_ids) == len(ROWS) == sum(file.n_items for file in manifest)
    assert len(record_ids & set(re.findall(r"WARC-Refers-To: (\S+)", text))) == 1


def test_output_is_independent_of_input_order_and_partitioning(
    strained_spark, archive, tmp_path
):
    write_warc(
        table(strained_spark, ROWS[::-1], PAGES_SCHEMA).repartition(7),
        str(tmp_path),
        SETTINGS,
    )
    assert read_archive_bytes(tmp_path) == read_archive_bytes(archive[0])


def test_completed_archive_is_not_overwritten(spark, archive):
    with pytest.raises(FileExistsError):
        write_warc(table(spark, ROWS[:1], PAGES_SCHEMA), str(archive[0]))


def test_failed_write_leaves_no_files_and_corruption_is_detected(spark, tmp_path):
    def fail_mid_write(sink, rows):
        sink.write(b"half a record")
        raise OSError("simulated failure")

    with pytest.raises(Exception, match="simulated failure"):
        write_files(
            spark.range(1).toDF("shard"), str(tmp_path), ".warc.gz", fail_mid_write
        )
    assert not list(tmp_path.glob("*warc*")) and not (tmp_path / "manifest").exists()

    uncompressed_settings = WarcSettings(compression_level=0)
    path = (
        tmp_path
        / write_warc(
            table(spark, [(1, None, "hello")], PAGES_SCHEMA),
            str(tmp_path),
            uncompressed_settings,
        )
        .first()
        .name
    )
    # Corrupt the payload while keeping the gzip member valid.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"hello", b"jello"), 0)
    )
    with pytest.raises(Exception, match="does not match its digests"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_table_writes_no_files(spark, tmp_path):
    assert (
        write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
        and read_warc(spark, str(tmp_path)).isEmpty()
    )


def test_query_matches_reference_sql(data):
    assert to_multiset(queries.web_archive(data.spark, data.folder)) == to_multiset(
        run_reference_sql("archive_records", "pages", data.folder)
    )

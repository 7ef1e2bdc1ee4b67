"""Tests for late and duplicate events. Each micro-batch also fails once after its writes and is then replayed."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import (
    START_TIME,
    YEARS,
    make_response_body,
    to_multiset,
    make_df,
    make_listing,
    make_request,
    write_table,
)
from timbreline.plans.tables import reset_tables
from timbreline.schemas import CORPUS, INSTRUMENTS, PROGRESS, SEARCH_LOG, STAGING
from timbreline.sources.lists import country_list
from timbreline.sources.store import Store
from timbreline.streaming import harvest, listings, monitoring, runner


def _at(minute):
    return START_TIME + timedelta(minutes=minute)


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that runs a streaming job with one micro-batch per list of rows."""

    def run_batches(table, job_factory, job_args, *batches):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir(exist_ok=True)
        job = job_factory(
            runner.read_parquet_stream(spark, table, str(input_dir)), store, *job_args
        )

        def fail_after_write(batch, label):
            job.handler(batch, label)
            raise OSError("made-up crash after the writes")

        for file_index, rows in enumerate(batches, len(list(input_dir.iterdir()))):
            write_table(input_dir / f"{file_index}.parquet", table, rows)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                replace(job, handler=fail_after_write).catch_up()
            job.catch_up()

    return run_batches


@pytest.fixture
def piano(spark):
    return make_df(spark, INSTRUMENTS, [("piano", None, 1)])


def test_country_ranking_updates_across_batches(spark, store, feed):
    gb_listings = [make_listing(rank, releases=[("", "GB")]) for rank in (2, 3)]
    feed(
        CORPUS,
        listings.track_country_ranking,
        (country_list(spark), 1),
        [make_listing(1)],
        gb_listings,
    )
    assert to_multiset(store.table(listings.COUNTRY_RANKING).read()) == to_multiset(
        [("GB", 2, 1, True), ("US", 1, 2, False)]
    )


def test_late_listing_moves_recording_to_earlier_year(store, feed, piano):
    def make_dated_listing(recording_id, year):
        return make_listing(0, recording_id, releases=[(year, "US")])

    first = [make_dated_listing("r1", "1999"), make_dated_listing("r2", "1980")]
    second = [make_dated_listing("r1", "1980"), make_dated_listing("r2", "2005")]
    feed(CORPUS, listings.track_yearly_counts, (piano, YEARS), first, second + first)
    assert store.table(listings.YEARLY_COUNTS).read().collect() == [("piano", 1980, 2)]


def test_stratum_sample_keeps_lowest_hashes(spark, store, feed, piano):
    rows = [make_listing(rank, f"r{rank % 30}") for rank in range(50)]
    feed(
        CORPUS,
        listings.track_stratum_sample,
        (country_list(spark), piano, YEARS, 4),
        rows[:10],
        rows[10:],
    )
    hashed_ids = (
        spark.range(30)
        .selectExpr("'r' || id AS id")
        .selectExpr("md5('US:piano:' || id)", "id")
        .collect()
    )
    expected = [
        ("US", "piano", position, recording_id)
        for position, (_, recording_id) in enumerate(sorted(hashed_ids)[:4], 1)
    ]
    assert sorted(store.table(listings.STRATUM_SAMPLE).read().collect()) == expected


def test_staging_keeps_earliest_fetched_hit_and_preserves_preexisting_rows(
    spark, store, feed
):
    def make_page(request_id, minute, title, *recording_ids):
        return make_request(
            request_id,
            minute,
            make_response_body(
                *[(recording_id, title, "1999", "US") for recording_id in recording_ids]
            ),
        )

    existing_row = ("r0", "piano", None, None, None)
    store.staging.append(make_df(spark, STAGING, [existing_row]))
    late_batch = [
        make_page(2, 1, "Earlier", "r0", "r1"),
        make_page(3, 9, "Later", "r2", "r3"),
    ]
    feed(
        SEARCH_LOG,
        harvest.stage_arriving_hits,
        (YEARS,),
        [make_page(1, 5, "Prompt", "r0", "r1", "r2")],
        late_batch,
    )
    titles = [("r1", "Earlier"), ("r2", "Prompt"), ("r3", "Later")]
    assert to_multiset(store.staging.read()) == to_multiset(
        [existing_row, *((key, "piano", title, 1999, "US") for key, title in titles)]
    )


def test_late_hit_does_not_overwrite_row_written_after_reset(spark, store, feed):
    def make_batch(request_id, minute, title):
        return [
            make_request(
                request_id,
                minute,
                make_response_body(
                    ("r1", title, "2001", "US"), ("r2", title, "2001", "US")
                ),
            )
        ]

    feed(SEARCH_LOG, harvest.stage_arriving_hits, (YEARS,), make_batch(1, 5, "Prompt"))
    reset_tables(store)
    rebuilt_row = ("r1", "piano", "FromBuild", 1970, "GB")
    store.staging.append(make_df(spark, STAGING, [rebuilt_row]))
    feed(SEARCH_LOG, harvest.stage_arriving_hits, (YEARS,), make_batch(2, 1, "LateHit"))
    assert to_multiset(store.staging.read()) == to_multiset(
        [rebuilt_row, ("r2", "piano", "LateHit", 2001, "US")]
    )


@pytest.mark.parametrize(
    "job_for, arguments",
    [
        (harvest.stage_arriving_hits, (YEARS,)),
        (monitoring.track_sessions, ()),
        (monitoring.track_retries, ()),
    ],
)
def test_batch_does_not_read_or_rewrite_old_partitions(store, feed, job_for, arguments):
    def make_daily_batch(day):
        hits = make_response_body(
            ("r0", "Tune", "1999", "US"), (f"r{day}", "Tune", "1999", "US")
        )
        return [
            make_request(10 * day, 1440 * day, status=503),
            make_request(10 * day + 1, 1440 * day + 1, hits),
        ]

    feed(SEARCH_LOG, job_for, arguments, make_daily_batch(0))
    old_files = set(Path(store.root).glob("*/*/partition=*/*.parquet"))
    for path in old_files:
        path.write_text("made up to be unreadable")
    feed(SEARCH_LOG, job_for, arguments, make_daily_batch(9))
    assert old_files and old_files < set(
        Path(store.root).glob("*/*/partition=*/*.parquet")
    )


def test_sessions_and_retries_span_midnight(store, feed):
    midnight = 22.5 * 60
    feed(
        SEARCH_LOG,
        monitoring.track_retries,
        (),
        [make_request(1, midnight - 1, status=503)],
        [make_request(2, midnight + 4)],
    )
    feed(SEARCH_LOG, monitoring.track_sessions, (), [make_request(3, midnight + 9)])
    assert monitoring.read_sessions(store).collect() == [
        (1, _at(midnight - 1), _at(midnight + 9), 3, 1)
    ]
    assert store.table(monitoring.FAILED_REQUESTS).read().collect() == [
        (1, 1, _at(midnight - 1), 2, _at(midnight + 4))
    ]


def test_progress_deduplicates_pages_and_tracks_latest_offset(spark, store, feed):
    two_hits = make_response_body(("r1", "A", "", ""), ("", "B", "", ""))
    store.progress.append(
        make_df(spark, PROGRESS, [("piano", 10, 900, None, _at(500))])
    )
    latest_request = make_request(1, 5, two_hits, offset=100)
    late_batch = [
        latest_request,
        make_request(2, 1, two_hits, offset=300),
        make_request(3, 2, instrument="harp"),
    ]
    feed(SEARCH_LOG, harvest.track_harvest_progress, (), [latest_request], late_batch)
    assert to_multiset(store.progress.read()) == to_multiset(
        [("piano", 14, 100, None, _at(5)), ("harp", 0, 0, False, _at(2))]
    )


def test_late_request_is_counted_in_its_hourly_window(store, feed):
    failed_request = make_request(1, 0, status=None)
    feed(
        SEARCH_LOG,
        monitoring.track_request_health,
        (),
        [failed_request, make_request(2, 6000)],
        [failed_request, make_request(3, 1, "<html>")],
    )
    first_hour = min(store.table(monitoring.REQUEST_HEALTH).read().collect())
    assert first_hour == (_at(-30), 2, 1, 1, 0, 0)


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, odd_data, tmp_path
):
    session = spark.newSession()
    snapshot = replace(odd_data, spark=session)
    runner.backfill(
        snapshot, SEARCH_LOG, monitoring.track_sessions, Store(session, str(tmp_path))
    )
    assert (
        "RocksDB"
        in (
            tmp_path / "_streams" / monitoring.SESSIONS.name / "offsets" / "0"
        ).read_text()
    )
    assert (
        session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_request_merges_two_sessions(store, feed):
    first_batch = [
        make_request(1, 0),
        make_request(2, 10, status=503),
        make_request(3, 15.01),
    ]
    feed(
        SEARCH_LOG,
        monitoring.track_sessions,
        (),
        first_batch,
        [make_request(4, 5), first_batch[0]],
    )
    sessions = sorted(store.table(monitoring.SESSIONS).read().collect())
    assert sessions == [(1, _at(0), _at(10), 3, 1), (1, _at(15.01), _at(15.01), 1, 0)]


def test_failures_match_retries_regardless_of_arrival_order(store, feed):
    first_batch = [
        make_request(1, 14, status=503),
        make_request(2, 29),
        make_request(3, 28, status=429),
        make_request(4, 29, status=None),
    ]
    feed(
        SEARCH_LOG,
        monitoring.track_retries,
        (),
        first_batch,
        [make_request(5, 13.9, body=None), make_request(6, 28.95), first_batch[0]],
    )
    retries = {
        row.request_id: row.retry_id
        for row in store.table(monitoring.FAILED_REQUESTS).read().collect()
    }
    assert retries == {1: 6, 3: 6, 4: None, 5: None}

"""Test report edge cases on small synthetic inputs against hand-computed results."""

from datetime import date, timedelta

import pytest

from tests.rows import START_TIME, to_multiset, make_listing, write_snapshot
from timbreline.queries.builds import RUN_TIME
from timbreline.queries.directory import all_queries

LOOKUP_TABLES = {
    "candidate_countries": [(1, "US"), (2, "GB"), (3, "JP")],
    "saved_instruments": [("piano", None, 1), ("harp", None, 2)],
    "instrument_catalog": [(1, "h", "harp"), (2, "p", "piano"), (3, None, "pianos")],
}


@pytest.fixture
def check(spark, tmp_path_factory):
    def normalize_rows(rows):
        return to_multiset(
            [round(value, 9) if isinstance(value, float) else value for value in row]
            for row in rows
        )

    def assert_query_result(query_name, expected, **tables):
        snapshot_dir = write_snapshot(
            tmp_path_factory.mktemp("example"), LOOKUP_TABLES | tables
        )
        assert normalize_rows(
            all_queries()[query_name](spark, snapshot_dir).collect()
        ) == normalize_rows(expected)

    return assert_query_result


def make_facts(*years, instrument="harp", country="US", title="Tune"):
    return [(instrument, title, year, country) for year in years]


def corpus(*specs):
    """Build listings from specs like 'piano harp: 1990 US, 1995 GB', with ranks 1, 2, ... and IDs r1, r2, ..."""
    parsed_specs = enumerate((spec.split(":") for spec in specs), 1)
    return [
        make_listing(
            rank,
            f"r{rank}",
            names.split(),
            [release.split() for release in releases.split(",")],
        )
        for rank, (names, releases) in parsed_specs
    ]


def staged(*year_country_pairs):
    return [
        (f"s{i}", "piano", "Tune", year, country)
        for i, (year, country) in enumerate(year_country_pairs)
    ]


def at(minute):
    return START_TIME + timedelta(minutes=minute)


def test_revival_requires_ten_inactive_years(check):
    rows = (
        make_facts(1950, 1960, 1971, 1971, 1975)
        + make_facts(1950, 1990, country="")
        + make_facts(1930, 1990, country="GB")
    )
    check(
        "instrument_revivals",
        [("harp", "US", 1971, 1975, 10, 3)],
        instrument_trends=rows,
    )


def test_spike_requires_score_of_at_least_three(check):
    rows = make_facts(*[1954] * 20, *[1955] * 10) + make_facts(
        *[1954] * 20, *[1955] * 9, 2000, 2000, instrument="ud"
    )
    check("trend_spikes", [("harp", 1955, 10, 4.0, 3.0)], instrument_trends=rows)


def test_growth_fills_gaps_and_is_null_after_zero_count_year(check):
    series = [
        (2023, 2, None, 2.0, 2),
        (2024, 0, -1.0, 1.0, 2),
        (2025, 1, None, 1.0, 3),
        (2026, 3, 2.0, 1.5, 6),
    ]
    rows = make_facts(2023, 2023, 2025, 2026, 2026, 2026, 2027)
    check(
        "trend_growth",
        [("harp", "US", *point) for point in series],
        instrument_trends=rows,
    )


def test_lifecycles_use_lower_median_and_earliest_peak(check):
    rows = make_facts(1949, 1960, 1970, 1970, 1980, 1980, 1990)
    check(
        "instrument_lifecycles",
        [("harp", 6, 1960, 1990, 4, 1970, 1970, 2)],
        instrument_trends=rows,
    )


def test_year_counts_keep_out_of_range_years_and_do_not_count_empty_countries(check):
    rows = (
        make_facts(1999, 1999)
        + make_facts(1999, country="us")
        + make_facts(0, country="")
    )
    check(
        "instrument_year_counts",
        [("harp", 1999, 3, 2), ("harp", 0, 1, 0)],
        instrument_trends=rows,
    )


def test_cube_floors_decades_and_counts_titles_case_sensitively(check):
    cells = [
        (name, decade, country)
        for name in ("harp", None)
        for decade in (-10, None)
        for country in ("", None)
    ]
    rows = make_facts(-1, -10, country="") + make_facts(-5, country="", title="TUNE")
    check(
        "trend_cube",
        [(level, *cell, 3, 2) for level, cell in enumerate(cells)],
        instrument_trends=rows,
    )


def test_titles_are_cleaned_before_ranking(check):
    rows = [
        ("harp", title, 1999, "US")
        for title in (" B  b", "b b", "c", "A", "Unknown", "unknown ", "", " ")
    ]
    ranking = [("harp", 1, "b b", 2, 1), ("harp", 2, "a", 1, 1), ("harp", 3, "c", 1, 1)]
    check("top_titles", ranking, instrument_trends=rows)


def test_cosine_similarity_uses_full_country_vectors(check):
    rows = (
        make_facts(*[1990] * 3, *[2000] * 4)
        + make_facts(1999, country="GB")
        + make_facts(1950, country="JP")
    )
    check("country_similarity", [("GB", "US", 1, 0.6)], instrument_trends=rows)


def test_census_counts_listings_once_and_breaks_ties_by_candidate_order(check):
    rows = corpus(
        "piano: 1999 GB, 1999 GB, 19xx JP OFFICIAL",
        "harp: 1949 US Unofficial",
        ": 1999 JP",
        "ud: 1999 us",
    )
    check(
        "country_census",
        [("US", 1, 0, 0), ("GB", 1, 1, 1), ("JP", 1, 1, 1)],
        recording_corpus=rows,
    )
    check(
        "top_countries",
        [("US", 1, 1), ("GB", 1, 2), ("JP", 1, 3)],
        recording_corpus=rows,
    )


def test_search_matches_country_and_status_on_any_release(check):
    rows = corpus(
        "piano: 1999 US Official, 1999 JP",
        "Piano: 1999 US, 1999 JP, 1999 BR",
        "ud: x BR",
        ": 1999 BR",
    )
    hits = [
        (1, 1, "r1", "Tune", 1),
        (3, 1, "r1", "Tune", 1),
        (4, 2, "r2", "Tune", 2),
        (4, 3, "r3", "Tune", 2),
    ]
    check("search_recordings", hits, recording_corpus=rows)


def test_invalid_first_date_does_not_shift_release_positions(check):
    check(
        "release_years",
        [(1, 2, 1950), (1, 4, 2026)],
        recording_corpus=corpus("ud: 19xx, 1950-13, 2027, 2026"),
    )


def test_releases_across_countries(check):
    rows = corpus(
        "piano: 1990-12 GB, 1990-01 US, 1999 US",
        "piano: 1986 US, 1980 GB",
        "piano: x US, 1970 XW",
    )
    check("release_flows", [("GB", "US", 2, 1, 3.0, 6)], recording_corpus=rows)
    check(
        "local_year_shift",
        [("US", 3, 1, 1, 3.0, 6), ("GB", 2, 0, 0, 0.0, 0)],
        recording_corpus=rows,
    )
    check("country_overlap", [("US", "GB", 2, 3, 2, 2 / 3)], recording_corpus=rows)
    lags = [("piano", "US", 2, 1986, 1986, 16), ("piano", "GB", 2, 1980, 1980, 10)]
    check("adoption_lags", lags, recording_corpus=rows)
    gaps = [
        ("piano", 1990, 1, 1, 9, 9),
        ("piano", 1980, 1, 1, 6, 6),
        ("piano", 1970, 1, 0, None, None),
    ]
    check("reissue_gaps", gaps, recording_corpus=rows)


def test_specialties_compare_country_share_with_overall_candidate_share(check):
    rows = corpus(
        "piano harp: x US", "piano piano: x GB, x GB", "piano: x GB", "harp: x XW"
    )
    shares = [("US", "piano", 1, 0.5, 0.75, 2 / 3), ("US", "harp", 1, 0.5, 0.25, 2.0)]
    check(
        "country_specialties",
        [*shares, ("GB", "piano", 2, 1.0, 0.75, 4 / 3)],
        recording_corpus=rows,
    )


def test_previous_rank_uses_preceding_decade_even_outside_top_five(check):
    rows = corpus("a b c d e f: 1979 US", "f: 1980 US", "f: 2000 US")
    first_decade = [
        ("US", 1970, rank, name, 1, None) for rank, name in enumerate("abcde", 1)
    ]
    later_decades = [("US", 1980, 1, "f", 1, 6), ("US", 2000, 1, "f", 1, None)]
    check(
        "top_instruments_by_decade", first_decade + later_decades, recording_corpus=rows
    )


def test_equal_shares_tie_in_rank_and_slope_includes_zero_share_years(check):
    rows = corpus("a b: 2000", "a b c: 2000", "c: 2002", ": 2001")
    shares = [
        ("a", 2000, 2, 2, 1.0, 1),
        ("b", 2000, 2, 2, 1.0, 1),
        ("c", 2000, 1, 2, 0.5, 3),
    ]
    check(
        "instrument_shares", [*shares, ("c", 2002, 1, 1, 1.0, 1)], recording_corpus=rows
    )
    check(
        "rising_instruments",
        [("a", 2, 0.5, -0.5), ("b", 2, 0.5, -0.5), ("c", 2, 0.75, 0.25)],
        recording_corpus=rows,
    )


def test_popularity_counts_distinct_ids_and_concentration_counts_listings(check):
    rows = [
        make_listing(rank, artist=artist)
        for rank, artist in enumerate([7, 7, 3, 3, 9, None])
    ]
    check(
        "instrument_popularity",
        [("harp", 1, 0, 2, True), ("piano", 2, 1, 1, True)],
        recording_corpus=rows,
    )
    check(
        "artist_concentration",
        [("piano", 1990, 5, 3, 3, 0.4, 0.36)],
        recording_corpus=rows,
    )


def test_frequent_lineup_requires_ten_listings(check):
    rows = corpus(*["b a c: x"] * 9, "a b: x", *["d: x"] * 10, ": x")
    check("frequent_lineups", [("a|b", 2, 10, 0.5)], recording_corpus=rows)


def test_weights_scale_sample_to_corpus_totals(check):
    rows = corpus(*["piano: 1990 US"] * 3, "piano: 1994 GB")
    sample = staged((1990, "US"), (1994, "US"), (1994, "GB"), (1998, "JP"))
    tables = {"recording_corpus": rows, "staged_recordings": sample}
    check("sample_bias", [("piano", 4, 4, 1994.0, 1991.0, 0.5)], **tables)
    estimates = [
        ("piano", 1990, 1, 1.5),
        ("piano", 1994, 2, 2.5),
        ("piano", 1998, 1, 0.0),
    ]
    check("weighted_trend_estimates", estimates, **tables)
    check(
        "rake_staging_weights",
        [("piano", "US", 1990, 2, 3, 1.5), ("piano", "GB", 1990, 1, 1, 1.0)],
        **tables,
    )


def test_design_effect_is_maximal_for_single_year_pages_and_zero_for_mixed_pages(check):
    rows = corpus(
        *["piano: 1990 US"] * 100,
        *["piano: 1991 US"] * 100,
        *["harp: 1990 GB", "harp: 1991 GB"] * 100,
    )
    effects = [
        ("US", "piano", 200, 2, 1990.5, 199.0),
        ("GB", "harp", 200, 2, 1990.5, 0.0),
    ]
    check("page_design_effect", effects, recording_corpus=rows)


def test_batches_split_at_1000_rows_with_null_years_last(check):
    rows = staged((None, "US"), *[(1999, "US")] * 999, (1950, "US"))
    batches = [
        (1, 1000, "piano", 1950, "piano", 1999),
        (2, 1, "piano", None, "piano", None),
    ]
    check("trend_load_batches", batches, staged_recordings=rows)


def test_unsampled_build_keeps_first_listing_and_its_top_ranked_country(check):
    rows = [
        *corpus("piano pianos: 1999 US, 1980 GB", "harp: 1949 GB"),
        make_listing(3, "r1", releases=[("1970", "JP")]),
    ]
    check(
        "build_trends_unsampled", [("piano", "Tune", 1980, "GB")], recording_corpus=rows
    )


def test_sample_harvest_progress_page_requests_and_key_conflicts(check):
    rows = corpus(*["piano: 1999 US, 1999 GB"] * 20, *["piano: 1999 US"] * 20)
    stored_progress = [
        ("piano", 9, 900, False, START_TIME),
        ("retired", None, None, None, None),
    ]
    expected_progress = [
        ("piano", 3, 0, True, RUN_TIME),
        ("harp", 0, 0, True, RUN_TIME),
        stored_progress[1],
    ]
    check(
        "update_harvest_progress",
        expected_progress,
        recording_corpus=rows,
        harvest_progress=stored_progress,
    )
    check(
        "sample_page_requests",
        [("US", 1, "piano", 0, 2), ("GB", 1, "piano", 0, 1)],
        recording_corpus=rows,
    )
    check("staging_key_conflicts", [("GB", "US", 1, 1.0)], recording_corpus=rows)


def test_cleaning_skips_catalog_names_short_names_and_placeholder_artist(check):
    rows = corpus("pianos: 1960", "pianno: 1970", "harm: 1970", "pxanx: 1970")
    rows += [
        make_listing(
            10 + offset, f"same {offset}", ["harp"], [(str(1980 + offset),)], artist=5
        )
        for offset in range(2)
    ]
    rows += [make_listing(100 + i, f"various {i}", artist=1) for i in range(20)]
    counts = [
        ("pianos", 1960, 1, 1),
        ("piano", 1970, 0, 1),
        ("harp", 1980, 1, 1),
        ("harp", 1981, 1, 0),
    ]
    check(
        "cleaned_trend_counts",
        [*counts, ("piano", 1999, 20, 20)],
        recording_corpus=rows,
    )

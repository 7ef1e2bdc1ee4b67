import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.rows import YEARS, make_df, make_listing, reference_year
from timbreline import YearRange
from timbreline.functions.releases import classify_date, earliest_year
from timbreline.functions.text import clean_title, trigrams
from timbreline.operators.recordings import earliest_release
from timbreline.schemas import CORPUS


def _evaluate_on_titles(spark, titles, expression):
    corpus_df = make_df(
        spark,
        CORPUS,
        [make_listing(rank, title=title) for rank, title in enumerate(titles)],
    )
    return [row[0] for row in corpus_df.select(expression).collect()]


def test_earliest_release_derives_year_and_country(spark):
    cases = [
        ([("1999-05-01", "US"), ("1975", "GB")], (1975, "US")),
        ([("1949", "US"), ("1950-01", "GB")], (1950, "US")),
        ([("19xx", "DE"), ("2001", "FR")], (2001, "DE")),
        ([("2026", None), ("2027", "")], (2026, "US")),
        ([None, ("1980", ""), ("1990", "us")], (1980, "us")),
        (
            [("199", "US"), ("", "US"), (None, "US"), ("20e2", "US"), (" 1999", "US")],
            (None, None),
        ),
        ([], (None, None)),
        (None, (None, None)),
    ]
    corpus_df = make_df(
        spark,
        CORPUS,
        [
            make_listing(rank, releases=releases)
            for rank, (releases, _) in enumerate(cases)
        ],
    )
    actual = (
        earliest_release(corpus_df, "US", YEARS)
        .select("release_year", "country_code")
        .collect()
    )
    assert actual == [expected for _, expected in cases]


def test_year_range_is_configurable(spark):
    corpus_df = make_df(
        spark,
        CORPUS,
        [make_listing(1, releases=[("1899", "US"), ("1925-02", "US"), ("1960", "US")])],
    )
    assert corpus_df.select(earliest_year(YearRange(1900, 1930))).first()[0] == 1925


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.from_regex(r"(19|20|.)\d{0,2}.{0,2}", fullmatch=True), max_size=4),
        min_size=20,
    )
)
def test_earliest_year_matches_reference_for_arbitrary_dates(spark, date_lists):
    rows = [
        make_listing(rank, releases=[(date, "US") for date in dates])
        for rank, dates in enumerate(date_lists)
    ]
    years = [
        row[0]
        for row in make_df(spark, CORPUS, rows).select(earliest_year(YEARS)).collect()
    ]
    assert years == [reference_year(row[5]) for row in rows]


def test_date_classification(spark):
    expected_classes = {
        None: "missing",
        "199": "short",
        "١٩٩٩": "not_numeric",
        "1949-01-01": "too_early",
        "2027": "too_late",
        "1950": "year",
        "1999-12": "month",
        "2000-02-29": "day",
        "1900-02-29": "too_early",
        "2001-02-29": "odd_tail",
        "1999-13": "odd_tail",
        "1999-05\n": "odd_tail",
    }
    assert _evaluate_on_titles(
        spark, expected_classes, classify_date(F.col("title"), YEARS)
    ) == list(expected_classes.values())


def test_clean_title_normalizes_only_case_and_spaces(spark):
    titles = ["  Ö   B ", "a\t\tb\n", "a  b", "É"]
    assert _evaluate_on_titles(spark, titles, clean_title("title")) == [
        re.sub(" +", " ", t.lower().strip(" ")) for t in titles
    ]


def test_trigrams_count_code_points(spark):
    assert _evaluate_on_titles(spark, ["a🎵b\nc", "aaaa"], trigrams("title")) == [
        ["a🎵b", "🎵b\n", "b\nc"],
        ["aaa"],
    ]

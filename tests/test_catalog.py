from tests.rows import to_multiset, make_df, make_listing
from timbreline.operators import catalog
from timbreline.operators.census import top_countries
from timbreline.schemas import CATALOG, CORPUS
from timbreline.sources.lists import country_list, term_list

CATALOG_ROWS = [
    (1, "h1", "Harp"),
    (2, "p1", "Piano"),
    (3, "h2", "Harp"),
    (4, None, "Oboe"),
    (5, "t1", "Tuba"),
    (6, "x", ""),
]


def test_valid_instruments_require_name_and_id(spark):
    valid_df = catalog.valid_instruments(make_df(spark, CATALOG, CATALOG_ROWS))
    assert [row.source_rank for row in valid_df.collect()] == [1, 2, 3, 5]


def test_priority_terms_rank_first_and_names_are_deduplicated(spark):
    selected_df = catalog.select_instruments(
        make_df(spark, CATALOG, CATALOG_ROWS), term_list(spark, ["Piano"]), 3
    )
    assert to_multiset(selected_df) == to_multiset(
        [("Piano", "p1", 1), ("Harp", "h1", 2), ("Tuba", "t1", 3)]
    )


def test_limit_applies_to_priority_terms(spark):
    selected_df = catalog.select_instruments(
        make_df(spark, CATALOG, CATALOG_ROWS), term_list(spark, ["Tuba", "Piano"]), 1
    )
    assert selected_df.collect() == [("Tuba", "t1", 1)]


def test_full_name_match_takes_precedence_over_earlier_partial_match(spark):
    catalog_df = make_df(
        spark, CATALOG, [(1, "a", "bass drum"), (2, "b", "BASS"), (3, "c", "drum kit")]
    )
    matches_df = catalog.match_priority_terms(
        catalog_df, term_list(spark, ["Bass", "Drum", "Theremin"])
    )
    assert to_multiset(matches_df) == to_multiset(
        [(1, "BASS", "b"), (2, "bass drum", "a")]
    )


def test_invalid_best_match_does_not_fall_back_to_second_best(spark):
    catalog_df = make_df(spark, CATALOG, [(1, "", "piano"), (2, "b", "toy piano")])
    assert catalog.match_priority_terms(
        catalog_df, term_list(spark, ["Piano"])
    ).isEmpty()


def test_country_ties_are_broken_by_candidate_order(spark):
    codes = ["GB"] * 5 + ["US"] * 5 + ["DE"] * 7 + ["XW"] * 9
    corpus_df = make_df(
        spark,
        CORPUS,
        [
            make_listing(rank, releases=[("", code)] * 2)
            for rank, code in enumerate(codes)
        ],
    )
    candidates_df = country_list(spark, ["US", "GB", "DE", "FR", "US"])
    assert top_countries(corpus_df, candidates_df, 10).collect() == [
        ("DE", 7, 1),
        ("US", 5, 2),
        ("GB", 5, 3),
    ]

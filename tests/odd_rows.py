"""A small synthetic snapshot of edge cases: nulls, duplicates, ties, hot keys and malformed text."""

from __future__ import annotations

import json
import random
from datetime import timedelta

from tests.rows import START_TIME

INSTRUMENT_NAMES = [
    "piano",
    "Piano",
    " piano ",
    "pianno",
    "bass",
    "bass drum",
    '14" frame drum',
    "дазе",
    "ud",
    "o'o",
    "a|b",
    "",
]
COUNTRIES = ["US", "GB", "JP", "BR", "DE", "FR", "SE", "NO", "DK", "FI", "IS", "NZ"]
EDGE_CASE_COUNTRIES = [None, "", "us", " US", "XW"]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "199",
        "19xx-01-01",
        "20e2",
        "0000",
        "1949-12-31",
        "1950",
        "2026-12-31",
        "2027",
        " 1999",
        "+199",
    ),
    *(
        "١٩٩٩",
        "1975?",
        "1987-13-45",
        "2001-02-29",
        "2000-02-29",
        "1999-1-1",
        "1999-00",
        "1999-05\n",
        "1999-05-00",
    ),
]
EDGE_CASE_YEARS = [None, -1, 0, 1949, 9999, 65535, 65536]
STATUSES = [
    "Official",
    "Official",
    "OFFICIAL",
    "Official ",
    "Unofficial",
    "Bootleg",
    "",
    None,
]
TITLES = [
    None,
    "",
    "  ",
    "Unknown",
    "Lofol",
    " LOFOL ",
    "Lo  fol",
    "lo fol",
    "Café",
    "Café",
    'a"b\\c\n\t🎵',
]

# Deliberately malformed response bodies.
MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        "[]",
        "[{}]",
        "<html></html>",
        "{} trailing",
        "{}{}",
        "{},{}",
        "{}]}",
    ),
    *(
        "{'recording-count': 1}",
        '{"recording-count": 1, "recording-list": [{"id": "r1"}',
    ),
]
SPARSE_BODIES = [
    "{}",
    " {}\n",
    '{"error": "busy"}',
    '{"recording-count": null, "recording-list": null}',
]


def _generate_releases(rng: random.Random) -> list[dict | None] | None:
    def generate_release() -> dict | None:
        year = rng.randint(1945, 2026)
        date = rng.choice(
            [
                f"{year}",
                f"{year}-07",
                f"{year}-07-14",
                f"{year // 10}0",
                rng.choice(EDGE_CASE_DATES),
            ]
        )
        country = rng.choice(
            [
                "US",
                "US",
                rng.choice(COUNTRIES),
                rng.choice(COUNTRIES + EDGE_CASE_COUNTRIES),
            ]
        )
        return (
            None
            if rng.random() < 0.03
            else {"date": date, "country": country, "status": rng.choice(STATUSES)}
        )

    return (
        None
        if rng.random() < 0.03
        else [generate_release() for _ in range(rng.choice([0, 1, 1, 2, 3, 6]))]
    )


def _generate_recording_id(rng: random.Random, cardinality: int) -> str | None:
    return rng.choices(
        ["hot", f"r{rng.randrange(cardinality)}", None, ""], [25, 70, 3, 2]
    )[0]


def _generate_corpus(rng: random.Random) -> list[tuple]:
    ranks = [
        -(2**63),
        2**63 - 1,
        *range(2**60, 2**60 + 200),
        *rng.sample(range(-500, 10**7), 1300),
    ]
    rng.shuffle(ranks)
    instrument_pool = ["piano"] * 6 + INSTRUMENT_NAMES + [None]
    return [
        (
            rank,
            _generate_recording_id(rng, 2000),
            (
                rng.choice([rng.choice(TITLES), f"Tune {rng.randrange(400)}"])
                if index
                else "Long " * 900
            ),
            rng.choice([1, 1, None, *rng.sample(range(2, 60), 3)]),
            rng.choice(
                [
                    None,
                    [],
                    [None],
                    *[rng.choices(instrument_pool, k=size) for size in range(1, 8)],
                ]
            ),
            _generate_releases(rng),
        )
        for index, rank in enumerate(ranks)
    ]


def _generate_response_body(rng: random.Random) -> str | None:
    def generate_hit() -> dict | None:
        fields = {
            "id": _generate_recording_id(rng, 150),
            "title": rng.choice(TITLES[:5]),
            "release-list": _generate_releases(rng),
        }
        return (
            None
            if rng.random() < 0.02
            else {key: value for key, value in fields.items() if rng.random() < 0.95}
        )

    hits = [generate_hit() for _ in range(rng.randrange(8))]
    valid_body = json.dumps(
        {
            "recording-count": rng.randrange(400),
            "recording-list": hits,
            "extra": {"id": 1},
        }
    )
    return rng.choices(
        [valid_body, rng.choice(MALFORMED_BODIES), rng.choice(SPARSE_BODIES)], [7, 2, 1]
    )[0]


def _generate_search_log(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in rng.sample(range(10**6), 600):
        fetched_at = START_TIME + timedelta(
            minutes=5 * rng.randrange(90), microseconds=rng.choice([0, 0, 0, 1])
        )
        rows.append(
            (
                request_id,
                rng.choice([1, 1, 1, 1, 2, 3]),
                fetched_at,
                fetched_at + timedelta(minutes=rng.choice([0, 10, 11, 4000])),
                rng.choice(["US", "US", "US", "GB"]),
                rng.choice(["piano", "piano", "piano", "bass", "ud", "дазе", "", None]),
                rng.choice([100, 100, 100, 1]),
                rng.choice([0, 0, 0, 100, 300]),
                rng.choice([200] * 9 + [429, 503, None]),
                _generate_response_body(rng),
            )
        )
    return rows + rng.choices(rows, k=40) + rows[:1] * 100


def _generate_staging_and_facts(
    rng: random.Random, corpus: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    keys = sorted(
        {
            (row[1] or "gone", name)
            for row in corpus[:700]
            for name in row[4] or ()
            if name is not None
        }
    )
    staging = [
        (
            *key,
            rng.choice(TITLES),
            rng.choice(
                [1999, *rng.sample(range(1950, 2027), 3), rng.choice(EDGE_CASE_YEARS)]
            ),
            rng.choice(["US", *COUNTRIES[:4], *EDGE_CASE_COUNTRIES]),
        )
        for key in keys
    ]
    facts = [
        row[1:]
        for row in staging
        if None not in row and 0 <= row[3] <= 65535 and row[1] != "ud"
    ]
    duplicate_facts = [fact for fact in facts if fact[0] == "piano"][:30]
    return staging, facts + duplicate_facts + [
        ("retired", "Lofol", -5, ""),
        ("retired", "Lofol", 1951, "GB"),
    ]


def make_fixed_tables() -> dict[str, list]:
    """Return rows for the fixed-size tables, keyed by table name."""
    catalog = [
        *(
            ("i1", "bass drum"),
            (None, "bass"),
            ("i2", "bass"),
            ("i3", "piano"),
            ("i3", "Piano"),
            ("i4", "piano"),
        ),
        *(
            ("", "pianno"),
            ("i5", None),
            ("i6", ""),
            ("i7", "даже"),
            ("i8", "u"),
            ("i9", '14" frame drum'),
        ),
    ]
    saved_names = ["bass", "piano", '14" frame drum', "never played", "дазе", "", "o'o"]
    return {
        "instrument_catalog": [
            (10 * rank, *entry) for rank, entry in enumerate(catalog)
        ],
        "priority_terms": [
            (3, "Drum"),
            (1, "Piano"),
            (2, "Bass"),
            (4, "Theremin"),
            (5, "Pian"),
        ],
        "candidate_countries": list(enumerate([*reversed(COUNTRIES), "ZZ"], 1)),
        "saved_instruments": [
            (name, name or None, 10 * order) for order, name in enumerate(saved_names)
        ],
        "harvest_progress": [
            ("piano", 85, 100, False, START_TIME),
            ("bass", None, -5, None, None),
            ("дазе", 7, -3, True, START_TIME),
            ("o'o", 3, 9000, False, START_TIME),
            ("never played", 0, -1, False, START_TIME),
            ("retired", None, None, None, None),
        ],
    }


def generate_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every snapshot table, keyed by table name."""
    rng = random.Random(seed)
    corpus = _generate_corpus(rng)
    staging, trends = _generate_staging_and_facts(rng, corpus)
    source_tables = {
        "recording_corpus": corpus,
        "search_pages": _generate_search_log(rng),
    }
    return {
        **make_fixed_tables(),
        **source_tables,
        "staged_recordings": staging,
        "instrument_trends": trends,
    }

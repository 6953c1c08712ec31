"""Edge-case test data for the landed tables. All names, licences and corrupt files are synthetic."""

import csv
import gzip
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_LONG_ID = 2**63 - 2
_IDS = [None, -5, 0, _LONG_ID, _LONG_ID + 1, *range(1, 90), *[7] * 45]
_HOSTS = [None, _LONG_ID, *range(1, 40), *[3] * 20]
_TEXT = [
    None,
    "",
    "NA",
    "null",
    " NA",
    "plain",
    "Plain",
    " padded ",
    'say "hi", twice',
    '"',
    "two\r\nlines",
    "lone\rreturn",
    "ends in \\",
    "\n",
    "café",
    "café",
    "\U0001f3e1",
    "�",
    "12",
    "true",
    "#hash",
    "tab\there",
]
_PRICES = [
    None,
    "",
    "N/A",
    "$0.00",
    "-$12.00",
    "7d",
    "inf",
    "nan",
    "1e999",
    "€85",
    "$",
    "0x1p3",
    " $64.00 ",
    "2e2",
    ".5",
    "$1,234.50",
    "$100.25",
    "$12,345,678.00",
    *(f"${amount}.{amount % 97:02}" for amount in range(40, 400, 7)),
]
_NUMBERS = [
    None,
    "",
    "studio",
    "0",
    "-0.0",
    "0.5",
    "-2",
    " 2 ",
    "4,8",
    "3.",
    *["1", "1.0", "2"] * 4,
]
_BAD_DATES = [
    None,
    "",
    "N/A",
    "2025-02-29",
    "2026-3-4",
    "2026-03-04 ",
    "2026",
    "03/04/2026",
    "0000-00-00",
]
_DATES = [
    *_BAD_DATES,
    "1500-03-01",
    "2024-02-29",
    "2025-06-20",
    "2025-06-19",
    "2025-12-22",
    "2026-06-20",
    "2026-07-01",
]
_NIGHTS = [
    *_BAD_DATES,
    "1969-12-31",
    *(str(date(2026, 2, 20) + timedelta(day)) for day in range(75)),
]
_FLAGS = [None, "", "true", " t", "T", "F", *"tf" * 6]
_ROOMS = [
    None,
    "Yurt",
    "Entire  home",
    "\tENTIRE HOME ",
    "entire apartment",
    "private ROOM ",
    "Shared room",
    "Hotel room",
    *["Entire home/apt", "Private room"] * 6,
]
_AREAS = [None, "NA", "centre", "Centre ", *["Centre"] * 12, *"abcdefghijk"]
_AMENITIES = [
    None,
    "[]",
    '["Lift"]',
    '["Lift", "lift", " Lift", null, "Lift"]',
    '["Caf\\u00e9", "40\\" screen", ""]',
    "[null]",
    '["Lift", 3]',
    '[["Lift"]]',
    '["Lift", "Kett',
    "['Lift']",
    '["Lift"] extra',
    '{"a": "Lift"}',
    ' ["Café"]\n',
]
_QUOTE = '{"quote": {"currency": %s, "raw_price_line_items": %s}}'
_ITEMS = '[{"amount": "12.50", "item_type": "fee"}, null, {"amount": "-3", "item_type": null}, {"amount": "$5"}, {}]'
_QUOTES = [
    None,
    "null",
    "[]",
    '{"quote": null}',
    _QUOTE % ('"USD"', _ITEMS),
    _QUOTE % ("null", _ITEMS),
    _QUOTE % ('"usd"', "[]"),
    _QUOTE % ('"EUR"', "null"),
    (_QUOTE % ('"CUT"', _ITEMS))[:-1],
    _QUOTE % ('"TAIL"', _ITEMS) + "}",
    _QUOTE % ("'ONE'", _ITEMS),
    "[" + _QUOTE % ('"LIST"', _ITEMS) + "]",
]
_LICENCES = [
    *[None, "Exempt", "1.#IND"] * 150,
    " ab-1",
    "AB-1 ",
    "\tab-1",
    *(f"L{number}" for number in range(40)),
]

LISTING_FIELDS = {
    "id": _IDS,
    "name": _TEXT,
    "description": _TEXT,
    "host_id": _HOSTS,
    "host_name": _TEXT,
    "host_since": _DATES,
    "host_response_rate": [None, "N/A", "95%", "95", "150%", "0%", "-0%", "n.a."],
    "host_acceptance_rate": [None, "80%"],
    "host_is_superhost": _FLAGS,
    "host_identity_verified": ["true", "FALSE"],
    "instant_bookable": ["True", "false", *["True"] * 80, None],
    "neighbourhood": _TEXT,
    "neighbourhood_cleansed": _AREAS,
    "latitude": [
        None,
        "91",
        "north",
        "90",
        *(f"{60 + step * 0.0009:.5f}" for step in range(12)),
        *["60"] * 6,
    ],
    "longitude": [
        None,
        "180.5",
        "180",
        "-180",
        *(f"{s * (180 - n * 0.0021):.5f}" for n in range(6) for s in (1, -1)),
    ],
    "property_type": _TEXT,
    "room_type": _ROOMS,
    "accommodates": ["1", " 2", "+3", "-4", None],
    "bathrooms": _NUMBERS,
    "bathrooms_text": [
        None,
        "1.5 shared baths",
        "Half-bath",
        "1.2.3",
        "0 baths",
        "approx. 2",
        "1.#IND",
    ],
    "bedrooms": _NUMBERS,
    "amenities": _AMENITIES,
    "price": _PRICES,
    "price_quote_raw": _QUOTES,
    "minimum_nights": ["1", "2", "30", "99999999999999999999"],
    "availability_30": [None, "0", "3", "12", "30", "many"],
    "calendar_updated": [None, "", "None"],
    "number_of_reviews": _NUMBERS,
    "number_of_reviews_ltm": ["1e2", "2.50", None],
    "last_review": _DATES,
    "review_scores_rating": _NUMBERS,
    "review_scores_cleanliness": [*[None] * 60, *"abcdefg"],
    "review_scores_communication": [None],
    "license": _LICENCES,
    "reviews_per_month": _NUMBERS,
}
_CALENDAR_FIELDS = {
    "listing_id": [*_IDS[:30], *[7] * 15, 500],
    "date": _NIGHTS,
    "available": _FLAGS,
    "price": _PRICES,
    "adjusted_price": [None, "NA"],
    "minimum_nights": ["1", "2"],
    "maximum_nights": ["30", "2147483647", None],
}
_UPDATED_FIELDS = (
    "id",
    "name",
    "host_id",
    "host_name",
    "host_since",
    "host_response_rate",
    "host_is_superhost",
    "neighbourhood_cleansed",
    "property_type",
    "room_type",
    "bathrooms",
    "bedrooms",
    "price",
    "last_review",
    "reviews_per_month",
)

# Columns missing from each city's header. 'Priceless' has no prices and 'Deserted' has no rows.
_NULL_COLUMNS_BY_CITY = {
    "Priceless": (),
    "007": ("bathrooms",),
    "a=b: 100%": ("neighbourhood_cleansed", "description"),
    "_Île+Ré": ("host_since", "reviews_per_month"),
    "Deserted": ("license",),
    "St. O'Hot [*]": (),
}
_UNLISTED_CITY = "Unlisted"
_CITY_ORDER = {city: 10 * index for index, city in enumerate(_NULL_COLUMNS_BY_CITY)} | {
    _UNLISTED_CITY: 15
}
_WEIGHTED_CITIES = [
    *(city for city in _CITY_ORDER if city != "Deserted"),
    *["St. O'Hot [*]"] * 2,
]

# This hour does not exist in the test session's time zone because of the DST transition.
_DST_GAP_START = datetime(2026, 3, 8, 2, 0)

_COLUMN_TYPES = {
    **dict.fromkeys(
        (
            "row_ord",
            "source_ord",
            "id",
            "host_id",
            "listing_id",
            "reviewer_id",
            "update_id",
        ),
        pa.int64(),
    ),
    **dict.fromkeys(
        ("scraped_at", "run_start", "run_end", "start_time", "end_time"),
        pa.timestamp("us"),
    ),
    "batch_no": pa.int32(),
    "snapshot_date": pa.date32(),
    "listings_header": pa.list_(pa.string()),
    "files": pa.list_(pa.struct([("file_key", pa.string()), ("url", pa.string())])),
    "content": pa.binary(),
}


def to_csv_bytes(rows: list[list], line_terminator: str = "\n") -> bytes:
    """Serialize rows as UTF-8 encoded CSV."""
    buffer = io.StringIO()
    csv.writer(
        buffer, lineterminator=line_terminator, quoting=csv.QUOTE_NONNUMERIC
    ).writerows(rows)
    return buffer.getvalue().encode()


def _generate_row(rng: random.Random, fields: dict[str, list]) -> dict:
    return {name: rng.choice(values) for name, values in fields.items()}


def _generate_city_rows(
    rng: random.Random, fields: dict[str, list], num_rows: int
) -> list[dict]:
    cities = rng.choices(_WEIGHTED_CITIES, k=num_rows)
    rows = [
        {"city": city, "source_ord": _CITY_ORDER[city], **_generate_row(rng, fields)}
        for city in cities
    ]
    return rows + rng.choices(rows, k=num_rows // 10)


def _generate_listings(rng: random.Random) -> list[dict]:
    rows = _generate_city_rows(rng, LISTING_FIELDS, 900)
    null_cols = _NULL_COLUMNS_BY_CITY | {"Priceless": ("price",), _UNLISTED_CITY: ()}
    ordinals = rng.sample(range(-50, 5000), len(rows))
    return [
        {"row_ord": ordinal} | row | dict.fromkeys(null_cols[row["city"]])
        for ordinal, row in zip(ordinals, rows)
    ]


def _generate_reviews(rng: random.Random) -> list[dict]:
    fields = {
        "listing_id": _IDS,
        "id": [None, *range(300)],
        "date": _DATES,
        "reviewer_id": _HOSTS,
    }
    fields |= {"reviewer_name": _TEXT, "comments": _TEXT}
    return [
        {name: row[name] for name in ("city", *fields)}
        for row in _generate_city_rows(rng, fields, 700)
    ]


def _generate_updates(
    rng: random.Random, fields: dict[str, list], num_rows: int
) -> list[dict]:
    meta_fields = {
        "batch_no": [1, 2, 5],
        "city": ["007", "a=b: 100%", "Newcomer"],
        "snapshot_date": [date(2026, 3, day) for day in (1, 8, 15, 22)],
        "scraped_at": [
            _DST_GAP_START + timedelta(minutes=30 * step)
            for step in (-2, -1, 0, 1, 2, 3, 2000)
        ],
    }
    return [
        {"update_id": uid, **_generate_row(rng, meta_fields | fields)}
        for uid in rng.sample(range(10**6), num_rows)
    ]


def _generate_listing_updates(rng: random.Random) -> list[dict]:
    rows = _generate_updates(
        rng, {name: LISTING_FIELDS[name] for name in _UPDATED_FIELDS}, 500
    )
    unpriced_snapshot = ("a=b: 100%", date(2026, 3, 22))
    fixed_values = {"name": None, "room_type": "Yurt", "price": "$5"}
    rows = [
        row | fixed_values if row["id"] in range(60, 90) and rng.random() < 0.7 else row
        for row in rows
    ]
    return [
        (
            row | {"price": "N/A"}
            if (row["city"], row["snapshot_date"]) == unpriced_snapshot
            else row
        )
        for row in rows
    ]


def _generate_run_log(rng: random.Random) -> list[dict]:
    rows = []
    for run in range(24):
        run_start = _DST_GAP_START + timedelta(
            hours=7 * (run // 2), microseconds=250_000 * (run % 2)
        )
        run_end = rng.choice(
            [None, run_start + timedelta(seconds=rng.randrange(10**7) / 1000 + 0.0001)]
        )
        for city in rng.sample(list(_NULL_COLUMNS_BY_CITY), 4):
            start = run_start.replace(microsecond=0) + timedelta(
                hours=rng.choice([0, 7])
            )
            status = (
                "failed"
                if city == "007"
                else rng.choice(["success", "success", "failed", "Success", None])
            )
            city_times = {
                "start_time": start,
                "end_time": rng.choice([None, start + timedelta(seconds=rng.random())]),
            }
            error = 'bad "file"\nsecond line' if status == "failed" else None
            run_times = {"run_start": run_start, "run_end": rng.choice([None, run_end])}
            outcome = {
                "source_ord": _CITY_ORDER[city],
                "city": city,
                "status": status,
                "error": error,
            }
            rows.append(run_times | outcome | city_times)
    return rows + rng.choices(rows, k=10)


def _generate_town_csv(
    rng: random.Random, fields: dict[str, list], num_rows: int, exclude: tuple = ()
) -> bytes:
    header = rng.sample(
        [name for name in fields if name not in exclude],
        len(fields.keys() - set(exclude)),
    )
    records = [[rng.choice(fields[name]) for name in header] for _ in range(num_rows)]
    line_terminator = rng.choice(["\n", "\r\n"])
    return rng.choice([b"", b"\xef\xbb\xbf"]) + to_csv_bytes(
        [header, *records, [], *records[:1]], line_terminator
    )


def _generate_town_files(rng: random.Random) -> dict[str, dict[str, bytes | None]]:
    listing_fields = LISTING_FIELDS | {
        "id": [*_IDS, "12.5", "9" * 20],
        "City": _TEXT,
        "city": _TEXT,
        "a.b `c`": _TEXT,
    }

    def make_listings(num_rows: int = 40, exclude: tuple = ()) -> bytes:
        return _generate_town_csv(rng, listing_fields, num_rows, exclude)

    def make_calendar(num_rows: int = 300, exclude: tuple = ()) -> bytes:
        return _generate_town_csv(rng, _CALENDAR_FIELDS, num_rows, exclude)

    overrides_by_town = {
        "Cut off": {"calendar.csv.gz": gzip.compress(make_calendar())[:-20]},
        "Sound + well": {},
        "Error page": {"listings.csv.gz": b"<html>Not found</html>"},
        "Zipped page": {
            "listings.csv.gz": gzip.compress(b"<html>\nNot found\n</html>")
        },
        "Старый 100%": {
            "listings.csv.gz": gzip.compress(
                make_listings(exclude=("bathrooms", "neighbourhood_cleansed", "City"))
            )
        },
        "Latin": {"neighbourhoods.csv": "neighbourhood\nCafé\n".encode("latin-1")},
        "Open quote": {
            "neighbourhoods.csv": b'neighbourhood_group,neighbourhood\n,"Centre\n'
        },
        "Headers only": {
            "listings.csv.gz": gzip.compress(make_listings(0)),
            "calendar.csv.gz": gzip.compress(make_calendar(0)),
        },
        "..": {},
        "Long record": {
            "calendar.csv.gz": gzip.compress(make_calendar() + b"1,2,3,4,5,6,7,8\n")
        },
        "Short record": {"listings.csv.gz": gzip.compress(make_listings() + b"1,2\n")},
        "Few columns": {
            "listings.csv.gz": gzip.compress(
                make_listings(exclude=("price", "bedrooms"))
            ),
            "calendar.csv.gz": gzip.compress(make_calendar(exclude=("date",))),
        },
        "Blank": {"neighbourhoods.csv": b"\n\n", "calendar.csv.gz": b""},
        "Lost file": {"calendar.csv.gz": None},
        "_Last: 007": {"reviews.csv.gz": b"damaged, but never read"},
    }
    return {
        town: {
            "listings.csv.gz": gzip.compress(make_listings()),
            "calendar.csv.gz": gzip.compress(make_calendar()),
            "neighbourhoods.csv": b"neighbourhood_group,neighbourhood\n,Centre\n,\nEast,Centre\n,NA\n,a",
        }
        | overrides
        for town, overrides in overrides_by_town.items()
    }


def _generate_towns(rng: random.Random) -> tuple[list[dict], list[dict]]:
    manifest, blobs = [], {
        "store://unlisted/listings.csv.gz": b"unlisted",
        "store://old/neighbourhoods.csv": b"old",
    }
    for index, (town, files) in enumerate(_generate_town_files(rng).items()):
        urls = {"superseded": "store://old/neighbourhoods.csv"}
        urls |= {name.partition(".")[0]: f"store://{index}/{name}" for name in files}
        urls |= {"never_came": "store://nowhere/listings.csv.gz", "no_url": None}
        entries = [{"file_key": key, "url": url} for key, url in urls.items()]
        manifest.append({"city": town, "source_ord": 3 * index - 4, "files": entries})
        blobs |= {
            f"store://{index}/{name}": content
            for name, content in files.items()
            if content is not None
        }
    manifest.append({"city": "No files", "source_ord": 999, "files": []})
    return manifest, [
        {"url": url, "content": content} for url, content in blobs.items()
    ]


def write_edge_case_tables(output_dir: Path, empty: bool = False, seed: int = 0) -> str:
    """Write all landed tables to ``output_dir`` and return its path. If ``empty``, only ``city_sources`` has rows."""
    rng = random.Random(seed)
    city_sources = [
        {
            "city": city,
            "source_ord": _CITY_ORDER[city],
            "snapshot_date": date(2026, 2, 20),
            "listings_header": sorted(
                (name for name in LISTING_FIELDS if name not in missing_cols),
                key=lambda _: rng.random(),
            ),
        }
        for city, missing_cols in _NULL_COLUMNS_BY_CITY.items()
    ]
    manifest, town_files = _generate_towns(rng)
    tables = {
        "city_sources": city_sources,
        "raw_listings": _generate_listings(rng),
        "raw_calendar": _generate_city_rows(rng, _CALENDAR_FIELDS, 6000),
        "raw_neighbourhoods": _generate_city_rows(
            rng, {"neighbourhood_group": _TEXT, "neighbourhood": _AREAS}, 50
        ),
        "raw_reviews": _generate_reviews(rng),
        "listing_updates": _generate_listing_updates(rng),
        "calendar_updates": _generate_updates(rng, _CALENDAR_FIELDS, 3000),
        "town_manifest": manifest,
        "town_files": town_files,
        "run_log": _generate_run_log(rng),
    }
    for name, rows in tables.items():
        schema = pa.schema(
            [(column, _COLUMN_TYPES.get(column, pa.string())) for column in rows[0]]
        )
        output_rows = [] if empty and name != "city_sources" else rows
        pq.write_table(
            pa.Table.from_pylist(output_rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)

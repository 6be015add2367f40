"""Generate all input tables from small value pools so that ties, nulls, duplicates and key collisions are common.

The malformed identifiers, amounts and strings are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import make_arrow_table
from tillroll.sources.schemas import SCHEMAS, to_ddl

REVIEWERS = [5000000001, 5000000001, 5000000002, 5000000003, 5000000004, 77]
PRODUCTS = [f"p-{i}" for i in range(40)]
GUIDS = [
    template.format(i) for i in range(25) for template in ("g-{}", "g-{}", " G-{} ")
] + ["", " ", "\tg-1"]
CODES = [template.format(i) for i in range(90) for template in ("AB-{}", " ab {}")] + [
    "",
    " ",
    "--",
    "N/A",
] * 6
BARCODES = [
    template.format(i) for i in range(90) for template in ("4{}", "04{}", "4-{}")
] + ["", " ", "N/A"] * 15
BRANDS = ["Vornelka"] * 5 + ["VORNELKA", " Vornelka", "", "Él/va & Co.", "él/VA & co."]
TEXTS = [
    "",
    " ",
    "a",
    "b",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "old\r\nlines\r",
    "防水 😀",
    "#1",
    "[]",
]
ZEROS = ["0", ".00", "-0.0", " 0 ", "\t0", "0e3"]
AMOUNTS = [*ZEROS, "2", " 3 ", "+1.", "-1", "4.5", "700", "$4.50", "4,50", "", " ", "."]
NAMES = [
    "",
    "--",
    "Red Oak Shelf 2m",
    "red oak shelf",
    "SHELF, oak red 2m new",
    "Oak oak",
    " oak ",
    "blue pine box",
]
DAYS = [
    date(2025, 8, 20) + timedelta(offset)
    for offset in (0, 11, 12, 41, 42, 43, 44, 50, 57, 63, 64, 65, 72, 74)
]
TIMES = [
    datetime(day.year, day.month, day.day)
    + timedelta(minutes=minutes, microseconds=micros)
    for day in DAYS
    for minutes, micros in (
        (0, 0),
        (30, 0),
        (60, 0),
        (60, 1),
        (90, 2),
        (150, 0),
        (1440, -1),
    )
]


def write_messy_tables(output_dir: Path, seed: int) -> str:
    """Write all generated tables as Parquet and return the output directory."""
    for name, rows in _generate_tables(random.Random(seed)).items():
        pq.write_table(
            make_arrow_table(to_ddl(SCHEMAS[name]), rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_values(*pools):
        return tuple(
            None if rng.random() < 0.08 else rng.choice(pool) for pool in pools
        )

    def sample_structs(*pools):
        return [
            None if rng.random() < 0.05 else sample_values(*pools)
            for _ in range(rng.randrange(4))
        ]

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def generate_rows(count, ids, *pools):
        return with_duplicates(
            [(rng.choice(ids), *sample_values(*pools)) for _ in range(count)]
        )

    def generate_review_event(event_id):
        attempt_types = [
            "Automatic",
            "Automatic",
            "Manual",
            "Manual",
            "Audit",
            "automatic",
        ]
        attempts = sample_structs(
            TIMES, REVIEWERS, [None, None, 1, 2], attempt_types, [100, 100, 100, 99, 40]
        )
        buckets = ["Manual", "Automatic", "manual"], ["Review", "Matched", "Review "]
        document = sample_values(GUIDS, PRODUCTS[:6])
        return event_id, *sample_values(
            range(110),
            range(250),
            range(4),
            TIMES,
            *buckets,
            [document],
            [attempts],
            TIMES,
        )

    status_times = [
        *TIMES,
        *TIMES[21:28] * 5,
        datetime(2025, 6, 1),
        datetime(2025, 6, 30),
        datetime(2025, 7, 1),
    ]
    urls = [f"u{i}" for i in range(30)]
    stores = ["Yard", " YARD ", "", "Dépôt"]
    matched_product_ids = [*PRODUCTS[:6], None, None, None, "gone"]
    terms = [
        sample_structs(range(3), ["Active", "Active", "Expired", "active"])
        for _ in range(10)
    ]
    listing_ids = [*map(str, range(60)), " 1", "01", "1.0", *["7"] * 45]
    return {
        "review_events": with_duplicates(
            [generate_review_event(i) for i in range(400)]
        ),
        "receipt_lines": generate_rows(
            150,
            GUIDS,
            NAMES,
            TIMES,
            TIMES,
            range(6),
            AMOUNTS,
            AMOUNTS,
            matched_product_ids,
            ["app"],
            [100, 60],
            CODES,
            stores,
        ),
        "user_accounts": [
            (5000000001, "AVREL", "brindock"),
            (5000000002, "ÉMRIK", "Falvane"),
            (5000000003, "Émrik", "Falvane"),
            (5000000004, None, "Corvath"),
            (5000000005, "Ivrin", "Joskell"),
            (5000000006, " Ivrin", "Joskell"),
        ],
        "product_catalog": [
            (uuid, *sample_values(CODES, CODES, CODES, NAMES, BARCODES))
            for uuid in PRODUCTS[1:]
        ],
        "scraped_products": generate_rows(
            260,
            [*range(60), *[7] * 9, None],
            BRANDS,
            CODES,
            NAMES,
            urls,
            TEXTS,
            CODES,
            BARCODES,
        ),
        "scrape_status": generate_rows(
            70, urls, ["Success", "Success", "Success", "Failed", "success"]
        ),
        "vendor_products": generate_rows(
            300,
            range(150),
            listing_ids,
            BRANDS,
            NAMES,
            CODES,
            BARCODES,
            TEXTS,
            TEXTS,
            TEXTS,
        ),
        "rebate_products": generate_rows(12, range(8), PRODUCTS[:6], terms),
        "rebate_suppliers": [(1, "One"), (2, None), (11, " One ")],
        "rebates": generate_rows(
            120,
            range(60),
            [1, 2, 10, 11, 99],
            range(1, 12),
            range(2),
            DAYS,
            DAYS,
            TIMES[21:70:7],
        ),
        "rebate_line_links": generate_rows(60, range(65), range(24)),
        "supplier_line_items": generate_rows(
            70, range(22), GUIDS, range(110), range(2), TIMES[21:70:7]
        ),
        "rebate_status_history": with_duplicates(
            [
                (
                    i,
                    *sample_values(
                        [*range(65), *[3] * 40], [1, 2, 2, 4, 6, 10], status_times
                    ),
                )
                for i in range(400)
            ]
        ),
    }

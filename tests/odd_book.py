"""Test inputs sampled from small pools of edge-case values, so that joins combine edge cases.

All names, numbers and corrupted values are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.landing import Landing, make_message

NAN, INFINITY = float("nan"), float("inf")

NAMES = [
    " DOE ,  jane ",
    "doe, mary ann",
    "doe, jo, jr",
    "jo  doe",
    "robin",
    "",
    ",",
    "élan\tØS x",
]
BOROUGHS = ["North"] * 5 + ["NORTH", "Tørn", "South ", "", None]
ZIP_CODES = ["00120", "00120", "120", "", None]
DAY_FIRST_DATES = [
    "03-04-2001",
    "29-02-2000",
    "31-02-2001",
    "3-4-2001",
    "2001-04-03",
    "",
    None,
]
SEVERITIES = [
    "Total Loss",
    "Major Damage",
    "Minor Damage",
    "Trivial Damage",
    "total loss",
    None,
]
TYPES = ["Multi-vehicle Collision", "Parked Car", "Vehicle Theft", "", None]
FILING_DATES = [
    *[
        "2020-06-15",
        "2020-01-01",
        "2020-12-31",
        "2021-01-01",
        "2022-3-7",
        "2023-02-03T10:00",
    ]
    * 3,
    *[
        "2015-01-01",
        "2021-05-01",
        "2024-05-04",
        "2025-08-16",
        " 2020-07-01 ",
        "2020",
        "2020-05",
    ],
    *[
        "2020-02-30",
        "2020/06/15",
        "+2020-06-15",
        "20200-06-15",
        "2020-06 10:00",
        "pending",
        None,
    ],
]
INVALID_TIMESTAMPS = [
    "2020-06-01T10:00:00Z",
    "2020-06-01 25:00:00",
    " 2020-06-01 10:00:00",
    "",
    None,
]
SPEEDS = [20.5, 30.0, 30.0, 40.25, 45.0, 45.5, 70.0, 0.0, -1.0, None]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"[]",
    b"PING",
    b'{"speed": 1',
    b"\xff\xfe",
    b'{"speed": 1} 2',
]


def write_edge_case_dataset(landing: Landing, seed: int = 7) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def random_key(prefix: str, cardinality: int, skewed: bool = False) -> str | None:
        number = 0 if skewed and rng.random() < 1 / 3 else rng.randrange(cardinality)
        return choice(
            [f"{prefix}{number}"] * 17 + [f"{prefix.lower()}{number}", "", None]
        )

    def random_amount(max_amount: int) -> Decimal | None:
        return choice(
            [Decimal(rng.randrange(-100, max_amount * 100)) / 100] * 6
            + [Decimal(1000), 0, None]
        )

    def random_reading() -> dict:
        event_time = datetime(2020, 5, 31, 21) + timedelta(
            seconds=300 * rng.randrange(90) + choice([0, 1])
        )
        return {
            "chassis_no": random_key("V", 25, skewed=True),
            "event_timestamp": choice(
                [str(event_time)] * 30 + ["1970-01-01 00:00:00", *INVALID_TIMESTAMPS]
            ),
            "speed": choice(SPEEDS),
            "latitude": choice([40.5, 41.25, 90.0, -90.0, 90.5, None]),
            "longitude": choice([-73.5, 2.75, 180.0, -180.5, 0.0, None]),
        }

    def write_batches(
        name: str, rows: list[dict], duplicates: int = 0, **extra_columns: str
    ) -> None:
        rows = rows + rng.choices(rows, k=duplicates)
        rng.shuffle(rows)
        landing.deliver(name, rows[::2], **extra_columns)
        landing.deliver(name, rows[1::2], **extra_columns)

    customers = [
        {
            "customer_id": choice([customer_id] * 12 + [None]),
            "name": choice([*NAMES, None]),
            "date_of_birth": choice(DAY_FIRST_DATES),
            "borough": choice(BOROUGHS),
            "zip_code": choice(ZIP_CODES),
            "_rescued_data": choice([None, '{"note": "' + "é" * 40_000 + '"} ']),
        }
        for customer_id in [*range(40), 3, 4, -(2**63), 2**63 - 1]
    ]
    policies = [
        {
            "policy_no": random_key("P", 60),
            "cust_id": choice([0] * 4 + [rng.randrange(44)] * 8 + [None]),
            "chassis_no": random_key("V", 40),
            "pol_eff_date": choice([date(2020, 1, 1)] * 8 + [date(2021, 5, 1), None]),
            "pol_expiry_date": choice(
                [date(2020, 12, 31)] * 8 + [date(2015, 1, 1), None]
            ),
            "make": choice(["Aro", "aro", "Belt", None]),
            "model_year": choice([2015, 2019, 0, 9999, None]),
            "sum_insured": random_amount(9000),
            "premium": choice([random_amount(900), Decimal("-12.50")]),
        }
        for _ in range(90)
    ]
    claims = [
        {
            "claim_no": random_key("C", 400),
            "policy_no": random_key("P", 62, skewed=True),
            "claim_date": choice(FILING_DATES),
            "date": choice(
                ["2020-06-01"] * 5
                + ["2020-05-31", "2020-6-1", "2020-06-01 10:00", None]
            ),
            "license_issue_date": choice(DAY_FIRST_DATES),
            "hour": choice([0, 1, 2, 3, 22, 23, 24, -1, 2**31 - 1, None]),
            "age": choice([13, 14, 40, 109, 110, None]),
            "type": choice(TYPES),
            "severity": choice(SEVERITIES),
            **{
                column: random_amount(2000)
                for column in ("injury", "property", "vehicle", "total")
            },
        }
        for _ in range(500)
    ]
    readings = [random_reading() for _ in range(1200)]
    readings += [
        {**random_reading(), "chassis_no": "V7", column: NAN}
        for column in ("speed", "latitude")
    ]
    write_batches("customers", customers, duplicates=4)
    write_batches("policies", policies, duplicates=6)
    write_batches("claims", claims, duplicates=30)
    write_batches("telemetry", readings, duplicates=100)

    def random_payload() -> bytes | None:
        overrides = choice(
            [{}] * 8
            + [{"speed": "33.5"}, {"speed": "n/a"}, {"chassis_no": 7}, {"x": [1]}]
        )
        return choice(
            [json.dumps({**random_reading(), **overrides}).encode()] * 40
            + MALFORMED_PAYLOADS
        )

    start = datetime(2020, 5, 31, 22, 0, 0, 500_000)
    messages = [
        make_message(
            offset,
            random_payload(),
            shard,
            broker_time=start + timedelta(minutes=index),
        )
        for shard in (0, 1)
        for index, offset in enumerate([*range(150), *range(32_700, 32_850)])
    ]
    write_batches("telemetry_messages", messages, duplicates=60)

    def make_file_rows(paths: list[str]) -> list[dict]:
        modification_times = [
            datetime(2020, 12, 31, 23, 59, 59, 999_000),
            datetime(2021, 1, 1),
            datetime(2001, 1, 1),
        ]
        return [
            {
                "path": path,
                "modification_time": choice(modification_times),
                "length": 4,
                "content": b"text",
            }
            for path in paths
        ]

    edge_case_filenames = [
        "a+b 5%.jpg",
        "x.jpg.bak",
        "x_jpg",
        "x.jpeg",
        "x.JPG",
        "jpg",
        "k=v/[1]*.jpg",
    ]
    claim_paths = [f"/claims/new/i{number}.jpg" for number in range(500)]
    claim_paths += [
        f"/claims/resent/{name}" for name in ["i0.jpg", "i1.jpg", *edge_case_filenames]
    ]
    suffixes = ["ok.png", "minor.png", "major.png", "Ok (2).png", "ok(2).png", "ok.PNG"]
    training_paths = [f"/training/{number}-{choice(suffixes)}" for number in range(80)]
    write_batches("claim_images", make_file_rows(claim_paths))
    write_batches("training_images", make_file_rows(training_paths))

    metadata_rows = [
        {
            "image_name": choice(
                [f"i{rng.randrange(520)}.jpg"] * 60 + ["i0.jpg", "x.jpg", "", None]
            ),
            "image_id": choice(["007", ' a,"b" ', "côté\\", "two\nlines", "", None]),
            "claim_no": random_key("C", 420),
            "chassis_no": random_key("V", 40),
            "source_file": choice(
                ["links.csv", "more links+.csv", "50%.csv", "x.csv", "y.csv"]
            ),
        }
        for _ in range(500)
    ]
    write_batches(
        "claim_images_metadata", metadata_rows, duplicates=20, source_file="string"
    )

    def random_features() -> list | None:
        values = [rng.gauss(0, 1) for _ in range(16)]
        invalid = [
            [*values[1:], invalid_value]
            for invalid_value in (None, NAN, INFINITY, -INFINITY)
        ]
        extreme = [[0.0] * 16, [1e30, *values[1:]]]
        return choice(
            [values] * 50 + [None, [], values[1:], [*values, 1.0], *invalid, *extreme]
        )

    def make_model(version: int, aliases: list[str], labels: list[str]) -> dict:
        classes = [
            {
                "label": label,
                "bias": 0.5,
                "weights": [rng.gauss(0, 1) for _ in range(16)],
            }
            for label in labels
        ]
        return {"model_version": version, "aliases": aliases, "classes": classes}

    paths = claim_paths[5:] + training_paths[5:]
    write_batches(
        "image_features",
        [{"path": path, "features": random_features()} for path in paths],
    )
    models = [
        make_model(1, ["prod"], ["ok", "major"]),
        make_model(2, [], ["it's", "unheard of"]),
        make_model(4, ["old", "prod"], ["minor", "ok", "major"]),
        make_model(9, [], ["major", "minor", "ok"]),
    ]
    write_batches("damage_models", models)
    locations = [
        ("North, 00120", 40.7, -74.0),
        ("North, 120", None, 3.0),
        (", ", -40.5, 106.5),
    ]
    write_batches(
        "gazetteer",
        [dict(zip(("address", "latitude", "longitude"), row)) for row in locations],
    )
    landing.deliver("claims_rules", [])

    def make_cdc_events(rows: list[dict], key_column: str, *new_keys) -> list[dict]:
        operations = ["insert", "delete", *["update"] * 4] * 3 + [
            "UPDATE",
            "lock",
            None,
        ]
        commit_times = [
            "2014-01-01",
            "2020-06-15 23:59:59",
            "2020-06-16",
            "2021-01-01",
            "2026-01-01",
        ]
        keys = [row[key_column] for row in rows[::2]] + [*new_keys, None] * 2
        return [
            {
                **choice(rows),
                key_column: choice(keys),
                "change_no": 3 * index,
                "operation": choice(operations),
                "committed_at": datetime.fromisoformat(choice(commit_times)),
            }
            for index in range(len(rows))
        ]

    write_batches(
        "customer_changes",
        make_cdc_events(customers, "customer_id", 41, 42),
        duplicates=5,
    )
    write_batches(
        "policy_changes",
        make_cdc_events(policies, "policy_no", "P0", "P0", "P61"),
        duplicates=9,
    )
    write_batches(
        "claim_changes",
        make_cdc_events(claims, "claim_no", "C410", "C411"),
        duplicates=30,
    )
    return landing.folder

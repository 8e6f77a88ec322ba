"""Tests for audits and decision reports on a small dataset with hand-calculated expected rows.

All people, vehicles and claims are synthetic.
"""

import math
from datetime import date, datetime

import pytest

from claimflow import tables
from claimflow.jobs import JOBS
from tests.comparison import assert_rows_equal
from tests.landing import Landing

COLLISION = "Multi-vehicle Collision"
THEFT = "Vehicle Theft"
RELEASE = "release funds"
HOLD = "claim needs more investigation"
WITHIN = "claim value in the range of premium"
BEYOND = "claim value more than premium"
POLICY_TERM = (date(2020, 1, 1), date(2020, 12, 31))


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def model(version: int, aliases: list[str], ok_bias: float) -> dict:
    """Build a model that predicts "major" if the first feature exceeds `ok_bias`, else "ok"."""
    classes = table(
        "label bias weights",
        ("major", 0.0, [1.0] + [0.0] * 15),
        ("ok", ok_bias, [0.0] * 16),
    )
    return {"model_version": version, "aliases": aliases, "classes": classes}


EXAMPLE_DATASET = {
    "customers": table(
        "customer_id borough zip_code", (1, "North", "1"), (2, "South", "2"), (3,)
    ),
    "gazetteer": table("address latitude longitude", ("North, 1", 0.0, 0.0)),
    "policies": table(
        "policy_no cust_id chassis_no make sum_insured premium pol_eff_date pol_expiry_date",
        ("P1", 1, "V1", "Aro", 1000, -100, *POLICY_TERM),
        ("P2", 2, "V2", "Aro", 1000, 300, *POLICY_TERM),
        ("P3", 3, "V3", "Belt", 1000, 0, *POLICY_TERM),
        ("P4", 9, None, None, 1000, 50),
    ),
    "claims": table(
        "claim_no policy_no total claim_date type severity date hour",
        ("A", "P1", 500, "2020-06-02", COLLISION, "Total Loss", "2020-06-01", 10),
        ("B", "P1", 2000, "2020-07-01", THEFT, "Total Loss", "2020-06-01", 8),
        ("C", "P1", 700, "2021-01-01", COLLISION, "Minor Damage", "2020-06-01", 24),
        ("D", "P2", 800, "2020-06-02", COLLISION, "Total Loss", "2020-06-01", 10),
        ("E", "P3", 10),
        ("F", "P4", 20),
        ("G", "P9", 30),
        (None, "P2", 40),
        ("H", "P2", 60),
        ("I", "P2", 100),
    ),
    "telemetry": table(
        "chassis_no event_timestamp speed latitude longitude",
        ("V1", "2020-06-01 10:00:00", 40.0, 5.0, 5.0),
        ("V1", "2020-06-01 10:59:59", 60.0, 0.0, 1.0),
        ("V1", "2020-06-01 10:59:59", None, 91.0, 0.0),
        ("V1", "2020-06-01 11:00:00", 20.0, 7.0, 7.0),
        ("V2", "2019-01-01 00:00:00", 90.0, 3.0, 4.0),
        ("unclaimed", "2020-06-01 10:30:00", 10.0, 1.0, 1.0),
    ),
    "claim_images": table(
        "path", *((f"/{name}.jpg",) for name in ("a", "b", "c", "x", "old/x"))
    ),
    "image_features": table(
        "path features",
        *((f"/{name}.jpg", [value] * 16) for name, value in zip("abc", (1, 3, 3))),
    ),
    "claim_images_metadata": table(
        "image_name claim_no chassis_no",
        ("a.jpg", "A", "V1"),
        ("b.jpg", "B", "V2"),
        ("c.jpg", "C"),
        ("c.jpg", "D"),
        ("lost.jpg", "I"),
        ("lost.jpg", None),
    ),
    "damage_models": [model(1, ["prod"], 0.0), model(2, [], 2.0)],
    "policy_changes": table(
        "change_no operation committed_at policy_no sum_insured pol_eff_date pol_expiry_date",
        *[(1, "update", datetime(2020, 7, 1, 23, 59), "P1", 1500, *POLICY_TERM)] * 2,
        (2, "update", datetime(2020, 6, 20), "P1", 3000, *POLICY_TERM),
        (3, "lock", datetime(2020, 6, 21), "P1", 1, *POLICY_TERM),
        (4, "delete", datetime(2021, 1, 1), "P1"),
    ),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    landing = Landing(tmp_path_factory.mktemp("worked"))
    for name, rows in EXAMPLE_DATASET.items():
        landing.deliver(name, rows)
    return lambda job_name, **options: JOBS[job_name](spark, landing.folder, **options)


def test_incident_location_uses_last_valid_position_before_hour_ends(run):
    km_per_degree = 6371 * math.pi / 180
    assert_rows_equal(
        run("incident_location").filter("claim_no <= 'D'"),
        [
            ("A", 1, "V1", datetime(2020, 6, 1, 10, 59, 59), 0.0, 1.0, km_per_degree),
            ("B", 1, "V1", None, None, None, None),
            ("C", 1, "V1", None, None, None, None),
            ("D", 2, "V2", datetime(2019, 1, 1), 3.0, 4.0, None),
        ],
    )


def test_speed_check_uses_only_readings_in_incident_hour(run):
    assert_rows_equal(
        run("incident_speed_check").filter("claim_no <= 'C'"),
        [
            ("A", "P1", "V1", datetime(2020, 6, 1, 10), 2, 50.0, 60.0, "High Speed"),
            ("B", "P1", "V1", datetime(2020, 6, 1, 8), 0, None, None, "Invalid speed"),
            ("C", "P1", "V1", None, 0, None, None, "Invalid speed"),
        ],
    )


def test_dropped_claims_reports_each_drop_reason(run):
    assert_rows_equal(
        run("dropped_claims"),
        [
            ("E", "P3", 10, "no borough"),
            ("F", "P4", 20, "no customer"),
            ("G", "P9", 30, "no policy"),
            ("H", "P2", 60, "no photo listed"),
            ("I", "P2", 100, "no photo file"),
            (None, "P2", 40, "no claim number"),
        ],
    )


def test_photo_link_audit_detects_each_issue_type(run):
    assert_rows_equal(
        run("photo_link_audit"),
        [
            ("b.jpg", "other vehicle", 1, 1),
            ("c.jpg", "several claims", 1, 2),
            ("lost.jpg", "no file", 0, 2),
            ("lost.jpg", "unknown claim", 0, 2),
            ("x.jpg", "no metadata", 2, 0),
            ("x.jpg", "several files", 2, 0),
        ],
    )


def test_facet_ignores_its_own_filter(run):
    assert_rows_equal(
        run("facet_counts"),
        [
            ("type", COLLISION, 2),
            ("type", THEFT, 1),
            ("severity", "Total Loss", 2),
            ("severity", "Minor Damage", 1),
            ("claim_date", "2020-06-02", 2),
            ("claim_date", "2020-07-01", 0),
            ("claim_date", "2021-01-01", 0),
        ],
    )


def test_segment_loss_ratio_does_not_double_count_premiums(run):
    assert_rows_equal(
        run("loss_ratio_by_segment"),
        [
            ("Aro", 2020, 2, 400, 7, 4200, 10.5),
            ("Belt", 2020, 1, 0, 1, 10, None),
            (None, None, 1, 50, 1, 20, 0.4),
        ],
    )


def test_investigation_queue_ranks_held_claims_within_borough(run):
    expected_rows = [
        ("North", 1, "B", 2000, "valid_amount"),
        ("South", 1, "D", 800, "speed_check"),
        ("North", 2, "C", 700, "valid_date,reported_severity_check"),
    ]
    assert_rows_equal(run("investigation_queue"), expected_rows)
    assert_rows_equal(run("investigation_queue", per_borough=1), expected_rows[:2])


def test_claim_failing_two_checks_has_no_sole_hold_reason(run):
    assert_rows_equal(
        run("investigation_reasons"),
        [
            ("valid_date", 1, 0, 0),
            ("valid_amount", 1, 1, 2000),
            ("reported_severity_check", 1, 0, 0),
            ("speed_check", 1, 1, 800),
        ],
    )


def test_promoting_newer_model_would_hold_one_released_claim(run):
    assert_rows_equal(
        run("model_promotion_impact"),
        [("major", "ok", RELEASE, HOLD, 1, 1), ("major", "major", HOLD, HOLD, 3, 3)],
    )


def test_policy_terms_use_highest_change_no_as_of_filing_date(
    run, output_dir, warehouse
):
    assert_rows_equal(
        run("terms_at_filing", output_dir=output_dir).filter(
            "claim_no <= 'G' AND claim_no != 'F'"
        ),
        [
            ("A", "P1", True, None, 1000, "VALID", WITHIN, True),
            ("B", "P1", True, 2, 3000, "VALID", WITHIN, True),
            ("C", "P1", False, 4, None, "NOT VALID", BEYOND, False),
            ("D", "P2", True, None, 1000, "VALID", WITHIN, False),
            ("E", "P3", True, None, 1000, "NOT VALID", WITHIN, False),
            ("G", "P9", False, None, None, "NOT VALID", BEYOND, False),
        ],
    )
    history_df = warehouse.read(tables.POLICY_HISTORY).filter("policy_no = 'P1'")
    expected_versions = [
        (None, "snapshot"),
        (1, "update"),
        (2, "update"),
        (4, "delete"),
    ]
    assert_rows_equal(history_df.select("change_no", "operation"), expected_versions)

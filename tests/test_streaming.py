"""Incremental jobs match the batch result regardless of batching, interruptions and replays."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from claimflow import tables
from claimflow.jobs import JOBS
from claimflow.operators import scoring
from claimflow.plans.adjudication.redecision import upsert_claim_decisions
from claimflow.runtime import create_local_dataframe
from claimflow.sources.filesystem import Storage
from claimflow.sources.inputs import input_path, override_input_paths
from claimflow.sources.keyed_table import KeyedTable
from claimflow.specifications import Specifications
from claimflow.streaming import broker_feed, intake, vehicles
from tests.comparison import assert_matches_sql, assert_rows_equal, to_tuples
from tests.landing import delete_last_commits, make_message, read_input


@pytest.fixture
def run_in_parts(spark, odd_book, landing, output_dir):
    """Run a job after each of three input deliveries, replaying the previous batch each time."""

    def run(job, *streamed_inputs: str):
        inputs = override_input_paths(
            odd_book,
            **{name: input_path(landing.folder, name) for name in streamed_inputs},
        )
        for batch_index in range(3):
            for name in streamed_inputs:
                landing.deliver(name, read_input(odd_book, name)[batch_index::3])
            job(spark, inputs, output_dir)
            delete_last_commits(output_dir)
        return job(spark, inputs, output_dir)

    return run


@pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("land_telemetry", ["telemetry_messages"]),
        ("stream_feed_health", ["telemetry_messages"]),
        ("stream_vehicle_trips", ["telemetry_messages"]),
        ("stream_hourly_speeding", ["telemetry"]),
        ("stream_claim_prechecks", ["claims"]),
        ("stream_claim_photo_match", ["claims", "claim_images_metadata"]),
    ],
)
def test_incremental_runs_with_replays_match_batch_result(
    run_in_parts, odd_book, name, streamed
):
    assert_matches_sql(
        run_in_parts(JOBS[name], *streamed), Specifications().sql(name), odd_book
    )


def test_running_means_match_batch_means(run_in_parts, odd_book):
    means_df = run_in_parts(vehicles.stream_telematics_means, "telemetry")
    sql = Specifications().sql("aggregated_telematics")
    assert_matches_sql(means_df.drop("readings", "last_seen"), sql, odd_book)
    assert sum(row.readings for row in means_df.collect()) == len(
        read_input(odd_book, "telemetry")
    )


def test_streamed_photo_scores_match_batch_without_duplicates(run_in_parts, odd_book):
    scored_df = run_in_parts(intake.stream_score_claim_images, "claim_images")
    batch_sql = Specifications().sql("claim_images_predicted")
    sql = f"SELECT DISTINCT image_path, image_name, 4 AS model_version, label, score FROM ({batch_sql})"
    assert_matches_sql(scored_df, sql, odd_book)


def test_malformed_record_is_quarantined_with_raw_value(
    spark, landing, output_dir, warehouse
):
    # The first record has a synthetic corrupt payload.
    records = [make_message(1, b"\xff{"), make_message(1, {"speed": 3}, shard=1)]
    for batch in (records * 2, [], records):
        landing.deliver("telemetry_messages", batch)
        broker_feed.land_telemetry(spark, landing.folder, output_dir)
    assert_rows_equal(
        warehouse.read(tables.LANDING_MALFORMED).select("shard", "value"),
        [(0, b"\xff{")],
    )
    assert_rows_equal(
        warehouse.read(tables.LANDING_TELEMETRY).select("shard", "speed"), [(1, 3.0)]
    )


def test_kafka_records_are_mapped_to_feed_schema(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    record = {
        "value": b"{}",
        "partition": 2,
        "offset": 9,
        "timestamp": datetime(2025, 1, 1),
    }
    renamed_df = broker_feed.from_kafka(create_local_dataframe(spark, [record], schema))
    assert_rows_equal(renamed_df, [(2, 9, b"{}", datetime(2025, 1, 1))])


def test_late_readings_extend_and_merge_trips_across_midnight(
    spark, landing, output_dir
):
    midnight = datetime(2025, 3, 2)

    def ingest_and_get_trips(*offsets_seconds: int) -> list[tuple]:
        timestamps = {
            offset: str(midnight + timedelta(seconds=offset))
            for offset in offsets_seconds
        }
        records = [
            make_message(offset, {"chassis_no": "V", "event_timestamp": ts})
            for offset, ts in timestamps.items()
        ]
        landing.deliver("telemetry_messages", records)
        trips = to_tuples(
            vehicles.stream_vehicle_trips(spark, landing.folder, output_dir)
        )
        return sorted(
            (
                (start - midnight).total_seconds(),
                (end - midnight).total_seconds(),
                readings,
            )
            for _, start, end, readings, *_ in trips
        )

    assert ingest_and_get_trips(-600, 600, 1201) == [
        (-600, -600, 1),
        (600, 600, 1),
        (1201, 1201, 1),
    ]
    assert ingest_and_get_trips(0) == [(-600, 600, 3), (1201, 1201, 1)]
    assert ingest_and_get_trips(900, -1200) == [(-1200, 1201, 6)]


@pytest.mark.parametrize("late", ["claim_images", "claim_images_metadata"])
def test_new_photos_update_only_affected_claims_after_interrupted_merge(
    spark, odd_book, landing, output_dir, monkeypatch, late
):
    photos = read_input(odd_book, late)
    inputs = override_input_paths(odd_book, **{late: input_path(landing.folder, late)})
    landing.deliver(late, photos[::2])
    initial_decisions = {
        row.claim_no: row
        for row in upsert_claim_decisions(spark, inputs, output_dir, 1).collect()
    }
    assert {row.merge_action for row in initial_decisions.values()} == {"inserted"}

    landing.deliver(late, photos[1::2])

    def raise_interrupted(*_):
        raise InterruptedError

    # Interrupt the merge after it writes its rows but before it writes the commit marker.
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "create", raise_interrupted)
        upsert_claim_decisions(spark, inputs, output_dir, 2)
    merged_df = upsert_claim_decisions(spark, inputs, output_dir, 2)

    decision_columns = ("claim_no", "photos", "fund_release", "amount")
    sql = f"SELECT {', '.join(decision_columns)} FROM ({Specifications().sql('claim_decisions')})"
    assert_matches_sql(merged_df.select(*decision_columns), sql, odd_book)
    rows = merged_df.collect()
    assert {row.merge_action for row in rows} == {"inserted", "updated", "unchanged"}
    for row in rows:
        if previous := initial_decisions.get(row.claim_no):
            expected_action = "updated" if row.photos > previous.photos else "unchanged"
            assert (row.previous_release, row.merge_action) == (
                previous.fund_release,
                expected_action,
            )
        else:
            assert (row.previous_release, row.merge_action) == (None, "inserted")
    assert_rows_equal(
        upsert_claim_decisions(spark, inputs, output_dir, 2), map(tuple, rows)
    )


def test_only_photos_of_affected_claims_are_scored(
    spark, odd_book, landing, output_dir, monkeypatch
):
    inputs = override_input_paths(
        odd_book, claim_images=input_path(landing.folder, "claim_images")
    )
    landing.deliver("claim_images", read_input(odd_book, "claim_images"))
    decisions_df = upsert_claim_decisions(spark, inputs, output_dir, 1).filter(
        "claim_no != ''"
    )
    claim_no = min(row.claim_no for row in decisions_df.collect())
    scored_counts = []
    original_with_prediction = scoring.with_prediction

    def spy_with_prediction(vectors, *args):
        scored_counts.append(vectors.count())
        return original_with_prediction(vectors, *args)

    monkeypatch.setattr(scoring, "with_prediction", spy_with_prediction)
    upsert_claim_decisions(spark, inputs, output_dir, 2)
    metadata_rows = read_input(odd_book, "claim_images_metadata")
    image_name = max(
        record["image_name"] or ""
        for record in metadata_rows
        if record["claim_no"] == claim_no
    )
    landing.deliver("claim_images", [{"path": f"/again/{image_name}"}])
    merged_df = upsert_claim_decisions(spark, inputs, output_dir, 3)
    assert not merged_df.filter("merge_action = 'updated'").isEmpty()
    assert scored_counts[0] == 0 and 0 < scored_counts[1] < 40


@pytest.mark.parametrize(
    "name", ["stream_hourly_speeding", "stream_vehicle_trips", "stream_feed_health"]
)
def test_batch_reads_and_writes_only_its_month_partitions(
    spark, landing, output_dir, monkeypatch, name
):
    def deliver_and_run(*day_offsets: int) -> list[tuple]:
        timestamps = {
            day: datetime(2020, 1, 1, 12) + timedelta(day) for day in day_offsets
        }
        readings = {
            day: {"chassis_no": "V", "event_timestamp": str(ts), "speed": 50.0}
            for day, ts in timestamps.items()
        }
        landing.deliver("telemetry", readings.values())
        records = [
            make_message(day, readings[day], broker_time=timestamps[day])
            for day in day_offsets
        ]
        landing.deliver("telemetry_messages", records)
        return to_tuples(JOBS[name](spark, landing.folder, output_dir))

    deliver_and_run(10, 40, 70)
    existing_dirs = set(Path(output_dir).rglob("month=*"))
    read_partitions = set()
    original_before = KeyedTable.before

    def spy_before(table, number, matching, days):
        files = original_before(table, number, None, days).inputFiles()
        read_partitions.update(Path(file).parent.name for file in files)
        return original_before(table, number, matching, days)

    monkeypatch.setattr(KeyedTable, "before", spy_before)
    rows = deliver_and_run(41)
    written_partitions = {
        folder.name for folder in set(Path(output_dir).rglob("month=*")) - existing_dirs
    }
    assert len(rows) == 4 and read_partitions == written_partitions == {
        "month=2020-02",
        "month=none",
    }
    JOBS["compact_tables"](spark, output_dir)
    assert_rows_equal(deliver_and_run(), rows)

"""Tests for exactly-once ingestion into the landing, bronze and silver layers."""

import hashlib
import os
from datetime import datetime, timezone
from pathlib import Path

import pytest

from claimflow.plans.layers import bronze, silver
from claimflow.schemas import CHANGE_LOGS, LANDING_TABLES, MissingColumnError
from claimflow.sources.inputs import Inputs
from claimflow.streaming.source_changes import land_source_changes
from claimflow.tables import (
    BRONZE,
    EXPECTATION_COUNTS,
    LANDING_MIRRORS,
    REJECTED_CHANGES,
    SILVER,
)
from tests.comparison import assert_rows_equal, to_tuples
from tests.landing import delete_last_commits, read_input

HEADER = "image_name,image_id,claim_no,chassis_no\n"


def write_file(path: Path, content: bytes, year: int = 2024) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    mtime = datetime(year, 1, 1, tzinfo=timezone.utc).timestamp() + 0.75
    os.utime(path, (mtime, mtime))


def expected_listing_row(path: str, content: bytes, year: int = 2024) -> tuple:
    return path, datetime(year, 1, 1), len(content), hashlib.sha256(content).hexdigest()


def test_cdc_applies_out_of_order_changes_in_sequence_order(
    spark, landing, output_dir, warehouse
):
    def deliver_changes(*changes: tuple) -> None:
        fields = ("claim_no", "change_no", "operation", "age")
        for name in CHANGE_LOGS.values():
            landing.deliver(name, [dict(zip(fields, change)) for change in changes])

    for name in CHANGE_LOGS:
        landing.deliver(name, [{"claim_no": key, "age": 0} for key in [*"AABEE", None]])
    deliver_changes(
        ("A", 3, "update", 3),
        ("A", 1, "insert", 1),
        ("B", 9, "delete"),
        ("C", 4, "insert", 4),
    )
    land_source_changes(spark, landing.folder, output_dir)
    delete_last_commits(output_dir)
    deliver_changes(
        ("B", 2, "insert", 2),
        ("A", 1, "insert", 1),
        ("C", 10, "delete"),
        ("D", 11, "update", 11),
    )
    deliver_changes(
        ("A", 12, "truncate"),
        ("A", 13, None),
        ("A", 14, "DELETE"),
        (None, 15, "delete"),
    )
    profile_df = land_source_changes(spark, landing.folder, output_dir)

    mirror_df = warehouse.read(LANDING_MIRRORS["claims"]).select("claim_no", "age")
    assert_rows_equal(mirror_df, [("A", 3), ("D", 11), ("E", 0), ("E", 0), (None, 0)])
    assert_rows_equal(
        profile_df.filter("table_name = 'claims'").select("row_count").distinct(),
        [(5,)],
    )
    rejected_df = warehouse.read(REJECTED_CHANGES["claims"]).select("change_no")
    assert_rows_equal(rejected_df, [(12,), (13,), (14,), (15,)])


def test_bronze_ingests_rows_exactly_once_across_restarts(
    spark, odd_book, landing, output_dir, warehouse
):
    for batch_index in (0, 1):
        for name in LANDING_TABLES:
            landing.deliver(name, read_input(odd_book, name)[batch_index::2])
        bronze.landing_to_bronze(spark, landing.folder, output_dir)
        delete_last_commits(output_dir)
    profile_df = bronze.landing_to_bronze(spark, landing.folder, output_dir)
    inputs = Inputs(spark, odd_book, LANDING_TABLES)
    for name in LANDING_TABLES:
        assert_rows_equal(warehouse.read(BRONZE[name]), to_tuples(inputs[name]))
    names = [row["name"] for row in read_input(odd_book, "customers")]
    non_null_names = [name.encode() for name in names if name is not None]
    assert (
        "customer",
        "name",
        len(names),
        len(non_null_names),
        sum(map(len, non_null_names)),
    ) in to_tuples(profile_df)


def test_overwritten_landing_file_fails_reconciliation(spark, landing, output_dir):
    for name in LANDING_TABLES:
        landing.deliver(name, [{}])
    bronze.landing_to_bronze(spark, landing.folder, output_dir)
    (Path(landing.folder) / "claims.parquet" / "delivery-0.parquet").unlink()
    landing.deliver("claims", [{}, {}])
    with pytest.raises(bronze.ReconciliationError, match="1 rows of claims, but 2"):
        bronze.landing_to_bronze(spark, landing.folder, output_dir)


def test_stream_recovers_from_crash_while_planning_first_batch(
    spark, landing, output_dir, warehouse
):
    landing.deliver("claims", [{}, {}])
    claims_stream = Inputs(spark, landing.folder, ["claims"]).stream("claims")
    with pytest.raises(Exception, match="died"):
        warehouse.append_stream(
            BRONZE["claims"], claims_stream.filter("raise_error('died') IS NULL")
        )
    (offset_file,) = Path(output_dir).rglob("offsets/0")
    offset_file.rename(offset_file.with_name(".0.half-written.tmp"))
    assert warehouse.append_stream(BRONZE["claims"], claims_stream).count() == 2


def test_missing_required_column_raises_error_with_column_name(
    spark, odd_book, tmp_path
):
    path = str(tmp_path / "claims")
    Inputs(spark, odd_book, ["claims"])["claims"].drop("total").write.parquet(path)
    with pytest.raises(MissingColumnError, match="claims lacks the column.* total"):
        Inputs(spark, {"claims": path}, ["claims"])


def test_claim_image_ingestion_preserves_paths_and_overwrites_on_rerun(
    spark, tmp_path, output_dir
):
    folder = tmp_path / "claim photos"
    names = [
        "/a/5% x+y.jpg",
        "/k=v/[1].txt",
        "/%20.jpg",
        "/a/b/IMG 12:30:01.jpg",
        "/packed.gz",
    ]
    for name in [*names, "/a/_hidden", "/a/.hidden"]:
        write_file(Path(f"{folder}{name}"), b"same")
    write_file(folder / "empty.jpg", b"")
    original_conf = spark.conf.getAll
    for _ in range(2):
        ingested_df = bronze.ingest_claim_images(spark, str(folder), output_dir)
    assert_rows_equal(
        ingested_df, [(*expected_listing_row(name, b"same"), True) for name in names]
    )
    assert spark.conf.getAll == original_conf


def test_late_arriving_training_image_with_old_mtime_is_ingested_once(
    spark, tmp_path, output_dir
):
    folder = tmp_path / "training"
    write_file(folder / "1-ok (2).png", b"new")
    bronze.ingest_training_images(spark, str(folder), output_dir)
    write_file(folder / "deep" / "2+x 12:30.png", b"old", year=1999)
    bronze.ingest_training_images(spark, str(folder), output_dir)
    files_before = set(Path(output_dir).rglob("*.parquet"))
    assert_rows_equal(
        bronze.ingest_training_images(spark, str(folder), output_dir),
        [
            expected_listing_row("/1-ok (2).png", b"new"),
            expected_listing_row("/deep/2+x 12:30.png", b"old", 1999),
        ],
    )
    assert set(Path(output_dir).rglob("*.parquet")) == files_before


def test_quoted_newline_does_not_link_claim_to_partial_image_name(
    spark, tmp_path, output_dir, warehouse
):
    # Synthetic file name containing a newline.
    lines = '"a\nb.jpg",1,C1,V\n"c ""x"", y", 007 ,"",#\n,,,\n'
    write_file(tmp_path / "in" / "sent 12:30.csv", f"{HEADER}{lines}".encode())
    bronze.ingest_image_metadata(spark, str(tmp_path / "in"), output_dir)
    ingested_df = warehouse.read(BRONZE["claim_images_metadata"]).drop(
        "_ingestion_timestamp"
    )
    assert_rows_equal(
        ingested_df.filter("_source_file = '/sent 12:30.csv'").drop("_source_file"),
        [
            (None, None, None, None, '"a'),
            (None, None, None, None, 'b.jpg",1,C1,V'),
            ('c "x", y', " 007 ", None, "#", None),
            (None, None, None, None, None),
        ],
    )


def test_metadata_is_read_as_strings_and_malformed_lines_are_rescued(
    spark, tmp_path, output_dir, warehouse
):
    folder = tmp_path / "meta data"
    write_file(
        folder / "a+b 5%.csv",
        f'{HEADER}"côté ""x"", y", 007 ,"two\nlines",""\n,,,\n'.encode(),
    )
    bronze.ingest_image_metadata(spark, str(folder), output_dir, multi_line=True)
    # Synthetic lines with too few and too many fields.
    write_file(folder / "b.csv", f"{HEADER}short,1\nlong,1,2,3,4\n".encode(), year=2001)
    assert_rows_equal(
        bronze.ingest_image_metadata(spark, str(folder), output_dir),
        [
            ('côté "x", y', " 007 ", "two\nlines", None, "a+b 5%.csv", True),
            (None, None, None, None, "a+b 5%.csv", True),
            ("short", "1", None, None, "b.csv", True),
            ("long", "1", "2", "3", "b.csv", True),
        ],
    )
    rescued_df = (
        warehouse.read(BRONZE["claim_images_metadata"]).select("_rescued_data").dropna()
    )
    assert_rows_equal(rescued_df, [("short,1",), ("long,1,2,3,4",)])


def test_header_with_swapped_columns_is_rejected(spark, tmp_path, output_dir):
    write_file(
        tmp_path / "in" / "with-mark.csv", f"{HEADER}a,1,C,V\r\n".encode("utf-8-sig")
    )
    ingested_df = bronze.ingest_image_metadata(spark, str(tmp_path / "in"), output_dir)
    assert_rows_equal(ingested_df, [("a", "1", "C", "V", "with-mark.csv", True)])
    write_file(
        tmp_path / "in" / "swapped.csv",
        b"image_name,image_id,chassis_no,claim_no\na,1,V,C\n",
    )
    with pytest.raises(Exception, match="swapped.csv"):
        bronze.ingest_image_metadata(spark, str(tmp_path / "in"), output_dir)


def test_large_metadata_file_is_split_and_unclosed_quote_corrupts_only_one_row(
    spark, tmp_path, output_dir, warehouse
):
    lines = [f"photo-{i}.jpg,{i:030},C,V\n" for i in range(9_000)]
    # Synthetic line with an unclosed quote.
    write_file(
        tmp_path / "in" / "big.csv",
        "".join([HEADER, '"stray,1,C,V\n', *lines]).encode(),
    )
    ingested_df = bronze.ingest_image_metadata(spark, str(tmp_path / "in"), output_dir)
    assert_rows_equal(
        ingested_df.groupBy("claim_no").count(), [("C", 9_000), (None, 1)]
    )
    assert len(warehouse.read(BRONZE["claim_images_metadata"]).inputFiles()) > 1


def test_objects_to_bronze_ingests_all_three_folders_exactly_once(
    spark, tmp_path, output_dir
):
    folders = [tmp_path / name for name in ("claims", "training", "metadata")]
    for name in ("first", "second"):
        for folder, content in zip(
            folders, (b"123", b"12345", f"{HEADER}a,,,\na,,,\n".encode())
        ):
            write_file(folder / name, content)
        summary_df = bronze.objects_to_bronze(spark, *map(str, folders), output_dir)
    assert_rows_equal(
        summary_df,
        [
            ("claim_images", 2, 2, 6),
            ("training_images", 2, 2, 10),
            ("claim_images_metadata", 4, 2, None),
        ],
    )


def test_expectations_are_counted_once_per_row_and_failing_rows_are_retained(
    spark, landing, output_dir, warehouse
):
    def deliver_batch() -> None:
        coordinates = [(90.0, -180.0), (90.1, 0.0), (float("nan"), 0.0), (None, 0.0)]
        landing.deliver(
            "telemetry",
            [{"latitude": lat, "longitude": lon} for lat, lon in coordinates],
        )
        landing.deliver(
            "claims", [{"claim_no": "", "hour": hour} for hour in (0, 23, 24, None)]
        )
        landing.deliver("policies", [{}])
        landing.deliver("customers", [])
        landing.deliver("training_images", [{"path": "/1-ok.png"}])
        landing.deliver("claim_images", [{"path": "/a.jpg"}])

    deliver_batch()
    silver.bronze_to_silver(spark, landing.folder, output_dir)
    files_before = set(warehouse.read(SILVER["claims"]).inputFiles())
    delete_last_commits(output_dir)
    deliver_batch()
    expected = [
        ("telemetry", "valid_coordinates", 8, 2, 6),
        ("claims", "valid_claim_number", 8, 8, 0),
        ("claims", "valid_incident_hour", 8, 4, 4),
        ("policy", "valid_policy_no", 2, 0, 2),
        ("customer", "valid_customer_id", 0, 0, 0),
        ("training_images", None, 2, None, None),
        ("claim_images", None, 2, None, None),
    ]
    assert_rows_equal(
        silver.bronze_to_silver(spark, landing.folder, output_dir), expected
    )
    assert files_before < set(warehouse.read(SILVER["claims"]).inputFiles())
    counts_df = warehouse.read(EXPECTATION_COUNTS).filter("table_name = 'telemetry'")
    assert_rows_equal(
        counts_df.select("batch_id", "passed", "failed"), [(0, 1, 3), (1, 1, 3)]
    )

    warehouse.drop(SILVER["claims"])
    assert_rows_equal(
        silver.bronze_to_silver(spark, landing.folder, output_dir), expected
    )

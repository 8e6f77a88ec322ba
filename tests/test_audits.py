import random

import pytest

from claimflow import tables
from claimflow.operators import components, decisions, geocoding
from claimflow.plans.audits.data_quality import expectation_violations
from claimflow.plans.audits.evidence import reused_photos
from claimflow.plans.layers.gold import resolve_addresses
from claimflow.runtime import create_local_dataframe
from tests.comparison import assert_rows_equal


def test_custom_expectations_write_full_rows_to_violations_table(
    spark, landing, output_dir, warehouse
):
    landing.deliver(
        "claims", [{"policy_no": "P", "age": age, "hour": 3} for age in (17, 18, None)]
    )
    expectations = {"claims": {"is adult": "AGE >= 18 AND 'type' != ''"}}
    assert_rows_equal(
        expectation_violations(spark, landing.folder, output_dir, expectations),
        [("claims", "is adult", False, "P"), ("claims", "is adult", True, "P")],
    )
    violations_df = warehouse.read(tables.violations_table("claims"))
    assert_rows_equal(violations_df.select("age", "hour"), [(17, 3), (None, 3)])


def test_geocodes_each_address_once_and_returns_nulls_on_failure(spark, landing):
    boroughs = ["found"] * 50 + ["unknown", "down", "garbled", None]
    landing.deliver(
        "customers", [{"borough": borough, "zip_code": "1"} for borough in boroughs]
    )
    call_count = spark.sparkContext.accumulator(0)

    def resolver(address: str):
        call_count.add(1)
        if address == "down, 1":
            raise TimeoutError
        return {"found, 1": (1.5, 2), "garbled, 1": "nonsense"}.get(address)

    lookup_df = resolve_addresses(spark, landing.folder, make_resolver=lambda: resolver)
    failed_rows = [
        (f"{borough}, 1", 1, None, None, False)
        for borough in ("unknown", "down", "garbled")
    ]
    assert_rows_equal(lookup_df, [("found, 1", 50, 1.5, 2.0, True), *failed_rows])
    assert call_count.value == 4


def test_rejects_gazetteer_over_broadcast_limit(spark, odd_book, monkeypatch):
    monkeypatch.setattr(geocoding, "MAX_BROADCAST_ADDRESSES", 2)
    with pytest.raises(ValueError, match="at most 2 gazetteer addresses"):
        resolve_addresses(spark, odd_book)


def test_reused_photos_matches_on_content_and_ignores_ambiguous_names(spark, landing):
    contents = {
        "/a.jpg": b"1",
        "/b.jpg": b"1",
        "/c.jpg": b"2",
        "/x/d.jpg": b"3",
        "/y/d.jpg": b"4",
    }
    links = [
        ("a", "C1"),
        ("a", "C1"),
        ("b", "C2"),
        ("c", "C3"),
        ("d", "C4"),
        ("d", "C5"),
    ]
    landing.deliver(
        "claim_images", [{"path": p, "content": c} for p, c in contents.items()]
    )
    metadata_rows = [
        {"image_name": f"{name}.jpg", "claim_no": claim} for name, claim in links
    ]
    landing.deliver("claim_images_metadata", metadata_rows)
    reused_df = reused_photos(spark, landing.folder).drop("content_sha256")
    assert_rows_equal(reused_df, [("C1", "/a.jpg", 2), ("C2", "/b.jpg", 2)])


def test_overdrawn_policies_count_only_distinct_released_claims(spark):
    def make_row(policy: str, claim: str, outcome: str = "release funds") -> dict:
        amounts = {"total": 600, "sum_insured": 1000}
        return {
            "policy_no": policy,
            "claim_no": claim,
            "fund_release": outcome,
            **amounts,
        }

    rows = [
        make_row("P", "A"),
        make_row("P", "B"),
        make_row("Q", "C"),
        make_row("Q", "C"),
    ]
    rows += [make_row("Q", "D"), make_row("R", "D", "claim needs more investigation")]
    schema = "policy_no string, claim_no string, fund_release string, total int, sum_insured int"
    overdrawn_df = decisions.find_overdrawn_policies(
        create_local_dataframe(spark, rows, schema)
    )
    assert_rows_equal(overdrawn_df, [("P", 1000, 2, 1200, 200)])


def reference_component_roots(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    component_by_node: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark, monkeypatch):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1500), 500)
    edges = [
        *((node, node + 1) for node in range(500)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2**63 - 1, leaf) for leaf in range(2000, 2500)),
        *((rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(200)),
    ]
    iterations = []
    has_converged = components._is_settled
    monkeypatch.setattr(
        components, "_is_settled", lambda df: iterations.append(1) or has_converged(df)
    )
    edges_df = create_local_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
    )
    assert_rows_equal(
        components.connected_components(edges_df), reference_component_roots(edges)
    )
    assert len(iterations) <= 12


@pytest.mark.parametrize("edges", [[], [{"a": 1, "b": 1}]])
def test_empty_graph_or_self_loop_returns_no_components(spark, edges):
    assert components.connected_components(
        create_local_dataframe(spark, edges, "a int, b int")
    ).isEmpty()

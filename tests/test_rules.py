from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from claimflow.operators import rule_sets, rules
from claimflow.operators.rules import Rule, RuleError
from claimflow.plans.adjudication import insights
from claimflow.plans.adjudication.rule_store import RuleStore
from claimflow.runtime import create_local_dataframe
from claimflow.sources.inputs import override_input_paths
from claimflow.specifications import Specifications
from claimflow.tables import CLAIM_INSIGHTS, RULES
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.landing import read_input

SQL_INJECTION_EXPRESSION = "id, 0) + IF(true, 1"
VALID_CLAIM = {
    "claim_date": date(2020, 6, 15),
    "pol_eff_date": date(2020, 1, 1),
    "pol_expiry_date": date(2020, 12, 31),
    "total": Decimal(1000),
    "sum_insured": Decimal(1000),
    "severity": "Major Damage",
    "damage_prediction": {"label": "minor"},
    "telematics_speed": 45.0,
}
CLAIM_SCHEMA = (
    "claim_date date, pol_eff_date date, pol_expiry_date date, total decimal(18,2), "
    "sum_insured decimal(18,2), severity string, damage_prediction struct<label string>, "
    "telematics_speed double"
)
AFTER_POLICY_EXPIRY = {"claim_date": date(2021, 1, 1)}


def make_rules(*rule_specs: tuple) -> list[Rule]:
    return [
        Rule(f"rule {rule_id}", name, code, is_active=is_active, rule_id=rule_id)
        for rule_id, (name, code, is_active) in enumerate(rule_specs, 1)
    ]


@pytest.mark.parametrize("name", rule_sets.RULE_SETS)
def test_standard_rule_sets_release_funds_for_expected_claims(spark, name):
    cases = [
        ({}, "as_documented"),
        ({"claim_date": date(2020, 1, 1)}, "as_documented"),
        ({"claim_date": date(2020, 12, 31)}, "as_documented"),
        (AFTER_POLICY_EXPIRY, "as_coded"),
        ({**AFTER_POLICY_EXPIRY, "telematics_speed": 90.0}, "as_coded"),
        ({**AFTER_POLICY_EXPIRY, "pol_eff_date": None}, None),
        ({"claim_date": date(2019, 12, 31)}, None),
        ({"total": Decimal("1000.01")}, None),
        ({"total": None}, None),
        ({"damage_prediction": {"label": "major"}}, None),
        ({"damage_prediction": None}, None),
        *(
            ({"telematics_speed": speed}, None)
            for speed in (45.1, 0.0, float("nan"), None)
        ),
    ]
    claims_df = create_local_dataframe(
        spark, [VALID_CLAIM | overrides for overrides, _ in cases], CLAIM_SCHEMA
    )
    decisions = rules.apply_rules(claims_df, rule_sets.get_rule_set(name)).collect()
    assert [row.fund_release for row in decisions] == [
        "release funds" if released_by == name else "claim needs more investigation"
        for _, released_by in cases
    ]


def test_later_rules_read_and_overwrite_earlier_results_case_insensitively(spark):
    active_rules = make_rules(
        ("Big", "id > 0", True),
        ("it's a.b", "IF(BIG, 'it\\'s big', NULL) -- a remark", True),
        ("big", "NOT big", True),
    )
    assert_rows_equal(
        rules.unpivot_check_results(
            rules.apply_rules(spark.range(2), active_rules), active_rules, "id"
        ),
        [
            (0, "big", "true"),
            (0, "it's a.b", None),
            (1, "big", "false"),
            (1, "it's a.b", "it's big"),
        ],
    )
    assert_rows_equal(rules.unpivot_check_results(spark.range(2), [], "id"), [])


@pytest.mark.parametrize(
    "code",
    [
        "CASE WHEN (",
        "missing > 1",
        "explode(array(1, 2))",
        "sum(id)",
        "1 / (id - 1)",
        SQL_INJECTION_EXPRESSION,
    ],
)
def test_failing_rule_is_named_in_error_and_insights_are_not_overwritten(
    spark, warehouse, code
):
    insights.store_insights(warehouse, spark.range(1), make_rules(("old", "1", True)))
    with pytest.raises(RuleError, match="'rule 2'"):
        insights.store_insights(
            warehouse, spark.range(3), make_rules(("a", "1", True), ("b", code, True))
        )
    assert_rows_equal(warehouse.read(CLAIM_INSIGHTS), [(0, 1)])


def test_input_error_is_not_reported_as_rule_error(spark):
    input_df = spark.range(3).selectExpr("1 / (id - 1) AS ratio")
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        rules.dry_run(input_df, make_rules(("large", "ratio > 1", True)))


def test_changing_rule_set_drops_stale_columns(spark, warehouse):
    insights.store_insights(warehouse, spark.range(1), make_rules(("old", "1", True)))
    insights.store_insights(
        warehouse, spark.range(1), make_rules(("new", "NULL", True))
    )
    assert warehouse.read(CLAIM_INSIGHTS).first().asDict() == {"id": 0, "new": None}


def test_dry_run_reports_every_rule_and_continues_on_error(spark):
    stored_rules = make_rules(
        ("odd", "id % 2 = 1", True),
        ("draft", "IF(odd, 'yes', NULL)", False),
        ("needs_draft", "draft", True),
        ("unfinished", "CASE WHEN (", True),
        ("divides", "1 / (id - 1)", True),
        ("needs_divides", "divides > 0", False),
        ("ODD", "'replaced'", True),
        ("echo", "odd", False),
    )
    invalid_rule_rows = [
        (rule.rule_id, None, rule.check_name, False, 0) for rule in stored_rules[2:4]
    ]
    assert_rows_equal(
        rules.dry_run(spark.range(3), stored_rules),
        [
            *[(1, "true", "odd", True, 1), (1, "false", "odd", True, 2)],
            *[(2, "yes", "draft", True, 1), (2, None, "draft", True, 2)],
            *invalid_rule_rows,
            *[(5, result, "divides", True, 1) for result in ("-1.0", None, "1.0")],
            *[
                (6, result, "needs_divides", True, 1)
                for result in ("false", None, "true")
            ],
            *[(7, "replaced", "ODD", True, 3), (8, "replaced", "echo", True, 3)],
        ],
    )
    assert_rows_equal(rules.dry_run(spark.range(3), []), [])


def test_dry_run_marks_malformed_rules_invalid_and_returns_null_on_runtime_errors(
    spark,
):
    malformed_exprs = [
        "",
        "*",
        "id big",
        "id, id",
        "1) + (2",
        "SELECT 1",
        "nope(id)",
        "DATE '2020-13-1'",
    ]
    failing_exprs = [
        "string(id) RLIKE '('",
        "raise_error('no')",
        "int(concat(id, 'x'))",
    ]
    failing_exprs += [
        f"date_format(timestamp_seconds(id), '{pattern}')"
        for pattern in ("YYYY", "bad")
    ]
    failing_exprs += ["id + 1 / 0", "id / 0 + id / 0", "id / 0"]
    stored_rules = make_rules(
        *(
            ("check", code, True)
            for code in [*malformed_exprs, SQL_INJECTION_EXPRESSION, *failing_exprs]
        )
    )
    expected = [
        (
            rule.rule_id,
            None,
            "check",
            *((True, 3) if rule.check_code in failing_exprs else (False, 0)),
        )
        for rule in stored_rules
    ]
    assert_rows_equal(
        rules.dry_run(spark.range(3).selectExpr("id", "1 AS one"), stored_rules),
        expected,
    )


def test_rule_updates_are_persisted_and_failed_update_has_no_effect(warehouse):
    store = RuleStore(warehouse)
    store.create()
    store.add(
        Rule("holder's age", "adult", "age >= 18"),
        Rule("night", "night", "hour < 6", "LOW"),
    )
    store.add(Rule("last", "last", "1"))
    store.update("holder's age", check_code="type = 'x'")
    store.update("night", is_active=False)
    store.update("no such rule", check_code="2")
    with pytest.raises(PySparkException):
        store.update("last", rule_id="not a number")
    assert_rows_equal(
        RuleStore(warehouse).listing(),
        [
            (1, "holder's age", "adult", "type = 'x'", "HIGH", True, 1),
            (2, "night", "night", "hour < 6", "LOW", False, None),
            (3, "last", "last", "1", "HIGH", True, 2),
        ],
    )


def test_stored_rules_match_sql_specification(spark, odd_book, warehouse):
    check_names = ", ".join(
        rule.check_name for rule in insights.install_rule_set(warehouse, "as_coded")
    )
    RuleStore(warehouse).add(
        Rule("unfinished", "draft", "CASE WHEN (", is_active=False)
    )
    assert len(insights.install_rule_set(warehouse, "stored")) == 5
    inputs = override_input_paths(odd_book, claims_rules=warehouse.location(RULES))
    insights_sql = Specifications().sql("claim_insights")
    results_sql = (
        f"SELECT claim_no, image_path, check_name, result FROM ({insights_sql}) "
        f"UNPIVOT (result FOR check_name IN ({check_names}))"
    )
    assert_matches_sql(
        insights.apply_stored_rules(spark, inputs), results_sql, odd_book
    )
    counts_sql = f"SELECT result, check_name, count(*) AS row_count FROM ({results_sql}) GROUP BY ALL"
    dry_run_df = insights.rule_dry_run(spark, inputs)
    assert_matches_sql(
        dry_run_df.filter("valid").drop("rule_id", "valid"), counts_sql, odd_book
    )
    assert_rows_equal(dry_run_df.filter("NOT valid"), [(6, None, "draft", False, 0)])


def test_sample_rule_results_match_reference_sql_engine(spark, sample):
    stored_rules = sorted(
        read_input(sample, "claims_rules"), key=lambda rule: rule["rule_id"]
    )
    inputs_sql, check_names = Specifications().sql("rule_inputs"), []
    sql = (
        f"SELECT *, struct_pack(label, score) AS damage_prediction FROM ({inputs_sql})"
    )
    for rule in filter(lambda rule: rule["is_active"], stored_rules):
        check_expr = f"({rule['check_code']}) AS {rule['check_name']}"
        select_list = (
            f"* REPLACE ({check_expr})"
            if rule["check_name"] in check_names
            else f"*, {check_expr}"
        )
        sql, check_names = f"SELECT {select_list} FROM ({sql})", sorted(
            {*check_names, rule["check_name"]}
        )
    cast_exprs = ", ".join(f"CAST({name} AS VARCHAR)" for name in check_names)
    unpivot_exprs = (
        f"unnest({check_names}) AS check_name, unnest([{cast_exprs}]) AS result"
    )
    sql = f"SELECT claim_no, image_path, {unpivot_exprs} FROM ({sql})"
    assert_matches_sql(insights.apply_stored_rules(spark, sample), sql, sample)

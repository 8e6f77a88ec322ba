"""The standard adjudication rules: four checks, then a decision based on their results.

The two rule sets approve different claims, so callers must choose one explicitly:

* ``as_coded`` reproduces the decisions of existing installations. Its date check passes only
  claims filed after the policy expired, and its decision ignores the speed check.
* ``as_documented`` follows the stated business rules: claims must be filed within the policy term
  and pass all four checks.
"""

from typing import NamedTuple

from claimflow.operators.rules import Rule


class Check(NamedTuple):
    """A rule's description, output column name, and pass and fail result strings."""

    description: str
    name: str
    passed: str
    failed: str

    @property
    def passes(self) -> str:
        """A SQL predicate on the check's output column that is true if the row passed."""
        return f"({self.name} = '{self.passed}')"

    def rule(self, condition: str) -> Rule:
        """Build a rule that passes if ``condition`` is true and fails if it is false or null."""
        rule_sql = f"IF({condition}, '{self.passed}', '{self.failed}')"
        return Rule(self.description, self.name, rule_sql)


# Dashboards and payment systems depend on these descriptions, column names and result strings.
DATE = Check("invalid policy date", "valid_date", "VALID", "NOT VALID")
AMOUNT = Check(
    "exceeds policy amount",
    "valid_amount",
    "claim value in the range of premium",
    "claim value more than premium",
)
SEVERITY = Check(
    "severity mismatch",
    "reported_severity_check",
    "Severity matches the report",
    "Severity does not match",
)
SPEED = Check("exceeds speed", "speed_check", "Normal Speed", "Invalid speed")
HIGH_SPEED = "High Speed"
RELEASE = Check(
    "release funds", "fund_release", "release funds", "claim needs more investigation"
)

CHECKS = (DATE, AMOUNT, SEVERITY, SPEED)

# Maximum speed considered normal, in miles per hour.
SPEED_LIMIT = 45

# Expected photo damage label for each reported severity.
EXPECTED_DAMAGE = {
    "Total Loss": "major",
    "Major Damage": "minor",
    "Minor Damage": "ok",
    "Trivial Damage": "ok",
}


def severity_match_sql(severity_col: str, label_col: str) -> str:
    """Return SQL that checks whether a photo's label matches the reported severity; never null."""
    cases = " ".join(
        f"WHEN '{reported}' THEN '{expected}'"
        for reported, expected in EXPECTED_DAMAGE.items()
    )
    return f"coalesce({label_col} = CASE {severity_col} {cases} END, false)"


def speed_check_sql(speed_col: str) -> str:
    """Return SQL for the speed check result.

    Spark orders NaN above all numbers, so NaN counts as high speed.
    """
    return (
        f"CASE WHEN {speed_col} > {SPEED_LIMIT} THEN '{HIGH_SPEED}' "
        f"WHEN {speed_col} > 0 THEN '{SPEED.passed}' ELSE '{SPEED.failed}' END"
    )


def _build_release_rule(*checks: Check) -> Rule:
    return RELEASE.rule(" AND ".join(check.passes for check in checks))


FILED_AFTER_EXPIRY = DATE.rule(
    "claim_date > pol_eff_date AND claim_date > pol_expiry_date"
)
FILED_WITHIN_TERM = DATE.rule("claim_date BETWEEN pol_eff_date AND pol_expiry_date")
WITHIN_SUM_INSURED = AMOUNT.rule("total <= sum_insured")
SEVERITY_MATCHES_PREDICTION = SEVERITY.rule(
    severity_match_sql("severity", "damage_prediction.label")
)
SPEED_IN_RANGE = Rule(
    SPEED.description, SPEED.name, speed_check_sql("telematics_speed")
)

_COMMON_RULES = (WITHIN_SUM_INSURED, SEVERITY_MATCHES_PREDICTION, SPEED_IN_RANGE)
RULE_SETS = {
    "as_coded": (
        FILED_AFTER_EXPIRY,
        *_COMMON_RULES,
        _build_release_rule(DATE, AMOUNT, SEVERITY),
    ),
    "as_documented": (FILED_WITHIN_TERM, *_COMMON_RULES, _build_release_rule(*CHECKS)),
}


def get_rule_set(name: str) -> tuple[Rule, ...]:
    """Return the five rules of a standard rule set, in evaluation order."""
    if name not in RULE_SETS:
        raise ValueError(f"unknown rule set {name!r}; choose {' or '.join(RULE_SETS)}")
    return RULE_SETS[name]

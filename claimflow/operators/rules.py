"""Rule engine. Each rule is a SQL expression, stored as a table row, that sets one claim column.

Rule expressions are executed, so the rule table needs the same access controls as source code.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.sql_text import quote_name, quote_text
from claimflow.runtime import (
    collect_bounded,
    create_local_dataframe,
    materialize,
    session_settings,
)
from claimflow.schemas import INPUT_COLUMNS, get_input_ddl

MAX_RULES = 10_000

_DRY_RUN_SCHEMA = (
    "rule_id bigint, result string, check_name string, valid boolean, row_count bigint"
)
_SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)
# Prevent Spark from evaluating subexpressions outside TryEval, where errors would not be caught.
_NO_CODEGEN_SETTINGS = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.subexpressionElimination.enabled": "false",
    "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.ConstantFolding",
}


@dataclass(frozen=True)
class Rule:
    """A rule that sets column ``check_name`` to the SQL expression ``check_code``.

    The ``rule`` field holds its description.
    """

    rule: str
    check_name: str
    check_code: str
    check_severity: str = "HIGH"
    is_active: bool = True
    rule_id: int | None = None


class RuleError(ValueError):
    """Raised when a rule cannot be evaluated."""

    def __init__(self, rule: Rule, cause: Exception):
        reason = str(cause).strip().partition("\n")[0]
        super().__init__(
            f"rule {rule.rule_id} ({rule.rule!r}) cannot be evaluated: {reason}"
        )
        self.rule = rule


def create_rule_table(spark: SparkSession, rules: Iterable[Rule] = ()) -> DataFrame:
    """Create a rules DataFrame with the declared schema, empty by default."""
    return create_local_dataframe(
        spark, [asdict(rule) for rule in rules], get_input_ddl("claims_rules")
    )


def load_rules(rules_df: DataFrame) -> list[Rule]:
    """Collect all rules, sorted by ascending ``rule_id``."""
    rows = collect_bounded(
        rules_df.selectExpr(*INPUT_COLUMNS["claims_rules"]), MAX_RULES, "rules"
    )
    return sorted((Rule(**row.asDict()) for row in rows), key=lambda rule: rule.rule_id)


def load_active_rules(rules_df: DataFrame) -> list[Rule]:
    """Collect the active rules in evaluation order."""
    return load_rules(rules_df.filter("is_active"))


def add_rules(rules_df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Append rules with the next sequential IDs so they run after the existing rules."""
    max_id = rules_df.agg(F.coalesce(F.max("rule_id"), F.lit(0))).scalar()
    numbered_rules = (
        replace(rule, rule_id=offset) for offset, rule in enumerate(rules, 1)
    )
    new_rules_df = create_rule_table(rules_df.sparkSession, numbered_rules)
    new_rules_df = new_rules_df.withColumn("rule_id", F.col("rule_id") + max_id)
    return rules_df.unionByName(new_rules_df, allowMissingColumns=True)


def update_rule(
    rules_df: DataFrame, description: str, **values: str | bool
) -> DataFrame:
    """Update columns of every rule with exactly this description, e.g. ``check_code=...``."""
    matches = F.col("rule") == description
    return rules_df.withColumns(
        {
            name: F.when(matches, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def with_run_order(rules_df: DataFrame) -> DataFrame:
    """Add ``run_order``: the 1-based evaluation order for active rules, otherwise null."""
    active_ids = [rule.rule_id for rule in load_active_rules(rules_df)]
    position = F.array_position(
        F.lit(active_ids).cast("array<bigint>"), F.col("rule_id")
    )
    return rules_df.withColumn(
        "run_order", F.when(F.col("is_active"), position.cast("int"))
    )


def apply_rules(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add or replace each rule's column in order. Later rules can reference earlier results."""
    for rule in rules:
        df = _evaluate_rule(df, rule, rule.check_name)
    return df


def apply_rules_and_store(
    df: DataFrame, rules: Sequence[Rule], write_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply the rules and write the result with ``write_fn``.

    Raises ``RuleError`` identifying the rule if one fails at runtime.
    """
    result_df = apply_rules(df, rules)
    try:
        return write_fn(result_df)
    except _SPARK_EXCEPTIONS as error:
        raise RuleError(_find_failing_rule(df, rules, error), error) from error


def unpivot_check_results(
    df: DataFrame, rules: Iterable[Rule], *id_cols: str
) -> DataFrame:
    """Unpivot the rule columns into rows of ``check_name`` and string-typed ``result``."""
    check_names = dict.fromkeys(rule.check_name.lower() for rule in rules)
    pairs_sql = ", ".join(
        f"({quote_text(name)}, string({quote_name(name)}))" for name in check_names
    )
    array_sql = (
        f"CAST(array({pairs_sql}) AS array<struct<check_name string, result string>>)"
    )
    return df.selectExpr(*id_cols, f"inline({array_sql})")


def dry_run(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the results of every rule, active or not, in one pass over ``df``.

    Each rule sees the output of the valid, active rules that precede it. A rule that is not a
    single expression over the available columns yields one row with ``valid`` set to false. If a
    valid rule fails on a row (e.g. division by zero), its result for that row is null.
    """
    spark = df.sparkSession
    df = materialize(df, "rule-inputs")
    with session_settings(spark, _NO_CODEGEN_SETTINGS):
        evaluated_df, valid_rules = _evaluate_valid_rules(
            df, rules, null_on_failure=True
        )
        invalid_rule_rows = [
            {**asdict(rule), "valid": False, "row_count": 0}
            for rule in rules
            if rule not in valid_rules
        ]
        invalid_df = create_local_dataframe(spark, invalid_rule_rows, _DRY_RUN_SCHEMA)
        if not valid_rules:
            return invalid_df
        return materialize(
            invalid_df.unionByName(_count_results(evaluated_df, valid_rules)),
            "rule-outcomes",
        )


def _evaluate_rule(
    df: DataFrame, rule: Rule, output_col: str, null_on_failure: bool = False
) -> DataFrame:
    # Wrapping in IF() forces a scalar expression: no alias, and no explode() that duplicates claims.
    rule_sql = f"IF(true, {rule.check_code}\n, NULL)"
    spark = df.sparkSession
    try:
        # Also parse it standalone, so unbalanced parentheses cannot escape the IF() wrapper.
        _parse_expression(spark, rule.check_code)
        evaluated_df = df.withColumn(output_col, F.expr(rule_sql))
        return (
            df.withColumn(output_col, _try_eval(spark, rule_sql))
            if null_on_failure
            else evaluated_df
        )
    except AnalysisException as error:
        raise RuleError(rule, error) from error


def _parse_expression(spark: SparkSession, expression: str) -> JavaObject:
    return spark._jsparkSession.sessionState().sqlParser().parseExpression(expression)


def _try_eval(spark: SparkSession, expression: str) -> Column:
    """Wrap an expression in ``TryEval``, which backs ``try_*`` functions but is not exposed in SQL."""
    jvm_sql = spark._jvm.org.apache.spark.sql
    try_expr = jvm_sql.catalyst.expressions.TryEval(
        _parse_expression(spark, expression)
    )
    return Column(jvm_sql.classic.ExpressionUtils.column(try_expr))


def _evaluate_valid_rules(
    df: DataFrame, rules: Iterable[Rule], null_on_failure: bool = False
) -> tuple[DataFrame, list[Rule]]:
    """Evaluate the n-th valid rule into ``_result_<n>``, skipping rules that fail analysis."""
    valid_rules: list[Rule] = []
    for rule in rules:
        result_col = f"_result_{len(valid_rules)}"
        try:
            df = _evaluate_rule(df, rule, result_col, null_on_failure)
        except RuleError:
            continue
        valid_rules.append(rule)
        if rule.is_active:
            df = df.withColumn(rule.check_name, F.col(result_col))
    return df, valid_rules


def _count_results(evaluated_df: DataFrame, valid_rules: Sequence[Rule]) -> DataFrame:
    structs_sql = ", ".join(
        f"struct({rule.rule_id}L AS rule_id, {quote_text(rule.check_name)} AS check_name, "
        f"string(_result_{index}) AS result)"
        for index, rule in enumerate(valid_rules)
    )
    return (
        evaluated_df.selectExpr(f"inline(array({structs_sql}))")
        .groupBy("rule_id", "check_name", "result")
        .agg(F.lit(True).alias("valid"), F.count("*").alias("row_count"))
    )


def _find_failing_rule(df: DataFrame, rules: Sequence[Rule], error: Exception) -> Rule:
    """Return the first rule that fails on ``df``, or re-raise ``error`` if no rule caused it."""
    evaluated_df, valid_rules = _evaluate_valid_rules(df, rules)
    if _evaluation_fails(evaluated_df) and not _evaluation_fails(df):
        for index, rule in enumerate(valid_rules):
            if _evaluation_fails(evaluated_df.select(f"_result_{index}")):
                return rule
    raise error


def _evaluation_fails(df: DataFrame) -> bool:
    try:
        df.write.format("noop").mode("append").save()
    except _SPARK_EXCEPTIONS:
        return True
    return False

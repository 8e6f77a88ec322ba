"""Persistent rule storage, which allows rules to be updated without a code change."""

from pyspark.sql import DataFrame

from claimflow.operators import rules
from claimflow.operators.rules import Rule
from claimflow.schemas import require_columns
from claimflow.sources.warehouse import Warehouse
from claimflow.tables import RULES


class RuleStore:
    """Manages the ``silver.claims_rules`` table. Each write is atomic."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def create(self, initial_df: DataFrame | None = None) -> None:
        """Create or replace the table with its declared schema, seeded from ``initial_df`` if given."""
        rules_df = rules.create_rule_table(self._warehouse.spark)
        if initial_df is not None:
            rules_df = require_columns(initial_df, "claims_rules").to(rules_df.schema)
        self._store(rules_df)

    def read(self) -> DataFrame:
        """Read the current rule table."""
        return self._warehouse.read(RULES)

    def add(self, *new_rules: Rule) -> None:
        """Append rules to run after the existing ones."""
        self._store(rules.add_rules(self.read(), new_rules))

    def update(self, description: str, **values: str | bool) -> None:
        """Update columns such as ``check_code`` or ``is_active`` for rules matching ``description``."""
        self._store(rules.update_rule(self.read(), description, **values))

    def listing(self) -> DataFrame:
        """Return all rules, with ``run_order`` set for the active ones."""
        return rules.with_run_order(self.read())

    def _store(self, rules_df: DataFrame) -> None:
        self._warehouse.replace(RULES, rules_df.coalesce(1))

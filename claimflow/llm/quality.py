"""An interpretable quality classifier based on a short list of weighted rules.

Every path in a small random forest trained on text statistics is a candidate rule. L1-regularized
logistic regression selects a sparse subset (Friedman and Popescu, "Predictive Learning via Rule
Ensembles", 2008). The selected rules compile into one column expression, so scoring needs neither
the trees nor a model server.
"""

import json
import math
import operator
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from typing import NamedTuple, Self

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.documents import exclude_documents
from claimflow.llm.scratch import ScratchSpace, materialize
from claimflow.llm.text_statistics import STATISTICS, compute_text_statistics

MIN_QUALITY_SCORE = 0.7
_EXAMPLES_PER_TASK = 25_000


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log-odds of high quality: ``intercept`` plus each matching rule's weight."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def __str__(self) -> str:
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def score(self) -> Column:
        """Return the probability of high quality from the ``compute_text_statistics`` columns."""
        terms = (_evaluate_rule(rule) * weight for rule, weight in self.rules)
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Self:
        data = json.loads(text)
        rules = (
            (tuple(map(Condition._make, rule)), weight)
            for rule, weight in data["rules"]
        )
        return cls(data["intercept"], tuple(rules))


def score_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and return each row's ``key`` and ``score``.

    Scores depend only on the full text, so identical texts get the same score. Null and empty texts
    are scored as having no words. Rows with a null id are scored but not used for training, and
    empty input returns no rows. ``options`` are passed to ``fit_rule_ensemble``.
    """
    statistics = materialize(compute_text_statistics(docs))
    model = fit_rule_ensemble(statistics, labels, **options)
    return statistics.select("key", model.score().alias("score"))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = MIN_QUALITY_SCORE, **options
) -> DataFrame:
    """Drop rows that ``score_quality`` scores below ``min_score``, leaving the rest unchanged."""
    return exclude_documents(
        docs, score_quality(docs, labels, **options).filter(F.col("score") < min_score)
    )


def fit_rule_ensemble(
    statistics: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    num_trees: int = 16,
    max_depth: int = 3,
    l1_penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on a seeded sample of at most ``max_examples`` labelled documents.

    Labels other than 0 and 1 are ignored, and duplicates are removed. Unless both classes are
    present, the model has no rules and predicts the smoothed positive rate. Smoothing uses a prior
    of 0.75, so that a filter with no training data rejects nothing.
    """
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "double(quality) AS label"
    )
    labelled = statistics.join(
        valid_labels, statistics["key.doc_id"] == valid_labels["doc_id"]
    ).distinct()
    sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / float(2**53)
    order_cols = (sample_key, "label")
    with ScratchSpace(statistics.sparkSession) as scratch:
        labelled = scratch.table(labelled)
        # Pre-filter to bound the input of the task that selects the lowest sample keys.
        candidates = labelled.filter(
            sample_key * labelled.count() < 2 * max_examples + 100
        )
        sample = scratch.table(candidates.orderBy(*order_cols).limit(max_examples))
        num_examples, num_positive = sample.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        baseline = RuleEnsemble(
            math.log((num_positive + 0.75) / (num_examples - num_positive + 0.25))
        )
        if num_positive in (0, num_examples):
            return baseline
        # The forest samples per partition, so fix partitioning and row order for reproducibility.
        num_partitions = num_examples // _EXAMPLES_PER_TASK + 1
        examples = (
            sample.coalesce(1)
            .repartition(num_partitions)
            .sortWithinPartitions(*order_cols)
        )
        rules = _generate_candidate_rules(examples, num_trees, max_depth, seed)
        return _fit_lasso(examples, rules, l1_penalty) if rules else baseline


def _evaluate_rule(rule: Rule) -> Column:
    return reduce(operator.and_, (condition.holds() for condition in rule)).cast(
        "double"
    )


def _balanced_sum(terms: list[Column]) -> Column:
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )


def _generate_candidate_rules(
    examples: DataFrame, num_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=256, seed=seed
    )
    model = forest.fit(
        examples.withColumn("features", array_to_vector(F.array(*STATISTICS)))
    )
    roots = (tree._java_obj.rootNode() for tree in model.trees)
    return sorted(
        {tuple(sorted(path)) for root in roots for path in _iter_tree_paths(root, ())}
    )


def _iter_tree_paths(node, prefix: Rule) -> Iterator[Rule]:
    """Yield the conditions on the path to each descendant of ``node``."""
    if node.numDescendants():
        split = node.split()
        for above, child in ((False, node.leftChild()), (True, node.rightChild())):
            path = (
                *prefix,
                Condition(STATISTICS[split.featureIndex()], above, split.threshold()),
            )
            yield path
            yield from _iter_tree_paths(child, path)


def _fit_lasso(
    examples: DataFrame, rules: list[Rule], l1_penalty: float
) -> RuleEnsemble:
    """Fit rule weights with L1-regularized logistic regression and drop zero-weight rules.

    Features are not standardized, so rules with low support are penalized more heavily. Examples
    with the same label and matching rules collapse into one weighted row to keep iterations cheap.
    """
    pattern = F.array(*map(_evaluate_rule, rules)).alias("pattern")
    pattern_counts = examples.groupBy("label", pattern).count().coalesce(1)
    training_df = pattern_counts.sortWithinPartitions("label", "pattern")
    lasso = LogisticRegression(
        weightCol="count",
        regParam=l1_penalty,
        elasticNetParam=1.0,
        standardization=False,
        tol=1e-5,
    )
    model = lasso.fit(training_df.withColumn("features", array_to_vector("pattern")))
    selected_rules = [
        pair for pair in zip(rules, model.coefficients.toArray().tolist()) if pair[1]
    ]
    return RuleEnsemble(
        model.intercept, tuple(sorted(selected_rules, key=lambda pair: -abs(pair[1])))
    )

"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Calibration uses Learn then Test (Angelopoulos et al., 2021), applied separately to each stratum (e.g. language):

1. On a tuning split (a third of the labelled texts), pick each rule's cutoff to best separate bad documents from good.
2. Relax all cutoffs step by step to get a sequence of increasingly permissive rule sets.
3. On the holdout (the other two thirds), check each set's false rejection rate with an exact binomial test.
   The strictest set that passes is used.

The sets are nested, so fixed-sequence testing from the most permissive needs no correction; a Bonferroni correction
is applied across strata. At the stated confidence, the bound holds jointly for all rules and all strata.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    transform,
)

from flagfall.functions import Sql, aliased_columns
from flagfall.llm.binomial import lower_tail_p_value
from flagfall.llm.documents import text_hash, anti_join_documents
from flagfall.llm.expressions import select_fields
from flagfall.llm.text_signals import text_signals
from flagfall.operators.joins import join_lookup, join_lookup_salted
from flagfall.runtime.scratch import materialize

BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Cutoffs lie on a geometric grid, so any number of documents aggregates to a few hundred bucket counts.
GRID_RATIO = 1.05
MIN_SIGNAL = 0.001


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ``signal``, an expression over ``text_signals``, lies above or below a cutoff."""

    name: str
    signal: Sql
    rejects_high: bool = True

    @property
    def direction(self) -> int:
        return 1 if self.rejects_high else -1

    def step(self) -> Sql:
        """Return SQL that buckets the signal into a grid step. Higher steps indicate lower quality."""
        return f"int(ceil({self.direction} * log({GRID_RATIO}D, greatest({self.signal}, {MIN_SIGNAL}D))))"


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)"),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)"),
    Rule("repeated_passages", "try_divide(n_repeat_words, n_words)"),
    Rule("echoed_words", "try_divide(n_echo_words, n_words)"),
    Rule("capitals", "try_divide(n_capitals, word_chars)"),
    Rule("non_letters", "try_divide(n_non_letters, word_chars)"),
    Rule("long_words", "try_divide(word_chars, n_words)"),
    Rule("short_words", "try_divide(word_chars, n_words)", rejects_high=False),
)


@dataclass(frozen=True)
class RiskConfig:
    """Bounds the cutoffs' false rejection rate at ``false_rejection`` in every stratum, with the given ``confidence``.

    ``good_weight`` is the number of bad documents a candidate cutoff must reject to offset rejecting one good one.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    good_weight: int = 10

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "the rate of false rejection and the confidence must lie between 0 and 1"
            )


class QualityFilter:
    """Filters documents by fixed base rules and by cutoffs calibrated on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Null and empty texts have no words and fail the base rules; texts are never truncated. Null is treated as its own
    stratum. Null and conflicting labels are ignored, and labelled texts are deduplicated. A signal equal to its
    cutoff passes. A stratum with too few labels to certify the bound has no cutoffs, so only the base rules
    apply to it. Duplicate rows get the same result, and empty input gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        stratum: str = "lang",
        rules: Sequence[Rule] = RULES,
        risk: RiskConfig = RiskConfig(),
    ) -> None:
        self._docs = docs
        self._stratum = stratum
        self._rules = rules
        self._risk = risk
        keys = ("doc_id", text_hash(), col(stratum).alias("stratum"))
        signals = materialize(
            select_fields(docs, *keys, fields=text_signals(col("text")))
        )
        steps = f"array({', '.join(rule.step() for rule in rules)}) AS steps"
        self._signals = signals.selectExpr("*", f"{BASE_FAILED} AS base_failed", steps)
        examples = materialize(self._examples(labels))
        proposed_cutoffs = materialize(self._propose(examples.filter("tuning")))
        self._certified = materialize(
            self._certify(proposed_cutoffs, examples.filter("NOT tuning AND good"))
        )

    def verdicts(self) -> DataFrame:
        """Return each row's signals, ``base_failed``, ``broken_rules`` and ``kept`` flag."""
        cutoffs = self._certified.select("stratum", "cutoffs")
        results = join_lookup_salted(
            self._signals, cutoffs, ["stratum"], "doc_id", nulls_match=True
        )
        violations = F.filter(
            "cutoffs", lambda cutoff: _steps_beyond_cutoff(cutoff) > 0
        )
        rule_names = transform(
            violations,
            lambda cutoff: get(
                lit([rule.name for rule in self._rules]), cutoff["rule"]
            ),
        )
        results = results.withColumn("broken_rules", concat_ws(",", rule_names)).drop(
            "steps", "cutoffs"
        )
        return results.selectExpr("*", "NOT base_failed AND broken_rules = '' AS kept")

    def kept(self) -> DataFrame:
        """Return the documents that pass the filter, with all columns unchanged."""
        rejected = (
            self.verdicts().filter("NOT kept").select("doc_id", "text_hash", "stratum")
        )
        return anti_join_documents(
            self._docs,
            rejected.withColumnRenamed("stratum", self._stratum),
            also=[self._stratum],
        )

    def cutoffs(self) -> DataFrame:
        """Return the calibrated ``cutoff`` per stratum and rule, with the stratum's holdout test results."""
        name = get(lit([rule.name for rule in self._rules]), "rule")
        direction = get(lit([rule.direction for rule in self._rules]), "rule")
        cutoff = F.pow(GRID_RATIO, direction * col("step"))
        return self._certified.selectExpr("*", "inline(cutoffs)").select(
            "stratum",
            name.alias("rule"),
            cutoff.alias("cutoff"),
            "holdout",
            "rejected",
            "p_value",
        )

    def _examples(self, labels: DataFrame) -> DataFrame:
        """Return one row per labelled text that passes the base rules. Duplicates are not independent samples."""
        valid_labels = (
            labels.filter("quality IN (0, 1)")
            .selectExpr("doc_id", "quality = 1 AS good")
            .distinct()
        )
        passing_docs = (
            self._signals.filter("NOT base_failed")
            .select("doc_id", "stratum", "text_hash", "steps")
            .distinct()
        )
        by_text = join_lookup(passing_docs, valid_labels, "doc_id", "inner").groupBy(
            "stratum", "text_hash", "steps"
        )
        consistent = by_text.agg(
            *aliased_columns(good="every(good)", ever_good="some(good)")
        ).filter("good = ever_good")
        return consistent.selectExpr(
            "stratum", "text_hash", "steps", "good", "pmod(text_hash, 3) = 0 AS tuning"
        )

    def _propose(self, tuning: DataFrame) -> DataFrame:
        """Pick the cutoff with the highest positive gain, if any, per stratum and rule, midway between two examples."""
        steps = tuning.selectExpr(
            "stratum", "good", "posexplode(steps) AS (rule, step)"
        )
        step_gain = aliased_columns(
            worth=f"sum(if(good, -{self._risk.good_weight}, 1))"
        )
        window = "OVER (PARTITION BY stratum, rule ORDER BY step DESC)"
        candidates = (
            steps.groupBy("stratum", "rule", "step")
            .agg(*step_gain)
            .selectExpr(
                "stratum",
                "rule",
                f"sum(worth) {window} AS gain",
                f"int(floor((step + coalesce(lead(step) {window}, step - 1)) / 2)) AS midway",
            )
        )
        best = (
            candidates.filter("gain > 0")
            .groupBy("stratum", "rule")
            .agg(*aliased_columns(step="max_by(midway, (gain, midway))"))
        )
        return best.groupBy("stratum").agg(
            *aliased_columns(cutoffs="sort_array(collect_list(struct(rule, step)))")
        )

    def _certify(self, proposed_cutoffs: DataFrame, holdout: DataFrame) -> DataFrame:
        """Relax each stratum's cutoffs by the fewest steps needed to pass the test on its good holdout documents."""
        alpha = (1 - self._risk.confidence) / max(proposed_cutoffs.count(), 1)
        joined = join_lookup_salted(
            holdout,
            proposed_cutoffs,
            ["stratum"],
            "text_hash",
            "inner",
            nulls_match=True,
        )
        slack_needed = greatest(
            array_max(transform("cutoffs", _steps_beyond_cutoff)), lit(0)
        )
        slack_per_text = joined.select(
            "stratum", "cutoffs", slack_needed.alias("slack"), lit(1).alias("texts")
        )
        zero_slack = proposed_cutoffs.selectExpr(
            "stratum", "cutoffs", "0 AS slack", "0 AS texts"
        )
        rule_sets = (
            slack_per_text.union(zero_slack)
            .groupBy("stratum", "cutoffs", "slack")
            .agg(*aliased_columns(texts="sum(texts)"))
        )
        rule_sets = rule_sets.selectExpr(
            "*",
            "sum(texts) OVER (PARTITION BY stratum) AS holdout",
            "sum(texts) OVER (PARTITION BY stratum ORDER BY slack DESC) - texts AS rejected",
        )
        p_value = lower_tail_p_value(
            col("rejected"), col("holdout"), self._risk.false_rejection
        )
        passing_sets = rule_sets.withColumn("p_value", p_value).filter(
            col("p_value") <= alpha
        )
        strictest = passing_sets.groupBy("stratum", "cutoffs", "holdout").agg(
            *aliased_columns(
                slack="min(slack)",
                rejected="min_by(rejected, slack)",
                p_value="min_by(p_value, slack)",
            )
        )
        relaxed_cutoffs = "transform(cutoffs, cutoff -> named_struct('rule', cutoff.rule, 'step', cutoff.step + slack))"
        return strictest.selectExpr(
            "stratum", f"{relaxed_cutoffs} AS cutoffs", "holdout", "rejected", "p_value"
        )


def _steps_beyond_cutoff(cutoff: Column) -> Column:
    """Return the number of grid steps by which a row's signal exceeds a cutoff."""
    return get("steps", cutoff["rule"]) - cutoff["step"]

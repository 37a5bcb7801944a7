"""A ledger of quality rules: every rule runs once, policies then choose among the stored results.

The ledger keeps a document's measurements and one bit per failed rule. A
policy is a version name and a set of rules. Applying another policy, or asking
what each of its rules removes, reads only the bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.text_measures import TextMeasures, measure

# Each rule is a condition on the measurements that is true where a document
# fails it. The position is the rule's bit, so new rules go at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "mostly_capitals": "2 * n_upper > word_chars",
    "mostly_digits": "2 * n_digits > word_chars",
    "one_word_dominates": "n_words >= 10 and 10 * n_top_word > 3 * n_words",
}
BASE_RULES = ("too_few_words", "repeated_passages")


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


PROSE_V1 = Policy("prose-v1", tuple(RULES))


def _measured(text: Column) -> Column:
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([measure(t) for t in batch], columns=TextMeasures._fields)

    return F.pandas_udf(run, ", ".join(f"{name} long" for name in TextMeasures._fields))(text)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, the measurements, and failed, a bitmask over RULES.

    A null text has no words and fails as an empty one does. Other columns are ignored.
    """
    measured = docs.select("doc_id", _measured(F.col("text")).alias("m")).select("doc_id", "m.*")
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy removes: rule, n_failed, and n_only (documents that no other rule of it removes).

    Rows are first counted per distinct bitmask, of which there are few.
    """
    masks = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit")) for rule in policy.rules))
    each = masks.select("bits", "n", F.explode(rules).alias("r")).select("bits", "n", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only"),
    )

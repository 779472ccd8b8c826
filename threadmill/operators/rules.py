"""Rule operators: tag a row once per matching rule, and prioritised recoding.

``tag_by_rules`` emits one labelled copy of a row for each rule it matches, in
one scan: the rules become an array of conditional structs that is compacted
and exploded, so matching is a projection inside whole-stage codegen rather
than one filter-and-union branch per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A condition and the label values it assigns."""

    when: Column
    labels: tuple


def tag_by_rules(df: DataFrame, rules: Sequence[Rule], label_cols: Sequence[str],
                 keep_unmatched: bool = False) -> DataFrame:
    """One output row per (input row, matching rule), with the rule's labels.

    Rows matching no rule are dropped unless ``keep_unmatched`` (then labelled null).
    A null condition counts as no match.
    """
    label_cols = list(label_cols)

    def lab(values):
        return F.struct(*[F.lit(v).cast("string").alias(c) for v, c in zip(values, label_cols)])

    tags = F.array_compact(F.array(*[F.when(r.when, lab(r.labels)) for r in rules]))
    explode = F.explode_outer if keep_unmatched else F.explode
    out = df.withColumn("_tm_tag", explode(tags))
    return out.select(*df.columns, *[F.col(f"_tm_tag.{c}").alias(c) for c in label_cols])


def recode(value: Column, overrides: Sequence[tuple[Column, object]]) -> Column:
    """Apply conditional overrides to a value; earlier overrides take priority."""
    out = value
    for cond, new in reversed(list(overrides)):
        out = F.when(cond, new if isinstance(new, Column) else F.lit(new)).otherwise(out)
    return out

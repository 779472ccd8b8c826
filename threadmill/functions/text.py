"""Text cleaning for ERP extracts, whose codes carry blank padding.

All helpers return ``Column`` expressions built from Spark built-ins, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder the ERP writes into empty descriptive segments ("blank").
BLANK_PLACEHOLDER = "空白"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Blank-trimmed text; an all-blank value stays '' (not null)."""
    return F.trim(col_(c))


def trimmed_or_null(c) -> Column:
    """Blank-trimmed text with '' turned into null, as a source database does."""
    return F.nullif(F.trim(col_(c)), F.lit(""))


def squash_blanks(c) -> Column:
    """Remove every blank (not only the padding) from a value."""
    return F.regexp_replace(col_(c), " ", "")


def clean_segment(c) -> Column:
    """Segment text with blanks and the blank placeholder removed; null is ''."""
    return F.coalesce(F.replace(squash_blanks(c), F.lit(BLANK_PLACEHOLDER), F.lit("")), F.lit(""))


def concat_segments(*cols) -> Column:
    """Concatenate cleaned segments; a null part counts as ''."""
    return F.concat(*[clean_segment(c) for c in cols])


def null_safe_not_in(c, values) -> Column:
    """NOT IN that keeps nulls, the way a pandas negated ``isin`` does."""
    return ~F.coalesce(col_(c).isin(list(values)), F.lit(False))

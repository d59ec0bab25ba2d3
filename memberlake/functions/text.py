"""Text expressions: whole-value recodes, activity bundles and normal forms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from memberlake.schema import BUNDLE_SEPARATOR, FULL_PLAN, PLACEHOLDER


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values by ``mapping``; other values and nulls pass unchanged.

    Replacements do not chain: each value is looked up once in the original text.
    """
    c = _col(c)
    if not mapping:
        return c
    expr = F
    for source, target in mapping.items():
        expr = expr.when(c == F.lit(source), F.lit(target))
    return expr.otherwise(c)


def bundle_parts(
    modality: Column | str,
    placeholder: str = PLACEHOLDER,
    full_plan: str = FULL_PLAN,
) -> Column:
    """The activities of a bundle as an array: split on ``+``, trimmed, ``-`` read as the full plan.

    Null modality gives null (so ``explode`` emits nothing); an empty part stays ``''``.
    """
    parts = F.split(_col(modality), "[" + BUNDLE_SEPARATOR + "]")
    return F.transform(
        parts,
        lambda p: F.when(F.trim(p) == F.lit(placeholder), F.lit(full_plan)).otherwise(F.trim(p)),
    )


def distinct_bundle_parts(modality: Column | str, **kwargs) -> Column:
    """``bundle_parts`` with repeats inside one bundle removed."""
    return F.array_distinct(bundle_parts(modality, **kwargs))


# Spark has no built-in Unicode normaliser, but it ships the ICU library for its
# collations; its composing normaliser (NFC) is called in the JVM through
# ``java_method``, so no row leaves the JVM.
ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def unicode_nfc(c: Column | str) -> Column:
    """Unicode NFC composition of each value; null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.java_method(F.lit(ICU_NORMALIZER), F.lit("compose"), c, F.lit(False)))


def normal_form(c: Column | str) -> Column:
    """Trimmed, NFC-composed and fully upper-cased text, for grouping spelling variants.

    Apply it after aggregating to distinct values: the normaliser is called by
    reflection, outside whole-stage code generation.
    """
    return F.upper(unicode_nfc(F.trim(_col(c))))

"""Operator title normalisation and the Tesla network type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_OPERATOR = "Unknown"

# Whole-title aliases: placeholder and network titles -> operator name.
OPERATOR_ALIASES = {
    "Tesla (including non-tesla)": "Tesla",
    "Tesla (Tesla-only charging)": "Tesla",
    "(Unknown Operator)": "Unknown",
    "(Business Owner at Location)": "Business Owner",
    "(Private Residence/Individual)": "Private Individual",
}

# Country and network tags removed from anywhere in the title.
OPERATOR_TAGS = (" (HU)", " (UK)", " (Hungary)", " (RWE eMobility)")

# Raw titles that identify the two Tesla networks.
TESLA_TYPES = {
    "Tesla (including non-tesla)": "Multi-brand",
    "Tesla (Tesla-only charging)": "Tesla-only",
}

# A '.hu' domain at the very end (Python-style '$': also before one final newline).
_HU_DOMAIN_AT_END = r"\.hu(?=\n?\z)"
_TAGS_PATTERN = "|".join(tag.replace("(", r"\(").replace(")", r"\)").replace(".", r"\.") for tag in OPERATOR_TAGS)


def _apply_aliases(title: Column) -> Column:
    expr = F.when(title.isNull(), F.lit(UNKNOWN_OPERATOR))
    for raw, alias in OPERATOR_ALIASES.items():
        expr = expr.when(title == F.lit(raw), F.lit(alias))
    return expr.otherwise(title)


def normalize_operator(raw_title: Column, compat: bool = False) -> Column:
    """Normalised operator name: NULL -> 'Unknown', whole-title aliases, then a trailing '.hu',
    the country tags and every dot removed. Case-sensitive; nothing is trimmed.

    ``compat=True`` removes the dots before the '.hu' rule, so that rule never fires."""
    name = _apply_aliases(raw_title)
    if compat:
        name = F.regexp_replace(name, _TAGS_PATTERN, "")
        name = F.regexp_replace(name, r"\.", "")
        return F.regexp_replace(name, _HU_DOMAIN_AT_END, "")
    name = F.regexp_replace(name, _HU_DOMAIN_AT_END, "")
    name = F.regexp_replace(name, _TAGS_PATTERN, "")
    return F.regexp_replace(name, r"\.", "")


def tesla_type(raw_title: Column, compat: bool = False) -> Column:
    """'Multi-brand' or 'Tesla-only' for the two Tesla titles, NULL otherwise (always NULL with
    ``compat=True``, where the lookup ran on already normalised names)."""
    if compat:
        return F.lit(None).cast("string")
    expr = None
    for raw, kind in TESLA_TYPES.items():
        expr = (F.when if expr is None else expr.when)(raw_title == F.lit(raw), F.lit(kind))
    return expr

"""Column expressions used by the cleaning and analysis jobs."""

from grantlens.functions.text import (
    NULL_TOKENS,
    assignee_name,
    full_name,
    null_if_token,
    short_label,
    strip_unicode_space,
)
from grantlens.functions.dates import parse_date
from grantlens.functions.numbers import floored_ratio, round_half_even, safe_share
from grantlens.functions.cpc import TECHNOLOGY_AREAS, AREA_LABELS, technology_area

__all__ = [
    "NULL_TOKENS",
    "assignee_name",
    "full_name",
    "null_if_token",
    "short_label",
    "strip_unicode_space",
    "parse_date",
    "floored_ratio",
    "round_half_even",
    "safe_share",
    "TECHNOLOGY_AREAS",
    "AREA_LABELS",
    "technology_area",
]

"""Reusable DataFrame operators."""

from grantlens.operators.dedupe import first_per_key
from grantlens.operators.topk import top_k, top_n_with_others, with_position
from grantlens.operators.positions import with_scan_position, with_sorted_position
from grantlens.operators.matrix import zero_filled_long
from grantlens.operators.median import lower_median, nth_smallest
from grantlens.operators.skew import hot_keys, salted_join

__all__ = [
    "first_per_key",
    "top_k",
    "top_n_with_others",
    "with_position",
    "with_scan_position",
    "with_sorted_position",
    "zero_filled_long",
    "lower_median",
    "nth_smallest",
    "hot_keys",
    "salted_join",
]

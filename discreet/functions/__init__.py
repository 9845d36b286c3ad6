"""Column expressions used by the scoring, cleaning and masking operators.

Every function here returns a native ``Column``; nothing runs in Python per
row, so whole-stage code generation covers all of it.
"""

from discreet.functions.expressions import (
    any_at_least,
    band_values,
    bin_values,
    indicator,
    laplace_noise,
    gaussian_noise,
    null_if_matches,
    normalize_text,
    null_sentinel,
    recode_sets,
    replace_values,
    round_half_even_ratio,
    row_mean_fixed,
    row_sum,
    split_multivalue,
    strip_text,
    text_of,
    uniform_from_text,
)

__all__ = [
    "any_at_least",
    "band_values",
    "bin_values",
    "indicator",
    "laplace_noise",
    "gaussian_noise",
    "null_if_matches",
    "normalize_text",
    "null_sentinel",
    "recode_sets",
    "replace_values",
    "round_half_even_ratio",
    "row_mean_fixed",
    "row_sum",
    "split_multivalue",
    "strip_text",
    "text_of",
    "uniform_from_text",
]

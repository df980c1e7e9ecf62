"""Column expressions used by the cleansing rules; all are Spark built-ins."""

from strata.functions.amounts import derived_unit_price, repaired_amount, truncating_div
from strata.functions.dates import (
    int_date_is_blank,
    int_date_is_invalid,
    int_date_out_of_range,
    int_to_date,
)
from strata.functions.text import (
    MISSING,
    char_slice,
    decode,
    is_padded,
    match_key,
    normalized_code,
    prefer_first,
    remove_chars,
    standardize,
    strip_prefix,
    strip_spaces,
)

__all__ = [
    "MISSING", "char_slice", "decode", "derived_unit_price", "int_date_is_blank",
    "int_date_is_invalid", "int_date_out_of_range", "int_to_date", "is_padded", "match_key",
    "normalized_code", "prefer_first", "remove_chars", "repaired_amount", "standardize",
    "strip_prefix", "strip_spaces", "truncating_div",
]

"""Column expressions used by the operators. All are built-in Spark expressions (no Python UDFs)."""

from tablelearn.functions.columns import (
    clamp_negative,
    dot_literal,
    extract_year,
    fill_missing,
    flags_to_names,
    hash_fraction,
    is_finite_decimal,
    path_part,
    sq_distance_literal,
    strip_quotes,
    timestamp_from_unix,
)

__all__ = [
    "clamp_negative", "dot_literal", "extract_year", "fill_missing", "flags_to_names", "hash_fraction",
    "is_finite_decimal", "path_part", "sq_distance_literal", "strip_quotes", "timestamp_from_unix",
    
]

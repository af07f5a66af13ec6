"""Scalar column expressions."""

from trendline.functions.scalars import (
    OUTER_BLANKS,
    clean_key,
    hundredths_text,
    hundredths_to_double,
    int_div,
    percent,
    percent_hundredths,
    ratio_hundredths_text,
    strip_blanks,
    trending_day,
)

__all__ = [
    "OUTER_BLANKS", "clean_key", "hundredths_text", "hundredths_to_double", "int_div",
    "percent", "percent_hundredths", "ratio_hundredths_text", "strip_blanks", "trending_day",
]

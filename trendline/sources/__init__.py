"""Table readers with declared schemas."""

from trendline.sources.tables import (
    PIXEL_COLUMNS,
    PIXELS,
    SCHEMAS,
    read_digit_images,
    read_digit_labels,
    read_table,
    read_trending_lines,
    read_trending_log,
    read_video_categories,
    table_path,
)

__all__ = [
    "PIXEL_COLUMNS", "PIXELS", "SCHEMAS", "read_digit_images", "read_digit_labels",
    "read_table", "read_trending_lines", "read_trending_log", "read_video_categories",
    "table_path",
]

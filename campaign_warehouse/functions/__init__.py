"""Column expressions (pure, JVM-side) used throughout the library."""

from campaign_warehouse.functions.parsing import (
    epoch_day,
    integer_text_invalid,
    parse_integer,
    parse_log_date,
)
from campaign_warehouse.functions.names import (
    file_extension,
    is_dated_csv,
    is_month_file,
    name_date,
)

__all__ = [
    "epoch_day",
    "integer_text_invalid",
    "parse_integer",
    "parse_log_date",
    "file_extension",
    "is_dated_csv",
    "is_month_file",
    "name_date",
]

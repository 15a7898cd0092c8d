"""File-name rules for the report drop folder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD anywhere in a name.
_DATE_IN_NAME = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_extension(name: Column | str) -> Column:
    """Text after the last '.', case kept; '' when the name has no '.'."""
    name = _col(name)
    return F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise(F.lit(""))


def is_dated_csv(name: Column | str) -> Column:
    """Loadable report: extension exactly 'csv' and a YYYY-MM-DD group in the name."""
    name = _col(name)
    return (file_extension(name) == F.lit("csv")) & name.rlike(_DATE_IN_NAME)


def is_month_file(name: Column | str, year: int, month: int) -> Column:
    """The month-download rule: 'YYYY-MM-' and two digits, then (at once or later) a
    '.csv' that ends the name. Case counts, so '.CSV' and '.csv.gz' do not match."""
    pattern = r"(?s)%04d-%02d-[0-9]{2}.*\.csv\z" % (int(year), int(month))
    return _col(name).rlike(pattern)


def name_date_text(name: Column | str) -> Column:
    """The first YYYY-MM-DD group in a name as text, '' when there is none."""
    return F.regexp_extract(_col(name), _DATE_IN_NAME, 1)


def name_date(name: Column | str) -> Column:
    """The first YYYY-MM-DD group in a name as a calendar date; null when absent or not a
    real date (month 13, day 99)."""
    text = name_date_text(name)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))

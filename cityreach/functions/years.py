"""Parse construction years and bucket them into age periods."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nanvl, regexp_extract, when

from cityreach.functions.reuse import built_once

# Tags that may contain a construction year, most reliable first.
YEAR_TAGS = ("start_date", "year_built", "year", "construction:date", "built")
EARLIEST_YEAR = 1000
AS_OF_YEAR = 2025

# Age period labels mapped to their exclusive end years.
AGE_PERIODS = {
    "Pre-1800": 1800,
    "1800-1849": 1850,
    "1850-1899": 1900,
    "1900-1944": 1945,
    "1945-1969": 1970,
    "1970-1989": 1990,
    "1990-1999": 2000,
    "2000-2009": 2010,
}
LATEST_PERIOD = "2010-present"
UNKNOWN_PERIOD = "Unknown"

# Match either the whole string as an integer, or the first standalone number from 1000 to 2099.
_INTEGER_PATTERN = r"\A\p{IsWhite_Space}*([+-]?[0-9]+)\p{IsWhite_Space}*\z"
_YEAR_PATTERN = r"(?:\A|[^\p{L}\p{N}_])(1[0-9]{3}|20[0-9]{2})(?![\p{L}\p{N}_])"


def year_in_text(text: Column, as_of_year: int = AS_OF_YEAR) -> Column:
    """Extract a year between 1000 and ``as_of_year`` from a free-text date, or return null.

    Only the first candidate is checked: "c. 1931" returns 1931, but "2099; 1931" and "1930s" return null.
    """
    candidate = (
        when(text.rlike(_INTEGER_PATTERN), regexp_extract(text, _INTEGER_PATTERN, 1))
        .when(text.rlike(_YEAR_PATTERN), regexp_extract(text, _YEAR_PATTERN, 1))
        .try_cast("int")
    )
    return when(candidate.between(EARLIEST_YEAR, as_of_year), candidate)


@built_once
def tag_year(key: str, as_of_year: int = AS_OF_YEAR) -> Column:
    """Extract the year from ``tags[key]``, or return null if it has no valid year."""
    return year_in_text(col("tags")[key], as_of_year)


def extract_construction_year(as_of_year: int = AS_OF_YEAR) -> Column:
    """Return the first valid year, checking tags in ``YEAR_TAGS`` order."""
    return coalesce(*(tag_year(key, as_of_year) for key in YEAR_TAGS))


@built_once
def whole_year(year: str = "year_built") -> Column:
    """Cast the year to an integer, replacing NaN with null. A year of 0 is preserved."""
    return nanvl(year, lit(None)).cast("int")


@built_once
def known_year(year: str = "year_built") -> Column:
    """Return the year as a positive integer, or null otherwise. Both 0 and NaN represent an unknown year."""
    return when(whole_year(year) > 0, whole_year(year))


@built_once
def age_period(year: str = "year_built") -> Column:
    """Return the age period label for a construction year."""
    period = when(known_year(year).isNull(), UNKNOWN_PERIOD)
    for label, end_year in AGE_PERIODS.items():
        period = period.when(col(year) < end_year, label)
    return period.otherwise(LATEST_PERIOD)

"""Date rules of the release: mid-month dates, birth years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month text the release accepts: one or two digits forming month 1-12, '/', four digits.
MONTH_TEXT_PATTERN = r"^(0?[1-9]|1[0-2])/[0-9]{4}\z"

# A birth-date text that can be generalised to a year: 'YYYY-MM-DD' or 'YYYY/MM/DD',
# optionally followed by a space and a time.
DOB_TEXT_PATTERN = (
    r"^([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?\z"
)


def valid_month_text(c: Column) -> Column:
    """TRUE for NULL or an accepted month text; FALSE for anything else (empty included)."""
    return c.isNull() | c.rlike(MONTH_TEXT_PATTERN)


def mid_month_date(c: Column) -> Column:
    """The 15th of the month named by 'M/YYYY' or 'MM/YYYY'; NULL stays NULL.

    Text the rule rejects yields NULL here; release jobs check ``valid_month_text`` first and
    fail the run, so a NULL from bad text is never released silently.
    """
    return F.when(
        c.rlike(MONTH_TEXT_PATTERN),
        F.make_date(
            F.substring_index(c, "/", -1).cast("int"),
            F.substring_index(c, "/", 1).cast("int"),
            F.lit(15),
        ),
    )


def require_month_text(c: Column) -> Column:
    """``c`` as it is; the job fails at a text that ``mid_month_date`` would reject."""
    return F.when(valid_month_text(c), c).otherwise(F.raise_error(F.concat(F.lit("not a month as MM/YYYY: "), c)))


def birth_year(c: Column) -> Column:
    """Calendar year of a date column, as int; NULL stays NULL."""
    return F.year(c).cast("int")


def dob_text_year(c: Column) -> Column:
    """Year of a 'YYYY-MM-DD' / 'YYYY/MM/DD' birth-date text naming a real date, optionally
    followed by a space and a time; NULL for anything else."""
    parts = F.regexp_extract(c, DOB_TEXT_PATTERN, 0)
    y = F.regexp_extract(c, DOB_TEXT_PATTERN, 1)
    m = F.regexp_extract(c, DOB_TEXT_PATTERN, 3)
    d = F.regexp_extract(c, DOB_TEXT_PATTERN, 4)
    real = F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd")
    return F.when((parts != "") & real.isNotNull(), y.cast("int"))

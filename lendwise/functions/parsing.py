"""Column expressions that turn raw loan text into typed values.

All of them are built from Spark's native functions, so they run inside
whole-stage code generation and never raise on bad text: junk becomes NULL.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwise import domain

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.  Percent signs, 'n/a', hex and the
# special words NaN / Infinity are not numbers here.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The only characters a plain decimal number can hold.  Spark's double cast
# accepts exactly the plain decimal numbers among strings made of these
# characters; every other form it accepts (NaN, Infinity, hex, a 'd' or 'f'
# suffix, inner whitespace) contains some other character.  Checking the
# alphabet with ``translate`` and letting the cast check the structure gives
# the same result as matching DECIMAL_NUMBER, at a fraction of a regex's cost.
NUMBER_CHARS = "0123456789.+-eE"

# Month text such as 'Dec-2015': three letters, a hyphen and a four-digit year.
MONTH_TEXT = r"^[A-Za-z]{3}-[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: str | Column) -> Column:
    """Read text as a decimal number after trimming spaces; anything else is NULL."""
    text = F.trim(_col(c))
    plain = F.length(F.translate(text, NUMBER_CHARS, "")) == 0
    return F.when(plain, text.try_cast("double"))


def lenient_int(c: str | Column) -> Column:
    """Read text through double, dropping the fraction toward zero.

    '5.9' gives 5, '11.0' gives 11, '-1' gives -1; junk or a value outside the
    int range gives NULL.
    """
    return lenient_double(c).try_cast("int")


def parse_month(c: str | Column) -> Column:
    """'Dec-2015' -> 2015-12-01; other text or NULL -> NULL, never an error."""
    text = _col(c)
    return F.when(text.rlike(MONTH_TEXT), F.try_to_date(text, "MMM-yyyy"))


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def employment_years(c: str | Column) -> Column:
    """Employment-length text to years: '< 1 year' -> 0.5, '10+ years' -> 10; else NULL."""
    return F.try_element_at(_literal_map(domain.EMPLOYMENT_YEARS), _col(c))


def employment_years_int(c: str | Column) -> Column:
    """Employment years with the fraction dropped, as the model tables store them."""
    return employment_years(c).cast("int")


STATE_REGION = {state: region for region, states in domain.REGION_STATES.items() for state in states}


def region_of_state(c: str | Column) -> Column:
    """Exact, case-sensitive state code to region; unknown codes give NULL."""
    return F.try_element_at(_literal_map(STATE_REGION), _col(c))


def outcome_label(status: str | Column) -> Column:
    """1 (good) unless the status exactly equals one of the bad statuses, then 0."""
    return F.when(_col(status).isin(*domain.BAD_STATUSES), F.lit(0)).otherwise(F.lit(1))


def outcome_text(label: str | Column) -> Column:
    return F.when(_col(label) == 0, F.lit(domain.BAD_TEXT)).otherwise(F.lit(domain.GOOD_TEXT))


def prediction_class(text: str | Column) -> Column:
    """Logged prediction text to a class: '1.0' -> 1, '0.0' -> 0, anything else NULL."""
    t = _col(text)
    return F.when(t == "1.0", F.lit(1)).when(t == "0.0", F.lit(0)).otherwise(F.lit(None).cast("int"))


def whole_number_id(c: str | Column) -> Column:
    """A float-stored id as a long when it is a whole number, else NULL."""
    x = _col(c)
    return F.when(~F.isnan(x) & (x == F.floor(x)), x.try_cast("long"))


def present_number(c: str | Column) -> Column:
    """True when a value is neither NULL nor NaN (NaN only exists for floats)."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)

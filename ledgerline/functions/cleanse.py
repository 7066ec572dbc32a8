"""Row-local cleansing expressions.

Each function takes and returns a :class:`~pyspark.sql.Column`, so it runs
inside whole-stage code generation with no shuffle and no Python per row.
Text rules follow a padded-comparison convention: only the space character
counts as padding, while tabs, CR and LF are data unless a rule deletes them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

#: Label for an unknown or unmappable code.
UNKNOWN = "n/a"

# Code tables of the CRM and ERP extracts.
#: CRM marital status code -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
#: CRM gender code -> label.
CRM_GENDER = {"F": "Female", "M": "Male"}
#: CRM product line code -> label.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
#: ERP gender label -> the spellings that mean it (compared ignoring case).
ERP_GENDER = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
#: Country label -> the spellings that mean it (compared ignoring case).
COUNTRY = {
    "Germany": ["DE", "Germany"],
    "United States": ["US", "USA", "United States"],
    "Australia": ["Australia"],
    "Canada": ["Canada"],
    "France": ["France"],
    "United Kingdom": ["United Kingdom"],
}
#: Allowed values of the ERP maintenance flag.
MAINTENANCE = ["Yes", "No"]


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: ColumnOrName) -> Column:
    """Remove leading and trailing spaces only; tabs and line breaks stay."""
    return F.trim(_col(c))


def strip_line_breaks(c: ColumnOrName) -> Column:
    """Delete every CR and LF anywhere in the value, then trim spaces."""
    return F.trim(F.translate(_col(c), "\r\n", ""))


def normalize_code(c: ColumnOrName) -> Column:
    """Trimmed and upper-cased code, the form code tables are matched on."""
    return F.upper(F.trim(_col(c)))


def decode_values(c: ColumnOrName, mapping: Mapping[str, str],
                  default: str | None = UNKNOWN) -> Column:
    """Map a trimmed, upper-cased code to its label; anything else (NULL too) is ``default``."""
    key = normalize_code(c)
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code.upper())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def standardize_values(c: ColumnOrName, synonyms: Mapping[str, Iterable[str]],
                       blank: str | None = UNKNOWN, keep_unmatched: bool = False,
                       otherwise: str | None = UNKNOWN) -> Column:
    """Many-to-one mapping of a value with line breaks and padding removed.

    The cleaned value is compared ignoring case against each label's
    spellings.  An empty cleaned value or NULL gives ``blank``; any other
    value gives the raw, uncleaned input when ``keep_unmatched`` is set and
    ``otherwise`` when it is not.
    """
    raw = _col(c)
    cleaned = strip_line_breaks(raw)
    key = F.upper(cleaned)
    expr = None
    for label, spellings in synonyms.items():
        cond = key.isin([s.upper() for s in spellings])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.when(raw.isNull() | (cleaned == F.lit("")), F.lit(blank))
    return expr.otherwise(raw if keep_unmatched else F.lit(otherwise))


def restrict_domain(c: ColumnOrName, allowed: Iterable[str]) -> Column:
    """Keep the cleaned value if it is one of ``allowed`` (ignoring case), else NULL."""
    key = F.upper(strip_line_breaks(c))
    expr = None
    for value in allowed:
        cond = key == F.lit(value.upper())
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def split_composite_key(c: ColumnOrName, prefix_length: int = 5,
                        separator: str = "-", replacement: str = "_") -> tuple[Column, Column]:
    """Split ``AA-BB-rest`` into a category id ``AA_BB`` and the rest.

    The category id is the first ``prefix_length`` characters with
    ``separator`` turned into ``replacement``; the remainder starts two
    characters later (the character between them is dropped unchecked) and
    is empty when the key is shorter.
    """
    key = _col(c)
    category = F.translate(F.substring(key, 1, prefix_length), separator, replacement)
    rest = F.substr(key, F.lit(prefix_length + 2))
    return category, rest


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix`` (any case) so ERP ids match CRM keys."""
    value = _col(c)
    return (F.when(F.upper(value).startswith(prefix.upper()),
                   F.substr(value, F.lit(len(prefix) + 1)))
            .otherwise(value))


def remove_separators(c: ColumnOrName, chars: str = "-") -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def fill_missing(c: ColumnOrName, value) -> Column:
    """Replace NULL by ``value``; other values, negative ones included, stay."""
    return F.coalesce(_col(c), F.lit(value))


def parse_int_date(c: ColumnOrName, strict: bool = False) -> Column:
    """Read a ``yyyymmdd`` integer as a date.

    NULL, 0, a value whose decimal text (sign included) is not 8 characters
    long, or an impossible calendar day gives NULL.  With ``strict`` an
    impossible 8-digit day raises instead.

    The date is built arithmetically (year, month, day) and the day is
    checked against the month's last day, so junk values cost no string
    parsing and no exceptions.
    """
    value = _col(c)
    if strict:
        text = value.cast("string")
        plausible = value.isNotNull() & (value != 0) & (F.length(text) == 8)
        return F.when(plausible, F.to_date(text, "yyyyMMdd"))
    # Eight characters with no sign; a negative 8-character value is never a date.
    eight_digits = value.between(10000000, 99999999)
    year = (value / 10000).cast("int")
    month = ((value / 100).cast("int") % 100).cast("int")
    day = (value % 100).cast("int")
    first = F.when(eight_digits & month.between(1, 12), F.make_date(year, month, F.lit(1)))
    return F.when(day.between(1, F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1))


def null_future_dates(c: ColumnOrName, as_of: datetime | date) -> Column:
    """NULL for a date after ``as_of``'s day; very old dates stay."""
    day = as_of.date() if isinstance(as_of, datetime) else as_of
    value = _col(c)
    return F.when(value <= F.lit(day), value)


def repair_measures(amount: ColumnOrName, quantity: ColumnOrName,
                    price: ColumnOrName) -> tuple[Column, Column]:
    """Repaired (amount, price), both computed from the raw values.

    The amount becomes ``quantity * |price|`` when it is NULL, not positive
    or differs from that product (an unknown comparison keeps it).  The
    price becomes ``amount / quantity`` truncated toward zero (NULL for a
    zero or NULL quantity) when it is NULL or not positive.  A result beyond
    the range of int becomes NULL.
    """
    s, q, p = _col(amount), _col(quantity), _col(price)
    expected = q.cast("long") * F.abs(p.cast("long"))
    new_amount = F.when(s.isNull() | (s <= 0) | (s != expected), expected.try_cast("int")).otherwise(s)
    derived = F.when(q != 0, (s.cast("long") / q.cast("long")).cast("long"))
    new_price = F.when(p.isNull() | (p <= 0), derived.try_cast("int")).otherwise(p)
    return new_amount, new_price


def prefer_source(*cols: ColumnOrName, sentinel: str = UNKNOWN) -> Column:
    """First value that is neither NULL nor ``sentinel``, else ``sentinel``."""
    candidates = [F.nullif(_col(c), F.lit(sentinel)) for c in cols]
    return F.coalesce(*candidates, F.lit(sentinel))


def match_key(c: ColumnOrName) -> Column:
    """Join form of a text key: upper-cased with trailing spaces removed."""
    return F.upper(F.rtrim(_col(c)))


def padded_length(c: ColumnOrName) -> Column:
    """Character count ignoring trailing spaces."""
    return F.length(F.rtrim(_col(c)))


def differs_from_trimmed(c: ColumnOrName) -> Column:
    """True when the value has a leading or trailing space (NULL never differs)."""
    value = _col(c)
    return F.coalesce(value != F.trim(value), F.lit(False))

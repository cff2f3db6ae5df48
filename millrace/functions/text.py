"""Parse ids, step numbers and currency amounts from strings. Malformed values parse as null."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_substr,
    replace,
    substring_index,
    translate,
    trim,
    when,
)

from millrace.functions import ColumnOrName, column

# Planning system markers: unassigned value, unassigned operation, rework under a quality
# notice, and the text-key prefix for outside processing.
UNASSIGNED = "#"
UNASSIGNED_OPERATION = "Not"
REWORK_MARK = "QN"
OUTSIDE_PREFIX = "21-"

# Valid formats for labor order and step numbers, purchase line step numbers, and currency amounts.
INTEGER_PATTERN = r"[0-9]{1,18}"
STEP_NUMBER_PATTERN = r"[0-9]{1,9}(\.[0-9]+)?"
AMOUNT_PATTERN = r"-?[0-9]+(\.[0-9]+)?"

# Placeholder for a null label component in the published tables.
MISSING_LABEL = "nan"

# Unicode hyphens, dashes and the minus sign, which word processors substitute for an ASCII hyphen.
UNICODE_HYPHENS = "\u2010\u2011\u2012\u2013\u2014\u2212"


def fully_matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike a ``$`` anchor, this rejects a trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def extract_regex(text: ColumnOrName, pattern: str) -> Column:
    """Return the first match of ``pattern``, or null if there is none."""
    return regexp_substr(text, lit(pattern))


def contains(text: ColumnOrName, substring: str) -> Column:
    """Check whether ``text`` contains ``substring`` (case-sensitive). Return false for null input."""
    return coalesce(column(text).contains(substring), lit(False))


def is_assigned(text: ColumnOrName) -> Column:
    """Check that ``text`` is neither null nor the ``UNASSIGNED`` sentinel."""
    return column(text).isNotNull() & (column(text) != UNASSIGNED)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a digit string as a bigint, e.g. ``'0020'`` as 20."""
    return when(fully_matches(text, INTEGER_PATTERN), column(text).try_cast("bigint"))


def parse_step_number(text: ColumnOrName) -> Column:
    """Parse a step number, truncating any fraction, e.g. ``'0020'`` or ``'20.0'`` as 20."""
    return when(
        fully_matches(text, STEP_NUMBER_PATTERN),
        substring_index(text, ".", 1).try_cast("bigint"),
    )


def normalize_amount(text: ColumnOrName) -> Column:
    """Strip currency formatting, e.g. ``' $1,234.50'`` becomes ``'1234.50'``."""
    stripped = trim(replace(replace(text, lit("$")), lit(",")))
    return when(fully_matches(stripped, AMOUNT_PATTERN), stripped)


def parse_currency(text: ColumnOrName) -> Column:
    """Parse a currency string as a double, e.g. ``'$1,234.50'`` as 1234.5."""
    return normalize_amount(text).try_cast("double")


def process_family(text_key: ColumnOrName) -> Column:
    """Extract the two-digit prefix of a text key such as ``'11-104'``."""
    return extract_regex(text_key, r"\A[0-9]{2}(?=-)")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_id(text: ColumnOrName) -> Column:
    """Normalize an id by trimming spaces, uppercasing a-z and converting Unicode hyphens to ASCII."""
    return translate(
        trim(text),
        ascii_lowercase + UNICODE_HYPHENS,
        ascii_uppercase + "-" * len(UNICODE_HYPHENS),
    )


def concat_label(*parts: Column | str) -> Column:
    """Concatenate columns and string literals into a label, replacing nulls with ``MISSING_LABEL``."""
    return concat(
        *(coalesce(lit(part).cast("string"), lit(MISSING_LABEL)) for part in parts)
    )

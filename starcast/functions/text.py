"""Column expressions for parsing and validating ids, ratings and fields in CSV text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, USER

# A CSV field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def is_non_empty(text: Column) -> Column:
    """Check that a string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def has_both_ids() -> Column:
    """Check that a row has a non-empty user id and business id."""
    return is_non_empty(F.col(USER)) & is_non_empty(F.col(BUSINESS))


def is_header(*columns: str) -> Column:
    """Detect a header row anywhere in the input by checking that each column equals its name."""
    matches = F.lit(True)
    for name in columns:
        matches &= F.col(name).eqNullSafe(name)
    return matches


def parse_leading_digit(stars: Column) -> Column:
    """Parse a training rating from its leading ASCII digit (``4.5`` becomes 4), or return null."""
    first_char = F.substring(stars, 1, 1)
    return F.when(first_char.between("0", "9"), first_char.try_cast("double"))


def parse_decimal(stars: Column) -> Column:
    """Parse a ground-truth rating as an unsigned decimal, ignoring outer spaces, or return null."""
    return F.when(stars.rlike(r"\A *[0-9]+(\.[0-9]+)? *\z"), stars.try_cast("double"))


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into untrimmed fields, or return null if its quoting is malformed.

    Spark's ``from_csv`` silently repairs stray and unclosed quotes, which could cause a corrupt
    line to be accepted as a rating for a different id.
    """

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.regexp_replace(inner, '""', '"')
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(
        line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
        F.transform(fields, unquote),
    )

"""Postcode parsing. For example, ``QD12 4WY`` has area QD, district QD12 and sector QD12 4."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

_POSTCODE_PATTERN = r"\A(([A-Z]+)[0-9]+)([0-9])[A-Z]{2}\z"


def _upper_ascii(text: Column) -> Column:
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def extract_postcode_area(postcode: Column) -> Column:
    """Extract the leading letters, or ``unknown`` if there are none. The rest is not validated."""
    letters = _upper_ascii(F.regexp_extract(postcode, r"\A *([A-Za-z]+)", 1))
    return F.coalesce(F.nullif(letters, F.lit("")), F.lit(UNKNOWN))


def parse_postcode(postcode: Column) -> dict[str, Column]:
    """Parse area, district and sector, ignoring case and spaces; all ``unknown`` if malformed."""
    normalized = _upper_ascii(F.replace(postcode, F.lit(" ")))
    district, area, digit = (
        F.regexp_extract(normalized, _POSTCODE_PATTERN, group) for group in (1, 2, 3)
    )
    components = {
        "area": area,
        "district": district,
        "sector": F.concat_ws(" ", district, digit),
    }
    return {
        level: F.when(normalized.rlike(_POSTCODE_PATTERN), component).otherwise(UNKNOWN)
        for level, component in components.items()
    }

"""Text normalization helpers. Case conversion leaves non-ASCII characters unchanged."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim


def trim_lower(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def trim_upper(text: Column | str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)


def digits_only(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")

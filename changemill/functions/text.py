"""Text normalization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def tidy(text: Column | str) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters. Other letters and whitespace are unchanged."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)

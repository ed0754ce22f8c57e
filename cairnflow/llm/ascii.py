"""Column helpers that change or split text by ASCII rules alone, whatever the locale."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space that separates words: tab to carriage return, and the space.
WHITE = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, gap: str = WHITE) -> Column:
    """The non-empty parts of ``text`` between runs of ``gap``; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")

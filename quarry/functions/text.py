"""Text normalisation and tokenising as Column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space as Python's str.split() sees it: Unicode white space plus the
# file, group, record and unit separators.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
# The 11 punctuation marks the word-frequency job turns into spaces; ! ? ( ) and the rest stay.
SPACED_PUNCTUATION = ".,\"';_[]:*-"


def split_whitespace(text: Column) -> Column:
    """Pieces between runs of white space, empty pieces dropped."""
    return F.array_remove(F.split(text, WHITESPACE_RUN), "")


def map_punctuation_to_space(text: Column) -> Column:
    return F.translate(text, SPACED_PUNCTUATION, " " * len(SPACED_PUNCTUATION))


def delete_ascii_punctuation(text: Column) -> Column:
    return F.translate(text, string.punctuation, "")


def letters_only(token: Column) -> Column:
    """True when the token is one or more letters and nothing else."""
    return token.rlike(r"^\p{L}+$")

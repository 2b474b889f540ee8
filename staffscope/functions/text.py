"""Text matching for the dirty categorical columns of the extract.

Extract values arrive with case variants (``SALES``), edge spaces
(``Sales ``) and no-break spaces (``Research\\u00a0& Development``).  Two
values *match* when they are equal after folding: no-break spaces become
ordinary spaces, edge white space is removed and letters are lower-cased.
A value that matches one of the known spellings is shown in that spelling;
any other value is shown trimmed of edge white space.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"
#: The white space that is removed from the edges of texts.
EDGES = " \t\n\x0b\f\r" + NBSP

# Canonical spellings of the extract's categorical values, grouped by column.
DEPARTMENTS = ["Research & Development", "Sales", "Human Resources"]
JOB_ROLES = [
    "Sales Executive",
    "Research Scientist",
    "Laboratory Technician",
    "Manufacturing Director",
    "Healthcare Representative",
    "Manager",
    "Sales Representative",
    "Research Director",
    "Human Resources",
]
YES_NO = ["Yes", "No"]
GENDERS = ["Male", "Female"]
MARITAL_STATUSES = ["Single", "Married", "Divorced"]
BUSINESS_TRAVEL = ["Travel_Rarely", "Travel_Frequently", "Non-Travel"]
EDUCATION_FIELDS = ["Life Sciences", "Medical", "Marketing", "Technical Degree", "Other", "Human Resources"]

CANONICAL_SPELLINGS = sorted(
    set(DEPARTMENTS + JOB_ROLES + YES_NO + GENDERS + MARITAL_STATUSES + BUSINESS_TRAVEL + EDUCATION_FIELDS)
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_edges(c: Column | str) -> Column:
    """Remove white space (no-break spaces included) from both ends."""
    return F.btrim(_col(c), F.lit(EDGES))


def fold(c: Column | str) -> Column:
    """Matching key: no-break spaces as spaces, edges trimmed, lower case."""
    return F.lower(trim_edges(F.replace(_col(c), F.lit(NBSP), F.lit(" "))))


def _spelling_map() -> Column:
    pairs = chain.from_iterable((F.lit(s.lower()), F.lit(s)) for s in CANONICAL_SPELLINGS)
    return F.create_map(*pairs)


def canonical(c: Column | str) -> Column:
    """Known spelling of a matching value, else the value trimmed; NULL stays NULL."""
    c = _col(c)
    return F.coalesce(F.try_element_at(_spelling_map(), fold(c)), trim_edges(c))


def matches(c: Column | str, word: str) -> Column:
    """True when the text folds to ``word`` (NULL when the text is NULL)."""
    return fold(c) == F.lit(word.lower())


def snake_case(c: Column | str) -> Column:
    """``YearsWithCurrManager`` -> ``years_with_curr_manager``; snake_case stays."""
    return F.lower(F.regexp_replace(trim_edges(_col(c)), r"(?<=[a-z0-9])([A-Z])", "_$1"))

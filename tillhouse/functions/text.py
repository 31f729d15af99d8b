"""Cleaning functions for free text. Trimming removes only leading and trailing ASCII spaces; nulls are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7

# Spanish and Portuguese accented letters and their ASCII equivalents.
ACCENTED_LETTERS = "áàâãéêíóôõúüñçÁÀÂÃÉÊÍÓÔÕÚÜÑÇ"
UNACCENTED_LETTERS = "aaaaeeiooouuncAAAAEEIOOOUUNC"


def title_case(text: Column) -> Column:
    """Trim the text and convert each space-separated word to title case."""
    return F.initcap(F.trim(text))


def clean_email(text: Column) -> Column:
    """Trim and lowercase an email address, returning null if it is blank. Malformed addresses are kept."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def clean_phone(text: Column) -> Column:
    """Normalize a phone number to digits, with a leading ``+`` if it has an international prefix (``+`` or ``00``).

    Returns null if there are too few digits for a phone number.
    """
    digits = F.regexp_replace(text, "[^0-9]+", "")
    trimmed = F.ltrim(text)
    exit_code_length = F.when(trimmed.startswith("00"), 2).when(
        trimmed.startswith("+"), 0
    )
    prefix = F.nvl2(exit_code_length, F.lit("+"), F.lit(""))
    return F.when(
        F.length(digits) >= MIN_PHONE_DIGITS,
        F.overlay(digits, prefix, 1, F.zeroifnull(exit_code_length)),
    )


def fold_accents(text: Column) -> Column:
    """Remove accents, handling both precomposed characters and combining marks."""
    return F.translate(
        F.regexp_replace(text, r"\p{M}", ""), ACCENTED_LETTERS, UNACCENTED_LETTERS
    )

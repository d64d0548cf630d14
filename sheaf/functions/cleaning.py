"""Cell-level cleaning expressions: fills, numeric and keyword flags, clustering keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent ('12', '-3.5', '1.20E+02').
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def fill_missing(col: Column, value: str) -> Column:
    """Replace nulls only; empty text stays."""
    return F.coalesce(col, F.lit(value))


def parse_decimal(text: Column) -> Column:
    """The number written in ``text`` (surrounding spaces allowed), else null.

    Only plain decimal notation with an optional exponent parses; currency
    signs, words, 'NaN' and empty text give null.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.cast("double"))


def threshold_flag(text: Column, above: float) -> Column:
    """1 when ``text`` parses as a number strictly above ``above``, 0 when it
    parses and is not, null when it is null or does not parse."""
    value = parse_decimal(text)
    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(
        (value > F.lit(float(above))).cast("int"))


def keyword_flag(text: Column, words: Sequence[str]) -> Column:
    """1 when ``text`` contains any word as a case-sensitive substring, else 0;
    null for null text."""
    hit = F.lit(False)
    for word in words:
        hit = hit | text.contains(word)
    return F.when(text.isNull(), F.lit(None).cast("int")).otherwise(hit.cast("int"))


def split_parts(text: Column, sep: str) -> Column:
    """The parts of ``text`` split at a literal separator."""
    return F.split(text, "\\Q" + sep + "\\E")


def clean_tokens(text: Column) -> Column:
    """Tokens between white space, of letters and digits only; empty ones are left out."""
    cleaned = F.regexp_replace(text, r"[^\p{L}\p{Nd}\s]", "")
    return F.filter(F.split(cleaned, r"\s+"), lambda t: F.length(t) > 0)


def sound_key(text: Column) -> Column:
    """A key that names of similar sound share: the Soundex codes of the tokens, in order.

    Tokens with other characters than ASCII letters stay, in lower case.
    """
    codes = F.transform(clean_tokens(text), lambda t: F.when(
        t.rlike("^[A-Za-z]+$"), F.soundex(t)).otherwise(F.lower(t)))
    return F.array_join(codes, " ")


def fingerprint_key(text: Column) -> Column:
    """A spelling-insensitive key: trimmed, lower-cased, stripped of everything
    but letters, digits and white space, split into tokens, deduplicated,
    sorted and joined with single spaces."""
    parts = clean_tokens(F.lower(F.trim(text)))
    return F.array_join(F.array_sort(F.array_distinct(parts)), " ")


def bare_form(text: Column) -> Column:
    """The letters and digits of ``text`` in lower case, without anything between them."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]", "")

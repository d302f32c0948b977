"""County FIPS codes and join keys for matching county names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    substring,
    trim,
    when,
)

from airshed.functions import ColumnOrName, as_column

# Sentinel values in the published tables: a missing part of a FIPS code, an unavailable value,
# and coordinates that fall outside every county.
MISSING_CODE = "*"
NOT_AVAILABLE = "NA"
NOT_LOCATED = "ERROR"

# Designators that `two_word_key` drops when they are the second word of a name.
COUNTY_DESIGNATORS = ("County", "Parish", "City", "Municipio")

# Suffixes that `full_name_key` strips from a normalized name.
COUNTY_SUFFIXES = (
    "county",
    "parish",
    "city",
    "municipio",
    "borough",
    "municipality",
    "census area",
    "city and borough",
)


def county_code(missing: str | None = None) -> Column:
    """Concatenate `state_code` and `county_code` into a county FIPS code.

    A null part is replaced with `missing` if given; otherwise the result is null.
    """
    parts = ("state_code", "county_code")
    if missing is None:
        return concat(*parts)
    return concat(*(coalesce(part, lit(missing)) for part in parts))


def extract_state_code(stcountyfp: ColumnOrName) -> Column:
    """Extract the two-digit state code from a five-digit county FIPS code."""
    return substring(stcountyfp, 1, 2)


def two_word_key(name: ColumnOrName) -> Column:
    """Return the first two words of a name, dropping the second if it is in `COUNTY_DESIGNATORS`.

    This is the join key of the published fire table. It is sensitive to case, accents and
    whitespace, and long names can collide. A null name returns `NA`.
    """
    designator_pattern = "|".join(COUNTY_DESIGNATORS)
    key = regexp_extract(
        name, rf"^[^ ]*(?: (?!(?:{designator_pattern})(?: |\z))[^ ]*)?", 0
    )
    return coalesce(key, lit(NOT_AVAILABLE))


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize text to NFC, lowercase and trim it, and collapse repeated spaces."""
    text = as_column(text)
    # Spark has no Unicode normalization function, so call the ICU library that it bundles.
    nfc_text = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    # The call uses reflection and is slow, so skip it for ASCII text, which does not need it.
    normalized = when(octet_length(text) > length(text), nfc_text).otherwise(text)
    return regexp_replace(trim(lower(normalized)), " +", " ")


def full_name_key(name: ColumnOrName) -> Column:
    """Normalize a name and strip the longest match in `COUNTY_SUFFIXES`. Null stays null."""
    return regexp_replace(
        normalize_text(name), rf" (?:{'|'.join(COUNTY_SUFFIXES)})\z", ""
    )

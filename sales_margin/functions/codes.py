"""Expressions for validating vehicle identifiers (VINs) and extracting model codes."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that dealers use for an unknown vehicle, in normalized form.
UNKNOWN_VIN = "unknown"
# A model code is one or more uppercase letters followed by three digits.
MODEL_CODE_PATTERN = "[A-Z]+[0-9]{3}"
VIN_LENGTH = 17

# Matches the same codes in linear time by only trying the start of each uppercase sequence.
_MODEL_CODE_SEARCH = f"(?<![A-Z]){MODEL_CODE_PATTERN}"
# Code point offset from a printable ASCII character to its Unicode full-width form.
_FULL_WIDTH_OFFSET = 0xFEE0


def is_valid_vin(folded_vin: Column) -> Column:
    """Check that the VIN is not null or unknown. Blank and filler VINs are real sales and pass."""
    return folded_vin != UNKNOWN_VIN


def vin_class(folded_vin: Column) -> Column:
    """Return the VIN's first failed check, or ``well_formed``. The check digit is not validated."""
    return (
        F.when(folded_vin.isNull(), "missing")
        .when(folded_vin == UNKNOWN_VIN, "unknown")
        .when(folded_vin == "", "empty")
        .when(F.length(folded_vin) != VIN_LENGTH, "wrong_length")
        .when(folded_vin.rlike("[^0-9a-hj-npr-z]"), "bad_character")
        .when(
            folded_vin == F.repeat(F.substring(folded_vin, 1, 1), VIN_LENGTH), "filler"
        )
        .otherwise("well_formed")
    )


def stated_model_code(model_text: Column | str) -> Column:
    """Extract the first model code from a description, or null if there is none."""
    return F.regexp_substr(model_text, F.lit(_MODEL_CODE_SEARCH))


def model_code(model_text: Column | str) -> Column:
    """Return the join key for cost lookups: the model code, falling back to the full text."""
    return F.coalesce(stated_model_code(model_text), model_text)


def without_model_codes(model_text: Column | str) -> Column:
    """Remove all model codes from a description."""
    return F.regexp_replace(model_text, _MODEL_CODE_SEARCH, "")


def extract_model_code_candidates(model_text: Column | str) -> Column:
    """Extract candidate model codes in order, including lowercase, spaced and full-width forms."""
    ascii_chars = digits + ascii_uppercase + ascii_lowercase
    upper_chars = digits + 2 * ascii_uppercase
    full_width_chars = "".join(
        chr(ord(char) + _FULL_WIDTH_OFFSET) for char in ascii_chars
    )
    upper_text = F.translate(
        model_text, ascii_chars + full_width_chars, 2 * upper_chars
    )
    normalized_text = F.regexp_replace(upper_text, "([A-Z])[ -]([0-9])", "$1$2")
    return F.regexp_extract_all(normalized_text, F.lit(_MODEL_CODE_SEARCH), 0)

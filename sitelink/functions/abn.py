"""Parse and validate Australian Business Numbers (ABNs): 11 digits, of which the first two are check digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# Sentinel value the register uses for a company with no ABN.
PLACEHOLDER = "0"

# Official checksum: after subtracting 1 from the first digit, the weighted sum must be a multiple of 89.
CHECKSUM_WEIGHTS = (10, 1, 3, 5, 7, 9, 11, 13, 15, 17, 19)
CHECKSUM_MODULUS = 89

_ABN_MENTION_PATTERN = "[Aa][Bb][Nn][ :]*+([0-9](?: ?[0-9]){10})(?![0-9])"


def without_spaces(number: Column | str) -> Column:
    """Remove all spaces from a number."""
    return replace(number, lit(" "))


def is_present(abn: Column) -> Column:
    """Return whether an ABN is neither null nor the placeholder. The result is never null."""
    return abn.isNotNull() & (abn != PLACEHOLDER)


def abn_problem(raw: Column) -> Column:
    """Return the most severe validation error for a raw value, or null if it is a valid ABN."""
    digits = without_spaces(raw)
    weighted_sum = sum(
        (F.ascii(substring(digits, position, 1)) - ord("0")) * weight
        for position, weight in enumerate(CHECKSUM_WEIGHTS, start=1)
    )
    return (
        when(raw.isNull() | (digits == ""), "missing")
        .when(digits == PLACEHOLDER, "placeholder")
        .when(~digits.rlike(r"\A[0-9]{11}\z"), "malformed")
        .when((weighted_sum - CHECKSUM_WEIGHTS[0]) % CHECKSUM_MODULUS != 0, "checksum")
        .when(raw != digits, "spacing")
    )


def numeric_abn(abn: Column) -> Column:
    """Cast an ABN of up to 18 digits to bigint. Return null for any other text."""
    return when(abn.rlike(r"\A[0-9]{1,18}\z"), abn.try_cast("bigint"))


def quoted_abns(text: Column | str) -> Column:
    """Extract the distinct numbers that follow an 'ABN' label, as in 'abn: 12 345 678 901'."""
    return array_distinct(
        transform(
            regexp_extract_all(text, lit(_ABN_MENTION_PATTERN), 1), without_spaces
        )
    )

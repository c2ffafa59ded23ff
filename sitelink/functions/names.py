"""Normalize company names and industries for matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    split,
    trim,
    upper,
)

# Legal entity designators, which don't help identify a company.
LEGAL_FORMS = ("PTY", "PROPRIETARY", "LTD", "LIMITED")

_WORD_CHARS = r"\p{L}\p{N}"
_LEGAL_FORM = f"(?:{'|'.join(LEGAL_FORMS)})(?![{_WORD_CHARS}])"
_WORD = f"(?!{_LEGAL_FORM})[{_WORD_CHARS}]+"

# Matching whole sequences of single-spaced words is much faster than matching each word.
_NEXT_WORD_SEQUENCE = rf"\G(?:[^{_WORD_CHARS}]+|{_LEGAL_FORM})*+({_WORD}(?: {_WORD})*+)"


def name_key(name: Column | str) -> Column:
    """Normalize a name to uppercase, single-spaced words without legal forms. Return null if no words remain.

    'Acme Tools Pty. Ltd.' and 'ACME-TOOLS LIMITED' both become 'ACME TOOLS'. Accents and word order are preserved.
    """
    return nullif(
        array_join(regexp_extract_all(upper(name), lit(_NEXT_WORD_SEQUENCE)), " "),
        lit(""),
    )


def split_name_key(key: Column | str) -> Column:
    """Split a name key into an ordered array of words."""
    return split(key, " ")


def key_label(key: Column | str) -> Column:
    """Convert a name key to a host label by lowercasing it and removing spaces."""
    return replace(lower(key), lit(" "))


def industry_key(industry: Column | str) -> Column:
    """Lowercase and trim an industry. Return null if the result is empty."""
    return nullif(trim(lower(industry)), lit(""))

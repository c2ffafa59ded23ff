"""Decoding, trimming and measuring text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    replace,
    rtrim,
    sha2,
    when,
)

# All Unicode whitespace, including non-breaking spaces. U+3000 is the highest whitespace code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_REPLACEMENT_CHAR = "�"
_ESCAPES = (("\x01", "\x01\x02"), (_REPLACEMENT_CHAR, "\x01\x03"))
_DIGEST_CHARS = 64


def utf8_text(payload: Column) -> Column:
    """Decode bytes as UTF-8 and drop invalid sequences, entirely in the JVM.

    Spark can only replace invalid bytes with U+FFFD, so that character is removed afterwards. Any U+FFFD
    already in the input is temporarily escaped to preserve it.
    """
    text = payload.cast("string")
    repaired = text
    for original, escaped in _ESCAPES:
        repaired = replace(repaired, lit(original), lit(escaped))
    repaired = replace(make_valid_utf8(repaired), lit(_REPLACEMENT_CHAR))
    for original, escaped in reversed(_ESCAPES):
        repaired = replace(repaired, lit(escaped), lit(original))
    return when(is_valid_utf8(text), text).otherwise(repaired)


def stripped(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. By default, `trim` removes only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def stored_length(text: Column | str) -> Column:
    """Return the character count excluding trailing spaces, as checked against a VARCHAR limit."""
    return length(rtrim(text))


def short_id(text: Column) -> Column:
    """Return a bounded-length key: the text itself if it is short, otherwise its SHA-256 hash."""
    return when(length(text) < _DIGEST_CHARS, text).otherwise(sha2(text, 256))

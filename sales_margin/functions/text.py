"""Unicode-aware, locale-independent string expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters and the separator controls U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` only removes ASCII spaces."""
    text = F.col(text) if isinstance(text, str) else text
    # Fast path: trimming with a character set is slow and rarely needed.
    is_trimmed = _starts_with_visible_ascii(text) & _starts_with_visible_ascii(
        F.substring(text, -1, 1)
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def lower(text: Column | str) -> Column:
    """Lowercase using the root locale, since the default collation depends on the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def fold(text: Column | str) -> Column:
    """Normalize an identifier for comparison by trimming and lowercasing it."""
    return lower(strip(text))


def is_padded(text: Column | str) -> Column:
    """Check whether the text has leading or trailing whitespace."""
    return F.octet_length(strip(text)) < F.octet_length(text)


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase alphanumeric words, preserving their order."""
    return F.regexp_extract_all(lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _starts_with_visible_ascii(text: Column) -> Column:
    """Check whether the first character is printable ASCII other than a space."""
    return (text >= "!") & (text < "\x7f")

"""Tokenisation for phrase and template matching. Words are runs of ASCII alphanumerics and non-ASCII characters."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same pattern with each separator listed. Java uses a lookup table for those, but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}"
    for code in range(0x80)
    if chr(code) not in digits + ascii_lowercase
)
FAST_WORD_PATTERN = f"[^{_SEPARATORS}]+"

_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def words(text: Column) -> Column:
    """Split `text` into words, lowercasing ASCII letters only. Null text yields an empty array."""
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(
        F.coalesce(lowercased, F.lit("")), F.lit(WORD_PATTERN), 0
    )


def split_words(text: bytes | None) -> list[bytes]:
    """Split UTF-8 bytes into the same tokens as `words`, for use inside a Python task."""
    return (text or b"").translate(_SEPARATORS_TO_SPACES).split()

"""Column expressions for cleaning and formatting article text and category labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.functions import as_column

# Maximum stored article length in characters, matching the capacity of a LONGTEXT column.
MAX_CONTENT_CHARS = 4_294_967_295
# Number of characters shown on an article card.
SNIPPET_CHARS = 100

_MAX_SPARK_STRING_LENGTH = 2**31 - 1


def clean_category(folder: Column | str) -> Column:
    """Derive the category label from a folder name by removing all Unicode decimal digits."""
    return F.regexp_replace(folder, r"\p{Nd}+", "")


def normalize_newlines(text: Column | str) -> Column:
    """Convert CRLF and lone CR to LF."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def truncate_content(
    text: Column | str, max_chars: int | None = MAX_CONTENT_CHARS
) -> Column:
    """Truncate text to `max_chars` code points. A no-op if the limit is None or exceeds Spark's string length limit."""
    if max_chars is None or max_chars > _MAX_SPARK_STRING_LENGTH:
        return as_column(text)
    if max_chars < 0:
        raise ValueError(f"max_chars must not be negative, got {max_chars}")
    return F.substring(text, 1, max_chars)


def snippet(text: Column | str, n: int = SNIPPET_CHARS) -> Column:
    """Return a card preview: the first `n` code points, plus "..." if truncated. Null becomes an empty string."""
    truncated = F.when(
        F.length(text) > n, F.concat(F.substring(text, 1, n), F.lit("..."))
    )
    return F.coalesce(truncated, text, F.lit(""))


def han_bigrams(text: Column | str) -> Column:
    """Extract overlapping Han character bigrams in order, for use as tokens in text without word delimiters."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"(?=(\p{IsHan}{2}))"), 1
    )

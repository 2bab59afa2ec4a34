"""Text helpers shared by event type matching and metadata extraction.

The column functions reference their argument several times, so pass a plain column rather than a computed expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, substring, when

# Padding characters: U+0000 to U+0020. Spark's built-in trim removes only spaces.
PADDING_CHARS = "".join(chr(code) for code in range(0x21))


def strip_padding(text: Column) -> Column:
    """Remove control characters and spaces from both ends. No-break and other Unicode spaces are preserved."""
    return when(_is_trimmed(text), text).otherwise(btrim(text, lit(PADDING_CHARS)))


def strip_unless_blank(text: Column) -> Column:
    """Return null if the text is empty or all Unicode whitespace; otherwise strip padding, which may leave it empty."""
    is_not_blank = (text != "") & text.rlike(r"\P{javaWhitespace}")
    return when(_is_trimmed(text), text).when(
        is_not_blank, btrim(text, lit(PADDING_CHARS))
    )


def literal_pattern(text: str) -> str:
    """Quote ``text`` so that it matches literally in a Java regular expression."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def _is_trimmed(text: Column) -> Column:
    """Check for the common fast path: the text starts with visible ASCII and has no trailing padding."""
    return text.between("!", "~") & (substring(text.cast("binary"), -1, 1) > lit(b" "))

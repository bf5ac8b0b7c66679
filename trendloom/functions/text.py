"""Search key normalization, tokenization and script detection for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Supported writing systems, each mapped to a regex matching its Unicode scripts.
SCRIPT_PATTERNS = {
    "latin": r"\p{IsLatin}",
    "cyrillic": r"\p{IsCyrillic}",
    "hangul": r"\p{IsHangul}",
    "devanagari": r"\p{IsDevanagari}",
    "japanese": r"[\p{IsHiragana}\p{IsKatakana}\p{IsHan}]",
}


def ascii_key(text: Column) -> Column:
    """Lowercase the text and keep only a-z and 0-9. Null becomes an empty string."""
    return F.coalesce(F.regexp_replace(F.lower(text), "[^a-z0-9]+", ""), F.lit(""))


def unicode_key(text: Column) -> Column:
    """Lowercase the text and keep only Unicode letters, marks and numbers. Nulls are preserved."""
    return F.regexp_replace(F.lower(text), _NON_WORD_PATTERN, "")


def normalize_query(text: Column) -> Column:
    """Lowercase a search query and trim leading and trailing Unicode whitespace."""
    return F.lower(
        F.regexp_replace(
            text, rf"\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z", ""
        )
    )


def words(text: Column) -> Column:
    """Split text in any script into lowercase words."""
    return F.array_remove(F.split(F.lower(text), _NON_WORD_PATTERN), "")


def script_of(text: Column) -> Column:
    """Detect the script of the first letter: a key of `SCRIPT_PATTERNS`, `other` or `no_letter`."""
    script = F.when(~text.rlike(r"\p{L}"), "no_letter")
    for name, pattern in SCRIPT_PATTERNS.items():
        script = script.when(text.rlike(rf"\A\P{{L}}*+{pattern}"), name)
    return script.otherwise("other")

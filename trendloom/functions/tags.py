"""Split and normalize pipe-delimited tag lists."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

# The "no tags" placeholder `[none]` after its brackets are stripped.
PLACEHOLDER_TAG = "none"
# Quotes and brackets that enclose tags but are not part of them.
ENCLOSING_CHARS = '"[]'


class TagStyle(Enum):
    """Normalization modes for parsing a tag list."""

    RAW = "raw"
    """Preserve the original case and spacing, and drop the placeholder."""
    FOLDED = "folded"
    """Lowercase and trim tags, and keep the placeholder as the tag `none`."""
    CLEAN = "clean"
    """Lowercase and trim tags, and drop the placeholder."""

    def pieces(self, tags: Column) -> Column:
        """Split the list on pipes after removing enclosing characters and replacing line breaks with spaces."""
        stripped = tags
        # Byte-wise replacement is about twice as fast as `translate` or a character class.
        for char in ENCLOSING_CHARS:
            stripped = F.replace(stripped, F.lit(char))
        has_line_break = tags.contains("\n") | tags.contains("\r")
        single_line = F.when(
            has_line_break, F.regexp_replace(stripped, r"[\r\n]+", " ")
        ).otherwise(stripped)
        return F.split(
            single_line if self is TagStyle.RAW else F.lower(single_line), r"\|"
        )

    def spell(self, token: Column) -> Column:
        """Normalize a token from `pieces` into a tag, trimming it unless the style is RAW."""
        return token if self is TagStyle.RAW else F.trim(token)

    def keeps(self, tag: Column) -> Column:
        """Build a predicate that checks whether a normalized token is a valid tag in this style."""
        return tag != "" if self is TagStyle.FOLDED else ~tag.isin("", PLACEHOLDER_TAG)

"""String expressions for names, keys and titles."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TITLE_LENGTH = 80
"""Length in code points beyond which staging truncates a track title."""


def lookup_key(name: Column | str) -> Column:
    """Build the landing zone key for an artist's responses: ``A & B`` becomes ``A++B``.

    The mapping is lossy, so different names can collide on one key.
    """
    return F.translate(name, " &", "+")


def encoded_key(name: Column | str) -> Column:
    """URL-encode a name losslessly: ``A & B`` becomes ``A+%26+B``."""
    return F.url_encode(name)


def tag_words(tag: Column | str) -> Column:
    """Convert a tag's lookup key to space-separated words: ``nu+metal`` becomes ``nu metal``."""
    return F.translate(tag, "+", " ")


def tag_label(tag: Column | str) -> Column:
    """Convert a tag's lookup key to a display label: ``nu+metal`` becomes ``Nu Metal``."""
    return F.initcap(tag_words(tag))


def short_title(title: Column) -> Column:
    """Truncate a title longer than ``MAX_TITLE_LENGTH`` and append an ellipsis."""
    truncated = F.concat(F.substring(title, 1, MAX_TITLE_LENGTH), F.lit("..."))
    return F.when(F.length(title) > MAX_TITLE_LENGTH, truncated).otherwise(title)


def song_of(title: Column | str) -> Column:
    """Strip a title suffix such as ``(Live)``, ``[Demo]`` or ``- Remastered``, and normalize case and spacing."""
    base_title = F.regexp_replace(title, r"(?s) (?:\(|\[|- ).*", "")
    return F.trim(
        F.regexp_replace(
            F.translate(base_title, ascii_uppercase, ascii_lowercase), " {2,}", " "
        )
    )


def composite_key(*parts: Column | str) -> Column:
    """Encode several columns as one string key, avoiding the collisions of plain concatenation."""
    return F.to_json(F.array(*parts))

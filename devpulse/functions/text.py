"""Text functions for tags and question titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from devpulse.functions.columns import col_of, normalize_key

# HTML entities that the question site leaves in titles, with their characters.
# Ampersand is decoded last so that a decoded '&' is never read again, which is
# the same as decoding all five in one left-to-right pass.
TITLE_ENTITIES = (
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&amp;", "&"),
)

# A word is a run of Unicode letters and decimal digits.
_NON_WORD = r"[^\p{L}\p{Nd}]+"


def join_tags(tags: Column | str) -> Column:
    """Tag array to the stored comma-joined text; an absent array gives ''."""
    return F.coalesce(F.array_join(col_of(tags), ","), F.lit(""))


def split_tags(text: Column | str, sep: str = ",", drop_empty: bool = True) -> Column:
    """Stored tag text to an array of distinct parts, exactly as written."""
    parts = F.split(col_of(text), _quote(sep))
    if drop_empty:
        parts = F.filter(parts, lambda t: t != "")
    return F.array_distinct(parts)


def split_tags_normalized(text: Column | str, sep: str = ",", drop_empty: bool = True) -> Column:
    """Like ``split_tags`` but each part lower-cased and stripped of edge whitespace."""
    parts = F.transform(F.split(col_of(text), _quote(sep)), lambda t: normalize_key(t))
    if drop_empty:
        parts = F.filter(parts, lambda t: t != "")
    return F.array_distinct(parts)


def split_tags_as_stored_text(text: Column | str, sep: str) -> Column:
    """Splits on a literal separator the way a database's string_to_array does: '' gives no parts."""
    t = col_of(text)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.split(t, _quote(sep))))


def decode_title_entities(title: Column | str) -> Column:
    out = col_of(title)
    for entity, char in TITLE_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def title_word_list(title: Column | str) -> Column:
    """Lower-cased words of a title after decoding its entities, repeats included."""
    return F.filter(F.split(F.lower(decode_title_entities(title)), _NON_WORD), lambda w: w != "")


def title_words(title: Column | str) -> Column:
    """Distinct lower-cased words of a title after decoding its entities."""
    return F.array_distinct(title_word_list(title))


def _quote(sep: str) -> str:
    """A regex matching ``sep`` literally."""
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in sep)

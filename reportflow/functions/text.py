"""Helpers for normalizing names and labels and for handling delimited code lists."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    nullif,
    split,
    translate,
    try_element_at,
    upper,
    when,
)

# Unicode whitespace and the separators U+001C to U+001F. Spark's trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Reports format their labels with em spaces and non-breaking spaces.
LAYOUT_SPACES = "\u2003\xa0"
CODE_SEPARATOR = ";"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(f"[^{WHITE_SPACE}]")


def normalize_name(name: Column) -> Column:
    """Trim and uppercase a name so that its variants compare equal."""
    return upper(strip(name))


def clean_label(label: Column) -> Column:
    """Remove all layout spaces from a row label and trim it."""
    return strip(translate(label, LAYOUT_SPACES, ""))


def alias_label(label: Column, aliases: Column) -> Column:
    """Look up ``label`` in the ``aliases`` map by exact match, falling back to the label itself."""
    return coalesce(try_element_at(aliases, label), label)


def join_codes(conditions: Mapping[str, Column]) -> Column:
    """Join the codes whose condition is true with ``;``, in order. Null if there are none."""
    codes = (when(condition, code) for code, condition in conditions.items())
    return nullif(concat_ws(CODE_SEPARATOR, *codes), lit(""))


def split_codes(codes: Column) -> Column:
    """Split the output of ``join_codes`` into an array of codes."""
    return split(codes, CODE_SEPARATOR)

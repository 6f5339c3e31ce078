"""Player-name normalisation as Spark column expressions.

Scouts type names in any case and spacing, so reports group players by a
normalised display name: spaces trimmed and collapsed, then every word (split at
spaces and hyphens) with its first letter upper case and the rest lower case.
An apostrophe does not start a word (``D'Hulst`` -> ``D'hulst``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _capitalise(part: Column) -> Column:
    return F.concat(F.upper(F.substring(part, 1, 1)), F.lower(F.substring(part, 2, 1 << 30)))


def collapse_spaces(name: Column) -> Column:
    """Trim surrounding spaces and turn runs of spaces into one."""
    return F.regexp_replace(F.trim(name), " {2,}", " ")


def title_case(name: Column) -> Column:
    """Upper-case the first letter of each space- or hyphen-separated word, lower-case the rest."""
    words = F.split(name, " ")
    return F.array_join(
        F.transform(
            words,
            lambda word: F.array_join(F.transform(F.split(word, "-"), _capitalise), "-"),
        ),
        " ",
    )


def display_name(name: Column) -> Column:
    """Normalised display name of a raw name (null stays null)."""
    return title_case(collapse_spaces(name))

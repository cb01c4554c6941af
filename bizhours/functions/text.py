"""Text parsing for listing names, categories and attributes. The functions take column names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Map each precomposed Latin letter to its base letter.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(chr, (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)))
    if len(parts := unicodedata.normalize("NFD", letter)) > 1
}
# ASCII transliterations of Latin letters that have no Unicode decomposition.
_BASE_LETTERS |= dict(zip("øØłŁđĐðÐħĦı", "oOlLdDdDhHi"))
_LIGATURES = {
    "ß": "ss",
    "æ": "ae",
    "Æ": "Ae",
    "œ": "oe",
    "Œ": "Oe",
    "þ": "th",
    "Þ": "Th",
}

_WORD = r"[\p{L}\p{M}\p{N}]+"

# Patterns for a `'name': word` entry in a nested attribute and for a Python-style quoted value.
_NESTED_ENTRY = "'([^']*)': ([A-Za-z0-9]+)"
_QUOTED = r"(?s)^u?'(.*)'\z"


def normalize_name(name_col: str) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return F.expr(f"lower(regexp_replace(trim({name_col}), ' +', ' '))")


def words(text_col: str) -> Column:
    """Tokenize text into lowercase alphanumeric words. Null input yields an empty array."""
    return F.expr(f"regexp_extract_all(lower(coalesce({text_col}, '')), r'{_WORD}', 0)")


def strip_accents(text_col: str) -> Column:
    """Remove precomposed and combining accents from Latin letters, and expand ligatures."""
    unaccented = F.translate(
        text_col, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    for ligature, replacement in _LIGATURES.items():
        unaccented = F.replace(unaccented, F.lit(ligature), F.lit(replacement))
    return F.regexp_replace(unaccented, r"\p{InCombiningDiacriticalMarks}", "")


def parse_categories(categories_col: str = "categories") -> Column:
    """Split on commas into distinct, trimmed, non-empty categories. Null yields an empty array."""
    trimmed_sql = (
        f"transform(split(coalesce({categories_col}, ''), ','), piece -> trim(piece))"
    )
    return F.expr(f"array_remove(array_distinct({trimmed_sql}), '')")


def parse_attributes(attributes_col: str = "attributes") -> Column:
    """Flatten an attribute map into distinct (`attribute`, `setting`) pairs.

    `Parking` with `{'kerb': True}` becomes (`Parking.kerb`, `True`), `u'open'` is unquoted to
    `open`, and null values are dropped.
    """
    return F.expr(f"""
        array_distinct(flatten(transform(
            filter(map_entries({attributes_col}), entry -> entry.value IS NOT NULL),
            entry -> IF(
                startswith(entry.value, '{{') AND endswith(entry.value, '}}'),
                transform(
                    regexp_extract_all(entry.value, r"{_NESTED_ENTRY}", 0),
                    piece -> struct(
                        concat(entry.key, '.', split(piece, "'")[1]) AS attribute,
                        substring_index(piece, ' ', -1) AS setting)),
                array(struct(
                    entry.key AS attribute,
                    regexp_replace(entry.value, r"{_QUOTED}", '$1') AS setting))))))""")

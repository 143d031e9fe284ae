"""Text cleaning, splitting, quoting and hashing. Trimming removes only spaces, not tabs."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    encode,
    greatest,
    inline,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    replace,
    right,
    sha2,
    split,
    struct,
    to_json,
    transform,
    translate,
    trim,
    unhex,
    upper,
)

from rollbook.functions.columns import ColumnOrName, as_column

# Serialization options for row images: omit null fields and truncate timestamps to seconds.
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def normalize_code(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and convert to uppercase."""
    return upper(trim(text))


def strip_accents(text: ColumnOrName) -> Column:
    """Remove accents from Latin letters, handling precomposed characters and combining marks."""
    latin_letters = map(chr, range(0x00C0, 0x0250))
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in latin_letters
    }
    without_marks = regexp_replace(text, r"\p{InCombiningDiacriticalMarks}", "")
    return translate(
        without_marks, "".join(base_letters), "".join(base_letters.values())
    )


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """Left-pad a number with zeros to ``width`` digits. Unlike ``lpad``, this never truncates."""
    digits = as_column(number).cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), "0")


def last_digits(number: ColumnOrName, width: int) -> Column:
    """Return the last ``width`` characters of a number, left-padded with zeros if needed."""
    return right(concat(lit("0" * width), as_column(number).cast("string")), lit(width))


def bracket_quote(text: ColumnOrName) -> Column:
    """Wrap text in square brackets, escaping closing brackets by doubling them."""
    return concat(lit("["), replace(text, lit("]"), lit("]]")), lit("]"))


def split_csv(text: ColumnOrName, delimiter: str = ",") -> Column:
    """Generate a row with a 1-based ``ordinal`` and a ``value`` per trimmed, non-empty field.

    Quotes are treated as ordinary characters. Null text produces no rows.
    """
    if len(delimiter) != 1:
        raise ValueError(f"The delimiter must be one character, not {delimiter!r}.")
    fields = F.filter(split(text, rf"\Q{delimiter}\E"), lambda field: trim(field) != "")
    return inline(
        transform(
            fields,
            lambda field, index: struct(
                (index + 1).alias("ordinal"), trim(field).alias("value")
            ),
        )
    )


def row_hash(*values: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 of the values joined by ``|``, treating nulls as empty strings.

    The text is encoded as UTF-16LE so that the result matches hashes from databases that store
    text in that encoding.
    """
    parts = [coalesce(as_column(value).cast("string"), lit("")) for value in values]
    return unhex(sha2(encode(concat_ws("|", *parts), "UTF-16LE"), 256))


def to_hex(binary: ColumnOrName) -> Column:
    """Encode bytes as a lowercase hexadecimal string."""
    return lower(F.hex(binary))


def struct_to_json(struct_col: ColumnOrName) -> Column:
    """Serialize a struct to compact JSON, omitting null fields. A null struct returns null."""
    return to_json(struct_col, _JSON_OPTIONS)

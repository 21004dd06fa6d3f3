"""Text column expressions. All run inside the JVM (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The inside of a quoted field, and a comma with the field after it. A quoted
# field that a cut-short line leaves open goes to the end of the line.
_QUOTED = '"([^"]*+(?:""[^"]*+)*+)'
_CSV_FIELD = ',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+|$)|[^,]*+)'


def strip_trailing_cr(c: Column) -> Column:
    """Drop one trailing carriage return (files written with CRLF ends)."""
    return F.regexp_replace(c, r"\r\z", "")


def split_fields(c: Column, sep: str = ",") -> Column:
    """Split on every separator, quotes ignored, empty trailing fields kept."""
    return F.split(c, "\\" + sep if sep in ".|*+?()[]{}^$\\" else sep, -1)


def first_word(c: Column) -> Column:
    """Text up to the first space."""
    return F.substring_index(c, " ", 1)


def csv_fields(c: Column) -> Column:
    """Parse one CSV line into its field strings: comma separator,
    double-quote quoting, surrounding quotes removed and doubled quotes
    turned back into one. Short lines give short arrays. Lines without a
    quote, which are most, are only split."""
    return F.when(F.contains(c, F.lit('"')), _quoted_csv_fields(c)).otherwise(F.split(c, ",", -1))


def _quoted_csv_fields(c: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_CSV_FIELD), F.lit(1))
    return F.transform(
        raw,
        lambda x: F.when(
            x.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(x, "^" + _QUOTED, 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(x, "(?s)^" + _QUOTED + '"(.*)$', 2),
            ),
        ).otherwise(x),
    )


def mask_name(c: Column) -> Column:
    """Keep the first and last character and star the rest.

    Lengths count code points. A name of two characters is left as it is,
    a one-character name is doubled, an empty name stays empty and NULL
    stays NULL: short names are not hidden.
    """
    n = F.char_length(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(n >= 3, F.concat(F.substring(c, 1, 1), F.repeat(F.lit("*"), n - 2), F.substring(c, -1, 1)))
        .when(n == 1, F.concat(c, c))
        .otherwise(c)
    )


def bracket_label(key: Column, title: Column) -> Column:
    """``[key] title`` with the title exactly as stored."""
    return F.concat(F.lit("["), key.cast("string"), F.lit("] "), title)


def path_for(prefix: str, key: Column) -> Column:
    """``/prefix/key/``."""
    return F.concat(F.lit(f"/{prefix}/"), key.cast("string"), F.lit("/"))


def words(c: Column) -> Column:
    """Pieces of text between runs of whitespace, empty pieces dropped."""
    return F.filter(F.split(c, "\\s+"), lambda w: w != "")

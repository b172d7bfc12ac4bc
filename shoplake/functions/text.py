"""Text helpers built from Spark's built-in expressions.

Every helper returns a Column, so it stays inside whole-stage code generation
and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Characters with a meaning in Java regular expressions.
REGEX_META = set(".$|()[]{}^?*+\\")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def java_split(col, pattern: str = " ") -> Column:
    """Split like ``String.split(regex)``: trailing empty tokens are dropped.

    Leading and inner empty tokens stay, so ``'a  b '`` gives ``a, '', b``.
    The empty string gives one empty token and a text made only of
    separators gives none.  NULL stays NULL.
    """
    c = _c(col)
    if len(pattern) == 1 and pattern not in REGEX_META:
        # A single plain character: trimming it is cheaper than a regex.
        stripped = F.rtrim(c, F.lit(pattern))
    else:
        stripped = F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    parts = F.split(stripped, pattern, -1)
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(parts)
    )


def first_field(col, sep: str = " ") -> Column:
    """Text before the first ``sep``, or the whole text if it has none."""
    c = _c(col)
    return F.substring_index(c, sep, 1)


def csv_field(col) -> Column:
    """One CSV field: NULL becomes empty, and a value holding a comma, a
    double quote or a line break is quoted with inner quotes doubled."""
    c = _c(col).cast("string")
    needs_quotes = c.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(c)


def csv_line(*cols) -> Column:
    """Fields joined by commas with ``csv_field`` quoting."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])


def terminated_line(*cols, sep: str = ",") -> Column:
    """Every field followed by ``sep``; NULL is empty; no quoting."""
    return F.concat(*[F.concat(F.coalesce(_c(c).cast("string"), F.lit("")), F.lit(sep)) for c in cols])


def mask_and_drop_fields(col, mask_index: int, drop_index: int, sep: str = ",") -> Column:
    """Replace field ``mask_index`` by its MD5 hex digest and remove field
    ``drop_index`` (0-based, Java split rules).  An index beyond the record is
    ignored; when both indexes are equal the field is masked, not dropped."""
    fields = java_split(col, sep)
    masked = F.transform(
        fields, lambda v, i: F.when(i == mask_index, F.md5(F.encode(v, "UTF-8"))).otherwise(v)
    )
    if drop_index != mask_index:
        masked = F.filter(masked, lambda v, i: i != drop_index)
    return F.array_join(masked, sep)


def range_upper(col) -> Column:
    """Upper end of a salary range such as ``10k-20k`` (gives 20).

    0 when the text is NULL or empty, lacks a lower-case ``k`` or a ``-``, or
    its second part after removing every ``k`` is missing or not a plain
    decimal integer."""
    c = _c(col)
    parts = java_split(F.replace(c, F.lit("k"), F.lit("")), "-")
    second = F.get(parts, 1)
    value = F.when(second.rlike("^[0-9]+\\z"), second.try_cast("int"))
    ok = c.isNotNull() & (c != "") & c.contains("k") & c.contains("-")
    return F.when(ok, F.coalesce(value, F.lit(0))).otherwise(F.lit(0)).cast("int")


def keep_digits_or(col, default: str = "1990") -> Column:
    """The value if it is made only of ASCII digits (empty included), else
    ``default``; NULL also gives ``default``."""
    c = _c(col)
    return F.when(c.rlike("^[0-9]*\\z"), c).otherwise(F.lit(default))


def text_length(col, units: str = "code_points") -> Column:
    """Length of the value's text form; NULL counts as 0.

    ``code_points`` counts characters as Unicode code points (an emoji is
    1); ``utf16`` counts UTF-16 code units as Java strings do (an emoji is 2).
    """
    text = _c(col).cast("string")
    n = F.octet_length(F.encode(text, "UTF-16BE")) / 2 if units == "utf16" else F.char_length(text)
    return F.coalesce(n, F.lit(0)).cast("int")


def integer_text(col, type_: str = "int") -> Column:
    """The value of a plain integer text (optional minus, digits only)."""
    c = _c(col)
    return F.when(c.rlike("^-?[0-9]+\\z"), c.try_cast(type_))


def decimal_text(col) -> Column:
    """A text read as a decimal number, NULL when it is not one."""
    c = _c(col)
    return F.when(c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"), c.try_cast("double"))


def rows_to_lines(*cols, sep: str = ",", trailing: bool = True) -> Column:
    """Fields as one text line without quoting; NULL is empty.  With
    ``trailing`` every field is followed by ``sep``."""
    if trailing:
        return terminated_line(*cols, sep=sep)
    return F.concat_ws(sep, *[F.coalesce(_c(c).cast("string"), F.lit("")) for c in cols])

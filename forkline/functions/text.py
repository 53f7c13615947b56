"""String cleaning expressions shared by the loaders and validators.

All helpers return Spark ``Column`` expressions, so they stay inside whole-stage
code generation instead of running Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.isspace() treats as whitespace: the ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, NBSP, OGHAM SPACE MARK,
# EN QUAD through HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NBSP,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WS_CLASS = (
    r"[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


# The same characters as literal text, for trimming from both ends.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column) -> Column:
    """Remove outer Unicode whitespace (Spark's one-argument ``trim`` only removes spaces).

    ``btrim`` with the whitespace set works inward from both ends, so long texts
    are not scanned end to end.
    """
    return F.btrim(c, F.lit(WS_CHARS))


def clean_text(c: Column, max_len: int | None = None) -> Column:
    """Null becomes '', outer whitespace is stripped, then the text is cut."""
    out = strip_ws(F.coalesce(c, F.lit("")))
    if max_len is not None:
        out = F.substring(out, 1, max_len)
    return out


def clean_id(c: Column) -> Column:
    """Cleaned source id: stripped, with a trailing '.0' dropped after digits."""
    return F.regexp_replace(clean_text(c), r"^([0-9]+)\.0$", "$1")


def collapse_ws(c: Column) -> Column:
    """Whitespace runs become one space and outer whitespace is removed."""
    return strip_ws(F.regexp_replace(c, rf"{WS_CLASS}+", " "))


def name_key(c: Column) -> Column:
    """Match key for names: lowercase with whitespace runs collapsed."""
    return collapse_ws(F.lower(c))


def is_blank(c: Column) -> Column:
    """True when the text is null or only whitespace."""
    return F.coalesce(strip_ws(c), F.lit("")) == ""


def blank_to_null(c: Column) -> Column:
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


# A finite decimal number as Python's float() reads it (signs, a fraction,
# an exponent); 'nan', 'inf' and '1,5' are deliberately not matched.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_finite_double(c: Column) -> Column:
    """Stripped text parsed as a finite double, else null."""
    s = clean_text(c)
    v = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


TAG_SEPARATOR = rf"{WS_CLASS}*[;,|/]{WS_CLASS}*|{WS_CLASS}+-{WS_CLASS}+"


def tag_pieces(c: Column) -> Column:
    """Split a tag list at ; , | / (with surrounding whitespace) or at ' - '.

    A hyphen splits only with whitespace on both sides, so 'Tex-Mex' stays whole.
    Pieces are stripped, cut to 64 characters and empties dropped.
    """
    # Separators become one control character first: regexp_replace keeps its
    # compiled pattern, while split on a one-character literal needs no regex.
    text = F.regexp_replace(clean_text(c), TAG_SEPARATOR, "\u0001")
    pieces = F.split(text, "\u0001")
    pieces = F.transform(pieces, lambda x: F.substring(strip_ws(x), 1, 64))
    return F.filter(pieces, lambda x: x != "")


def split_tags(c: Column) -> Column:
    """Tag pieces without case-insensitive repeats, keeping the first spelling."""
    return dedupe_ignore_case(tag_pieces(c))


def dedupe_ignore_case(arr: Column) -> Column:
    """Keep the first element of each case-insensitive group, in order.

    One pass of ``aggregate`` carrying the kept elements and their lowercase
    forms, so the input array expression is evaluated once.
    """
    empty = F.array().cast("array<string>")
    init = F.struct(empty.alias("kept"), empty.alias("seen"))

    def step(acc: Column, x: Column) -> Column:
        low = F.lower(x)
        return F.when(F.array_contains(acc["seen"], low), acc).otherwise(F.struct(
            F.concat(acc["kept"], F.array(x)).alias("kept"), F.concat(acc["seen"], F.array(low)).alias("seen")))

    return F.aggregate(arr, init, step, lambda acc: acc["kept"])


def html_escape(c: Column) -> Column:
    """Escape &, <, >, double and single quotes for HTML bodies."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit('"'), F.lit("&#34;"))
    return F.replace(out, F.lit("'"), F.lit("&#39;"))

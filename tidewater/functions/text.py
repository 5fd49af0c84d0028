"""Text column expressions: literal splitting, trimming, positional lines, URL templates, run lengths."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_SPECIALS = set("\\^$.|?*+()[]{}")


def literal_pattern(text: str) -> str:
    """Java regular expression that matches ``text`` literally (pipe and ``$`` are specials)."""
    return "".join("\\" + ch if ch in _REGEX_SPECIALS else ch for ch in text)


def split_literal(col: Column | str, delimiter: str) -> Column:
    """Split on every occurrence of ``delimiter``, keeping empty and trailing empty fields."""
    return F.split(F.col(col) if isinstance(col, str) else col, literal_pattern(delimiter), -1)


def strip_trailing(col: Column | str, delimiter: str) -> Column:
    """Remove any run of ``delimiter`` at the end of the text."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, f"(?:{literal_pattern(delimiter)})+$", "")


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and inner spaces stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first`` + one space + ``last``; NULL when either part is NULL."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def positional_line(cols: list[str], sep: str = ",") -> Column:
    """Join values by position; NULL keeps its place as an empty field (``concat_ws`` would drop it)."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


_PLACEHOLDER = re.compile(r"\[([A-Za-z0-9_]+)\]")


def fill_template(template: str, values: Mapping[str, Column], encode: bool = True) -> Column:
    """Replace each ``[name]`` of ``template`` with the row's value for ``name``.

    Values are form-encoded (``url_encode``: letters, digits and ``.-*_`` kept, space as ``+``,
    other UTF-8 bytes as upper-case ``%XX``) and NULL fills the empty string.  Encoded values hold
    no brackets, so one substitution can never create another placeholder.
    """
    names = _PLACEHOLDER.findall(template)
    missing = [n for n in names if n not in values]
    if missing:
        raise ValueError(f"template placeholders without a value: {missing}")
    out = F.lit(template)
    for name in dict.fromkeys(names):
        value = values[name].cast("string")
        if encode:
            value = F.url_encode(value)
        out = F.replace(out, F.lit(f"[{name}]"), F.coalesce(value, F.lit("")))
    return out


def expand_run_lengths(col: Column | str) -> Column:
    """Expand run-length text where a digit ``d`` after a character adds ``d - 1`` more copies.

    ``c0`` and ``c1`` give ``c``; a character without a digit stays once.  Text that starts with a
    digit or holds two adjacent digits is not a valid code and gives NULL.
    """
    col = F.col(col) if isinstance(col, str) else col
    tokens = F.regexp_extract_all(col, F.lit(r"(?s)[^0-9][0-9]?"), 0)
    expanded = F.array_join(
        F.transform(
            tokens,
            lambda t: F.when(
                F.length(t) == 2,
                F.repeat(F.substring(t, 1, 1),
                         F.greatest(F.substring(t, 2, 1).cast("int"), F.lit(1))),
            ).otherwise(t),
        ),
        "",
    )
    invalid = col.rlike(r"^[0-9]") | col.rlike(r"[0-9]{2}")
    return F.when(col.isNull() | invalid, F.lit(None).cast("string")).otherwise(expanded)

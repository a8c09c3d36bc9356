"""Column expressions that parse text into typed values.

All parsers return null for invalid input, regardless of ANSI mode. They are stricter than
``cast``, which accepts padded integers, ``NaN``, ``1d`` and hexadecimal numbers.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.functions.numbers import is_finite

Parser = Callable[[Column], Column]

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def to_long(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign and no spaces."""
    return F.when(_is_full_match(text, _INTEGER_PATTERN), text.try_cast("long"))


def to_double(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent, and no spaces."""
    return _parse_finite_number(text, _DECIMAL_PATTERN)


def to_padded_double(text: Column) -> Column:
    """Parse like :func:`to_double`, but allow leading and trailing spaces."""
    return _parse_finite_number(text, f" *+{_DECIMAL_PATTERN} *+")


def to_leading_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date from the start of the text."""
    prefix = F.substring(text, 1, 10)
    return F.when(_is_full_match(prefix, _DATE_PATTERN), prefix.try_cast("date"))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def split_fields(line: Column, parsers: Mapping[str, Parser], sep: str = ",") -> Column:
    """Split a line and parse its leading fields by position into a struct.

    Missing fields are treated as empty, extra fields are ignored, and quoting is not supported.
    """
    padded_line = F.concat(line, F.lit(sep * len(parsers)))

    def get_field(position: int) -> Column:
        # Unlike split, substring_index operates on bytes and stops scanning at the requested field.
        return F.substring_index(F.substring_index(padded_line, sep, position), sep, -1)

    return F.struct(
        *(
            parse(get_field(n)).alias(name)
            for n, (name, parse) in enumerate(parsers.items(), 1)
        )
    )


def split_ids(line: Column) -> Column:
    """Parse comma-separated integers, with null for invalid fields. Trailing commas are ignored."""
    fields = F.split(F.rtrim(line, F.lit(",")), ",")
    # Fast path: with only digits and signs, a cast is as strict as to_long and much faster.
    can_cast = _is_full_match(line, "[0-9,+-]*+")
    return F.when(can_cast, fields.try_cast("array<long>")).otherwise(
        F.transform(fields, to_long)
    )


def head_tail(values: Column) -> Column:
    """Split an array into a struct of its first element (``head``) and the rest (``tail``)."""
    return F.struct(
        F.get(values, 0).alias("head"),
        F.slice(values, 2, F.array_size(values)).alias("tail"),
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _parse_finite_number(text: Column, pattern: str) -> Column:
    number = text.try_cast("double")
    return F.when(_is_full_match(text, pattern) & is_finite(number), number)

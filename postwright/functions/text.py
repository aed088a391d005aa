"""Text normalization, template rendering and formatting."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property; Spark's default trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

SIZE_UNITS = ("B", "KB", "MB", "GB")


def strip(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, for comparing addresses and loosely matching names."""
    return F.lower(strip(text))


def or_default(value: Column | str, default: object) -> Column:
    return F.coalesce(value, F.lit(default))


def find_first_phrase(text: Column | str, phrases: Sequence[str]) -> Column:
    """Return the first of `phrases`, in list order, that the text contains (case-insensitive), or null if none."""
    lowercased = F.lower(text)
    matches = [
        F.when(lowercased.contains(phrase.lower()), phrase) for phrase in phrases
    ]
    return F.coalesce(*matches, F.lit(None).cast("string"))


def _build_placeholder_map(values: Mapping[str, Column]) -> dict[str, Column]:
    return {f"{{{name}}}": or_default(value, "") for name, value in values.items()}


def fill_template_single_pass(template: str, values: Mapping[str, Column]) -> Column:
    """Replace every `{name}` in a single pass, so placeholders inside substituted values are not expanded."""
    placeholders = _build_placeholder_map(values)
    segments = re.split(r"(\{[^{}]*\})", template)
    return F.concat(
        *(
            placeholders[segment] if segment in placeholders else F.lit(segment)
            for segment in segments
        )
    )


def fill_template_sequential(template: str, values: Mapping[str, Column]) -> Column:
    """Replace each `{name}` literally and in order, so later replacements also apply to substituted values.

    The result differs from a single pass only when that pass leaves a placeholder in its output. Only those rare rows
    incur the cost of one pass per name.
    """
    placeholders = _build_placeholder_map(values)
    sequential = F.lit(template)
    for placeholder, value in placeholders.items():
        sequential = F.replace(sequential, F.lit(placeholder), value)
    single_pass = fill_template_single_pass(template, values)
    placeholder_pattern = rf"\{{(?:{'|'.join(map(re.escape, values))})\}}"
    return F.when(single_pass.rlike(placeholder_pattern), sequential).otherwise(
        single_pass
    )


def format_decimal(number: Column, places: int) -> Column:
    """Format a double with exactly `places` decimals, rounding only exact ties to even."""
    return F.call_function(
        "format_number", number.cast("double"), F.lit("0." + "0" * places)
    )


def format_percent(rate: Column) -> Column:
    return F.concat(format_decimal(rate, 2), F.lit("%"))


def format_file_size(size_bytes: Column) -> Column:
    """Format a byte count in the largest applicable base-1024 unit, such as '5.0 MB'."""
    label = F.when(size_bytes == 0, "0 B")
    for power, unit in enumerate(SIZE_UNITS):
        in_range = (
            size_bytes < 1024 ** (power + 1)
            if unit != SIZE_UNITS[-1]
            else size_bytes.isNotNull()
        )
        label = label.when(
            in_range,
            F.concat(format_decimal(size_bytes / 1024**power, 1), F.lit(f" {unit}")),
        )
    return label

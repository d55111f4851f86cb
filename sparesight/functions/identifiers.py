"""Recognising PO numbers and part numbers in free text.

Digits are ASCII only (Spark's regular expressions treat ``[0-9]`` as ASCII,
so full-width digits never match). A PO number is ten digits; a part number
is nine digits, shown on screens as ``DDD DD DD-DD``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparesight.functions.fields import blank_fill, col

PO_PATTERN = "[0-9]{10}"
PART_PATTERN = "[0-9]{9}"
DISPLAY_PART_PATTERN = "[0-9]{3} [0-9]{2} [0-9]{2}-[0-9]{2}"
# White space allowed inside a part number in documents: blank, tab, line
# feed, carriage return, form feed, vertical tab and no-break space.
PART_SPACE = "[ \\t\\n\\r\\f\\x0B\\xA0]"
PART_BODY = f"[0-9]{{3}}{PART_SPACE}?[0-9]{{2}}{PART_SPACE}?[0-9]{{2}}-?[0-9]{{2}}"
# A part number not touching other digits; the text's ends also bound it.
BOUNDED_PART_PATTERN = f"(?<![0-9]){PART_BODY}(?![0-9])"
# The original scan: one non-digit on each side is part of the match, so
# numbers at the text's ends and the second of two numbers one character
# apart are missed.
CONSUMING_PART_PATTERN = f"[^0-9]{PART_BODY}[^0-9]"
PART_BLANKS = 5


def digits_only(c) -> Column:
    """Keep only the ASCII digits of a string."""
    return F.regexp_replace(col(c), "[^0-9]", "")


def classify_identifier(text) -> Column:
    """``struct(kind, value)`` of the first identifier in a text, by pattern priority.

    Ten consecutive digits anywhere (even inside a longer run) make a PO;
    else nine consecutive digits make a part; else a ``DDD DD DD-DD`` part;
    else kind ``none`` with a NULL value. The pattern decides, not the
    position in the text.
    """
    t = col(text)
    po = F.regexp_substr(t, F.lit(PO_PATTERN))
    part = F.regexp_substr(t, F.lit(PART_PATTERN))
    shown = digits_only(F.regexp_substr(t, F.lit(DISPLAY_PART_PATTERN)))
    kind = (F.when(po.isNotNull(), F.lit("po")).when(part.isNotNull() | shown.isNotNull(), F.lit("part"))
            .otherwise(F.lit("none")))
    value = F.coalesce(po, part, shown)
    return F.struct(kind.alias("kind"), value.alias("value"))


def paste_form(kind, value) -> Column:
    """The form an identifier is pasted into the ERP: parts get five trailing blanks."""
    return F.when(col(kind) == "part", blank_fill(value, PART_BLANKS)).otherwise(col(value))


def part_number_matches(text, mode: str = "boundary") -> Column:
    """Array of part-number matches in a text, left to right, without overlap.

    ``boundary``: digits must not touch the match on either side.
    ``consuming``: the neighbouring non-digit characters are part of each match.
    """
    pattern = BOUNDED_PART_PATTERN if mode == "boundary" else CONSUMING_PART_PATTERN
    return F.regexp_extract_all(col(text), F.lit(pattern), 0)


def canonical_part_number(raw, mode: str = "boundary") -> Column:
    """Nine-digit part number of a match: white space and hyphen removed."""
    if mode == "boundary":
        return F.regexp_replace(col(raw), f"{PART_SPACE}|-", "")
    return digits_only(raw)


def normalize_part_number(c, tail: int | None = None) -> Column:
    """Part number as an integer from screen text: optionally the last ``tail``
    characters, blanks and hyphens removed, NULL unless only ASCII digits remain."""
    t = F.right(col(c), F.lit(tail)) if tail else col(c)
    digits = F.regexp_replace(t, "[ -]", "")
    return F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("long"))

"""Column expressions that render and normalise address text.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped by ``gaz_trim``: space, no-break space, ogham space mark,
# en quad to hair space (U+2000-U+200A), narrow no-break space, medium
# mathematical space and ideographic space. Tabs and newlines are kept.
TRIM_CHARS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Whitespace collapsed by ``normalize_address``: space, tab, line feed, form
# feed and carriage return (not vertical tab or Unicode spaces).
_FIRST_WHITESPACE_RUN = r"^([^ \t\n\f\r]*)[ \t\n\f\r]+"
_ANY_WHITESPACE_RUN = r"[ \t\n\f\r]+"

# Floor numbers with their words, from basement to sixth floor.
FLOOR_WORDS: dict[int, str] = {
    -1: "BASEMENT",
    0: "GROUND",
    1: "FIRST",
    2: "SECOND",
    3: "THIRD",
    4: "FOURTH",
    5: "FIFTH",
    6: "SIXTH",
}

# A whole level token that reads as an integer: optional minus, ASCII digits.
_INTEGER_TOKEN = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gaz_trim(c: Column | str) -> Column:
    """Strip the space characters of ``TRIM_CHARS`` from both ends."""
    c = _col(c)
    # The plain space is the only ASCII one, and a text is stripped of it alone much faster.
    ascii_only = F.octet_length(c) == F.char_length(c)
    return F.when(ascii_only, F.trim(c)).otherwise(F.btrim(c, F.lit(TRIM_CHARS)))


def has_text(*parts: Column | str) -> Column:
    """Whether any part holds a character that ``gaz_trim`` would keep at an end."""
    return F.concat_ws("", *[_col(p).cast("string") for p in parts]).rlike(f"[^{TRIM_CHARS}]")


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL or ''; the value otherwise."""
    c = _col(c)
    return F.when(c != "", c)


def join_parts(*parts: Column) -> Column:
    """Join the non-empty parts with one space and trim; '' when none is left."""
    return gaz_trim(F.concat_ws(" ", *[blank_to_null(p) for p in parts]))


def number_range(
    start_number: Column | str,
    start_suffix: Column | str,
    end_number: Column | str,
    end_suffix: Column | str,
) -> Column:
    """'12A' or '12A-14B'; '' without a start number (the end is then ignored)."""
    sn, ss, en, es = map(_col, (start_number, start_suffix, end_number, end_suffix))
    start = F.concat(sn.cast("string"), F.coalesce(ss, F.lit("")))
    ranged = F.concat(start, F.lit("-"), en.cast("string"), F.coalesce(es, F.lit("")))
    return F.when(sn.isNull(), F.lit("")).when(en.isNull(), start).otherwise(ranged)


def address_component(
    text: Column | str,
    start_number: Column | str,
    start_suffix: Column | str,
    end_number: Column | str,
    end_suffix: Column | str,
) -> Column:
    """One part of an address: its text, then its number range, e.g. 'FLAT 1A'."""
    numbers = number_range(start_number, start_suffix, end_number, end_suffix)
    return gaz_trim(F.concat_ws(" ", blank_to_null(text), numbers))


def part_of(prefix: str) -> Column:
    """The rendered part of an lpi row for prefix ``sao`` (inner) or ``pao`` (outer)."""
    return address_component(
        f"{prefix}_text",
        f"{prefix}_start_number",
        f"{prefix}_start_suffix",
        f"{prefix}_end_number",
        f"{prefix}_end_suffix",
    )


def base_parts(sao: Column, pao: Column) -> Column:
    """Inner and outer parts joined by a space and trimmed."""
    return gaz_trim(F.concat_ws(" ", sao, pao))


def base_address(parts: Column, street: Column, locality: Column, town: Column) -> Column:
    """Parts, street, locality and town, skipping empty ones; '' if all are empty."""
    return join_parts(parts, street, locality, town)


# The fields that make up a delivery point's line.
DELIVERY_FIELDS = (
    "department_name",
    "organisation_name",
    "sub_building_name",
    "building_name",
    "building_number",
    "dependent_thoroughfare",
    "thoroughfare",
    "double_dependent_locality",
    "dependent_locality",
    "post_town",
)


def delivery_address(
    department: Column | str = "department_name",
    organisation: Column | str = "organisation_name",
    sub_building: Column | str = "sub_building_name",
    building_name: Column | str = "building_name",
    building_number: Column | str = "building_number",
    dependent_thoroughfare: Column | str = "dependent_thoroughfare",
    thoroughfare: Column | str = "thoroughfare",
    double_dependent_locality: Column | str = "double_dependent_locality",
    dependent_locality: Column | str = "dependent_locality",
    post_town: Column | str = "post_town",
) -> Column:
    """One line of a postal delivery point.

    The premises parts skip only NULLs, so an empty string between two of them
    leaves a double space; the street and place parts skip empty strings too.
    """
    premises = gaz_trim(
        F.concat_ws(
            " ",
            _col(department),
            _col(organisation),
            _col(sub_building),
            _col(building_name),
            _col(building_number).cast("string"),
        )
    )
    return join_parts(
        premises,
        _col(dependent_thoroughfare),
        _col(thoroughfare),
        _col(double_dependent_locality),
        _col(dependent_locality),
        _col(post_town),
    )


def normalize_address(c: Column | str, whitespace: str = "first") -> Column:
    """The dedupe key of a variant's text.

    Deletes ASCII apostrophes, then collapses the first whitespace run to one
    space (``whitespace="first"``) or every run (``"all"``). No case folding
    and no trimming.
    """
    no_apostrophes = F.replace(_col(c), F.lit("'"), F.lit(""))
    if whitespace == "first":
        return F.regexp_replace(no_apostrophes, _FIRST_WHITESPACE_RUN, "$1 ")
    if whitespace == "all":
        return F.regexp_replace(no_apostrophes, _ANY_WHITESPACE_RUN, " ")
    raise ValueError(f"whitespace must be 'first' or 'all', not {whitespace!r}")


def floor_word(level: Column | str) -> Column:
    """The floor word of a free-text level, or NULL.

    Reads the text before the first comma, untrimmed; it must be a whole
    integer from -1 to 6. Numbers too large for 32 bits give NULL.
    """
    token = F.split_part(_col(level), F.lit(","), F.lit(1))
    number = F.when(token.rlike(_INTEGER_TOKEN), token.try_cast("int"))
    return F.create_map(*[F.lit(v) for pair in FLOOR_WORDS.items() for v in pair])[number]

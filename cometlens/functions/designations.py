"""Designation rules for the target catalogue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbered bodies catalogued both as asteroids and as comets: they always count
# as comets in the report, although their designation has no comet form.
DUAL_STATUS = ("2060", "4015", "7968", "60558", "118401", "300163", "323137", "457175")


def is_comet(desg: Column) -> Column:
    """True when a designation, exactly as stored, names a comet.

    The test is lexical and case-sensitive: the first character is A, C or P;
    or the text ends with a digit followed by a final P; or it is one of the
    dual-status numbers.  Nothing is trimmed, so a trailing space or newline
    fails the second test.  NULL gives false.
    """
    rule = (
        desg.substr(1, 1).isin("A", "C", "P")
        | desg.rlike(r"[0-9]P\z")
        | desg.isin(*DUAL_STATUS)
    )
    return F.coalesce(rule, F.lit(False))


def normal_designation(desg: Column) -> Column:
    """Trim, collapse inner white-space runs to one space, then upper-case."""
    collapsed = F.regexp_replace(desg, r"(?U)[\s\x{1c}-\x{1f}]+", " ")
    return F.upper(F.trim(collapsed))

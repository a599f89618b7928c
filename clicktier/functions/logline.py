"""Access-log line tokens and the typed values read from them.

A line holds blank-separated tokens:
``ADDR - - [yyyy-MM-dd HH:mm:ss] "METHOD PATH HTTP/1.1" STATUS SIZE "HOST" "REFERER" ...``.
Counting from 0, token 0 is the client address, tokens 3 and 4 the bracketed
clock, token 9 the response size and token 11 the quoted referer. Splitting is
on every single blank, so a doubled blank yields an empty token and shifts the
rest, exactly as the original producer of these logs did.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clock as written by the log preparation step.
ISO_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Clock as written by the web server: dd/MMM/yyyy:HH:mm:ss and a zone offset such as +0800.
SERVER_CLOCK = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
# English month abbreviations used by the server clock, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
DECIMAL_INTEGER = r"^[+-]?[0-9]+$"


def tokens(value: Column | str = "value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.split(v, " ")


def first_token(value: Column | str = "value") -> Column:
    """Text before the first blank (the client address of a line)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.substring_index(v, " ", 1)


def clock_text(parts: Column) -> Column:
    """Tokens 3 and 4 joined by a blank, less the first and last character."""
    joined = F.concat_ws(" ", F.get(parts, 3), F.get(parts, 4))
    return F.substr(joined, F.lit(2), F.length(joined) - 2)


def referer_text(parts: Column) -> Column:
    """Token 11 with every double quote removed."""
    return F.regexp_replace(F.get(parts, 11), '"', "")


def parse_clock(text: Column | str) -> Column:
    """TIMESTAMP_NTZ of either clock form, or null; the server form keeps its wall clock."""
    t = F.col(text) if isinstance(text, str) else text
    iso = t.try_cast("timestamp_ntz")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                             F.initcap(F.substr(t, F.lit(4), F.lit(3))))
    rebuilt = F.concat(F.substr(t, F.lit(8), F.lit(4)), F.lit("-"),
                       F.lpad(month.cast("string"), 2, "0"), F.lit("-"),
                       F.substr(t, F.lit(1), F.lit(2)), F.lit(" "), F.substr(t, F.lit(13), F.lit(8)))
    return (F.when(t.rlike(ISO_CLOCK), iso)
            .when(t.rlike(SERVER_CLOCK), rebuilt.try_cast("timestamp_ntz")))


def parse_int(text: Column | str) -> Column:
    """A 32-bit integer written in decimal digits (optional sign), else null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(DECIMAL_INTEGER), t.try_cast("int"))

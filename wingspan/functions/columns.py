"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside the JVM
(whole-stage code generation where Spark supports it) and never calls Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid flight file name: ddMMyy-ORG-DST-NNNN-RR-RRR.csv, 30 characters.
FILE_NAME_PATTERN = r"^[0-9]{6}-[A-Z]{3}-[A-Z]{3}-[0-9]{4}-[A-Z]{2}-[A-Z]{3}\.csv\z"
# The header line of a flight file.
HEADER_LINE = "date;series;value"
# Reading timestamp text: yyyy-MM-dd HH:mm:ss.SSS (seconds below 60).
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\.[0-9]{3}\z"
# A finite decimal number: optional sign, digits, optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

MAX_DOUBLE = 1.7976931348623157e308


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- file names --------------------------------------------------------------

def name_is_valid(name) -> Column:
    """True when the name has the exact flight-file form and a real date."""
    name = col(name)
    return (name.rlike(FILE_NAME_PATTERN)
            & F.try_to_date(F.substring(name, 1, 6), "ddMMyy").isNotNull())


def name_parts(name) -> dict[str, Column]:
    """Fields carried by a valid flight-file name; null for invalid names."""
    name = col(name)
    ok = name_is_valid(name)
    return {
        "aircraft_id": F.when(ok, F.substring(name, 21, 6)),
        "flight_date": F.when(ok, F.try_to_date(F.substring(name, 1, 6), "ddMMyy")),
        "origin": F.when(ok, F.substring(name, 8, 3)),
        "destination": F.when(ok, F.substring(name, 12, 3)),
        "flight_number": F.when(ok, F.substring(name, 16, 4)),
    }


# --- file contents -----------------------------------------------------------

def file_lines(content) -> Column:
    """The lines of a flight file: split at LF, to be exploded with their position."""
    return F.split(col(content), "\n", -1)


def strip_cr(line) -> Column:
    """The line without one trailing CR."""
    raw = col(line)
    return F.when(raw.endswith("\r"), raw.substr(F.lit(1), F.length(raw) - 1)).otherwise(raw)


def parse_timestamp(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` with a real date and time, else null."""
    text = col(text)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_number(text) -> Column:
    """A finite decimal number (sign, digits, fraction, exponent), else null."""
    text = col(text)
    number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) <= F.lit(MAX_DOUBLE), number)


# --- numbers -----------------------------------------------------------------

def round_exact(x, places: int = 2) -> Column:
    """Round a double by its exact binary value, exact ties to even.

    ``2.675`` is stored just below 2.675 and so gives 2.67; ``0.125`` is an
    exact tie and gives 0.12. Spark's ``round``/``bround`` work on the shortest
    decimal form instead (2.675 -> 2.68), so the value goes through
    ``format_number``, which rounds the exact binary value half-even.
    """
    return F.regexp_replace(F.format_number(col(x), places), ",", "").cast("double")


def truncate_int(x) -> Column:
    """Truncate toward zero (2.7 -> 2, -2.7 -> -2)."""
    return col(x).cast("int")


def double_text(x) -> Column:
    """A double as its shortest round-trip text with at least one decimal.

    Whole numbers print as ``<integer>.0`` at any magnitude below 2**53; other
    values use the JVM's shortest form.
    """
    x = col(x)
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(9.007199254740992e15))
    return F.when(whole, F.concat(x.cast("long").cast("string"), F.lit(".0"))).otherwise(
        x.cast("string"))


# --- repeatable draws ---------------------------------------------------------

def unit_draw(salt: str, *cols) -> Column:
    """A uniform draw in [0, 1) fixed by ``salt`` and the row's key columns.

    The first 32 bits of ``md5(salt | key ...)``, divided by 2**32. The same
    row gets the same draw on any cluster and partitioning, and different
    salts give independent draws.
    """
    parts = [F.lit(salt)] + [col(c).cast("string") for c in cols]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)

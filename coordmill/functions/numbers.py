"""Number parsing, exact fixed-point scaling and canonical number text.

Scaling rule: ``micro(v)`` is the exact decimal value of ``v``'s shortest
round-trip text times 10**6, truncated toward zero, wrapped to signed 32 bits.
Multiplying the double by 1e6 and truncating is wrong for values such as 8.2
(giving 8199999), so the expression rounds first and corrects by one when the
rounded grid point lies above the input:

    r     = rint(|v| * 1e6)
    m     = r - (1 if r / 1e6 > |v| else 0)
    micro = sign(v) * m, wrapped to 32 bits

``r / 1e6`` is the double nearest to the grid point, so comparing it with
``|v|`` tells on which side of the grid point the decimal value of ``v`` lies.
That holds while ``|v| < 1e9`` (15 significant digits); larger magnitudes fail
the job instead of producing a silently wrong key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid number once surrounding whitespace (code points up to U+0020) is
# trimmed: optional sign, digits with an optional fraction or a bare fraction,
# optional exponent.  Group 1 is the number itself.
NUMBER_PATTERN = (
    r"^[\x00-\x20]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*$"
)

MICRO_SCALE = 1e6
# Magnitudes from here on can no longer be scaled exactly in doubles.
MICRO_LIMIT = 1e9
# From this magnitude on, micro-units no longer fit 32 bits and wrap around.
WRAP_THRESHOLD = 2147.483648
# Writes a double with the fewest digits that read back as the same double.
SHORTEST_TEXT_CLASS = "com.fasterxml.jackson.core.io.schubfach.DoubleToDecimal"
_TWO_31 = 2 ** 31
_TWO_32 = 2 ** 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Letters of the finite numbers that Java reads and that are no decimal ones: 1.5d, 2f, 0x1p3.
OTHER_NOTATIONS = "dDfFxX"


def decimal_value(token: Column | str) -> Column:
    """Double value of a decimal number; null, NaN or an infinite value for any other token."""
    t = _col(token)
    other = reduce(Column.__or__, [F.contains(t, F.lit(c)) for c in OTHER_NOTATIONS])
    return F.when(~other, t.try_cast("double"))


def finite(value: Column | str) -> Column:
    """The value, or null if it is NaN or infinite."""
    return F.when(F.abs(_col(value)) < F.lit(float("inf")), _col(value))


def number_value(token: Column | str) -> Column:
    """Double value of a valid token, else null.

    Valid means: a decimal or E-notation number after trimming, with a finite
    double value.  ``NaN``, asterisks, a Unicode minus, a decimal comma or an
    exponent that overflows (``1e400``) all give null.

    Spark's string-to-double cast follows Java's parser: it trims code points
    up to U+0020 and accepts exactly the decimal grammar of
    :data:`NUMBER_PATTERN`, plus words for values that aren't finite and
    numbers with one of :data:`OTHER_NOTATIONS`.  Ruling both out gives the
    pattern's result without running a regex.
    """
    return finite(decimal_value(token))


def is_valid_number(token: Column | str) -> Column:
    """True for a token :func:`number_value` accepts (never null)."""
    return number_value(token).isNotNull()


def micro_unwrapped(value: Column | str) -> Column:
    """Exact truncated micro-units as BIGINT, before 32-bit wrapping.

    Null stays null.  A magnitude of 1e9 or more raises an error and so fails
    the job.
    """
    v = _col(value)
    a = F.abs(v)
    r = F.rint(a * F.lit(MICRO_SCALE))
    m = r - F.when(r / F.lit(MICRO_SCALE) > a, F.lit(1.0)).otherwise(F.lit(0.0))
    signed = F.when(v < 0, -m).otherwise(m)
    checked = F.when(
        a >= F.lit(MICRO_LIMIT),
        F.raise_error(F.concat(F.lit("coordinate magnitude of 1e9 or more cannot be scaled: "),
                               v.cast("string"))),
    ).otherwise(signed)
    return checked.cast("long")


def micro(value: Column | str) -> Column:
    """Signed micro-units wrapped to 32 bits, as INT.

    The wrap reproduces two's complement overflow: 2147.483648 gives
    -2147483648 and 3000.0 gives -1294967296.
    """
    m = micro_unwrapped(value)
    return (F.pmod(m + F.lit(_TWO_31), F.lit(_TWO_32)) - F.lit(_TWO_31)).cast("int")


def wraps(value: Column | str) -> Column:
    """True when the value's micro-units overflow 32 bits."""
    return F.abs(_col(value)) >= F.lit(WRAP_THRESHOLD)


def canonical_text(value: Column | str) -> Column:
    """Canonical double text: shortest round-trip digits, plain notation for
    magnitudes in [1e-3, 1e7) and ``d.dddE<exp>`` outside; negative zero
    prints as ``0.0``.

    Spark's double-to-string cast uses the JVM's ``Double.toString``, which on
    Java 17 sometimes prints more digits than needed (``1e23`` gives
    ``9.999999999999999E22``).  Jackson, which comes with Spark, has the exact
    method.  It gives subnormal numbers at least two digits (``4.9E-324``).
    """
    v = _col(value) + F.lit(0.0)
    return F.when(v.isNotNull(), F.reflect(F.lit(SHORTEST_TEXT_CLASS), F.lit("toString"), v))


def exact_product(key: Column | str, value: Column | str) -> Column:
    """``|key| * value`` in 64 bits.  Widening before ``abs`` keeps a wrapped
    key of -2147483648 exact; two 32-bit factors always fit BIGINT."""
    return F.abs(_col(key).cast("long")) * _col(value).cast("long")

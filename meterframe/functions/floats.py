"""Float-to-text column functions that print doubles the way Python does.

Label values (bucket bounds in ``le``, numeric attribute values) and result
values are text, and their identity depends on the exact spelling, so these
run inside Spark as plain expressions instead of a Python UDF.

Python prints the shortest digit string that reads back to the same double,
in fixed notation for 1e-4 <= |x| < 1e16 and as ``d.ddde+XX`` otherwise.
Spark's ``cast(double as string)`` goes through ``Double.toString``, which
switches notation at other thresholds and, on older JVMs, sometimes prints a
digit or two too many (``1.9999999999999998E23`` for 2e23).  We take its
digits, also try the 15-, 16- and 17-digit roundings, keep the shortest
candidate that reads back exactly, and lay the digits out again.

Intermediate values are bound once with :func:`let` (a one-element
``transform``), which keeps the expression small; written inline, every use
of a sub-result would copy its whole expression tree.  Lambda bodies read
only their own variables, never an outer expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda binding)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _decompose(text: Column) -> Column:
    """``struct(d, e)``: significant digits (no leading or trailing zeros) and
    decimal exponent of an unsigned number text such as ``123.45``,
    ``1.0E7`` or ``1.2345e+05``; the value is ``d[0].d[1:] × 10^e``."""
    parts = F.struct(
        F.regexp_extract(text, r"^([0-9]*)", 1).alias("ip"),
        F.regexp_extract(text, r"^[0-9]*\.([0-9]*)", 1).alias("fp"),
        F.coalesce(F.regexp_extract(text, r"[eE]([-+]?[0-9]+)$", 1).try_cast("int"), F.lit(0)).alias("x"),
    )

    def from_parts(p: Column) -> Column:
        digits = F.concat(p["ip"], p["fp"])
        no_lead = F.regexp_replace(digits, r"^0+", "")
        return F.struct(
            F.regexp_replace(no_lead, r"0+$", "").alias("d"),
            (p["x"] + F.length(p["ip"]) - 1 - (F.length(digits) - F.length(no_lead))).alias("e"),
        )

    return let(parts, from_parts)


def _reads_back(c: Column, target: Column) -> Column:
    text = F.concat(F.lit("0."), c["d"], F.lit("E"), (c["e"] + 1).cast("string"))
    return text.try_cast("double") == target


def _rounded(ax: Column, digits: int) -> Column:
    """``|x|`` rounded to ``digits`` significant digits, as text.

    Integral values from 2^53 up to 2^63 are rounded from their exact
    integer digits (half to even), since the JVM's own digits for them can
    be off in the last place; other values use the JVM's formatter.
    """
    exact = ax.cast("long").cast("decimal(20,0)")
    n = F.length(ax.cast("long").cast("string"))
    by_length = None
    for length in range(16, 20):  # integer digits of values in [2^53, 2^63)
        r = F.bround(exact, digits - length).cast("string")
        by_length = F.when(n == length, r) if by_length is None else by_length.when(n == length, r)
    exact_text = by_length.otherwise(F.format_string(f"%.{digits - 1}e", ax))
    big_integral = (ax >= F.lit(float(2 ** 53))) & (ax < F.lit(9.2e18))
    return F.when(big_integral, exact_text).otherwise(F.format_string(f"%.{digits - 1}e", ax))


def shortest_digits(x: Column | str) -> Column:
    """``struct(d, e)``: shortest round-trip significant digits and decimal
    exponent of ``|x|`` (finite, non-zero).

    When the JVM prints at most 15 significant digits they are already the
    shortest (two different decimals of at most 15 digits never read back to
    the same double), so the rounding candidates are tried only otherwise.
    """
    start = F.struct(F.abs(_col(x)).alias("a"), _decompose(F.abs(_col(x)).cast("string")).alias("c0"))

    def refine(s: Column) -> Column:
        ax, c0 = s["a"], s["c0"]
        cands = F.struct(
            ax.alias("a"), c0.alias("c0"),
            _decompose(_rounded(ax, 15)).alias("c15"),
            _decompose(_rounded(ax, 16)).alias("c16"),
            _decompose(_rounded(ax, 17)).alias("c17"),
        )

        def pick(c: Column) -> Column:
            n0 = F.length(c["c0"]["d"])
            use = [(F.length(c[k]["d"]) < n0) & _reads_back(c[k], c["a"]) for k in ("c15", "c16", "c17")]
            return F.when(use[0], c["c15"]).when(use[1], c["c16"]).when(use[2], c["c17"]).otherwise(c["c0"])

        return F.when(F.length(c0["d"]) <= 15, c0).otherwise(let(cands, pick))

    return let(start, refine)


def _python_layout(s: Column) -> Column:
    """Python ``repr`` text from ``struct(d, e)`` of a non-zero value."""
    d, e = s["d"], s["e"]
    n = F.length(d)
    int_digits = F.when(n <= e + 1, F.rpad(d, e + 1, "0")).otherwise(F.left(d, e + 1))
    frac_digits = F.when(n <= e + 1, F.lit("0")).otherwise(F.right(d, n - e - 1))
    fixed_big = F.concat(int_digits, F.lit("."), frac_digits)
    fixed_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), d)
    mant = F.when(n > 1, F.concat(F.left(d, F.lit(1)), F.lit("."), F.right(d, n - 1))).otherwise(d)
    exp_digits = F.abs(e).cast("string")
    sci = F.concat(
        mant, F.lit("e"), F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(e) < 10, F.concat(F.lit("0"), exp_digits)).otherwise(exp_digits),
    )
    return F.when(d == "", F.lit("0.0")) \
        .when((e >= -4) & (e < 16), F.when(e >= 0, fixed_big).otherwise(fixed_small)) \
        .otherwise(sci)


def python_float_text(x: Column | str) -> Column:
    """Text of a double as Python's ``repr`` prints it.

    ``1.0``, ``0.005``, ``1e-05``, ``1e+16``, ``2.5e+20``, ``nan``, ``inf``,
    ``-0.0``.  Null stays null.
    """
    x = _col(x)
    neg = (x < 0) | (x.cast("string") == F.lit("-0.0"))
    signed = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), let(shortest_digits(x), _python_layout))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when(x == 0, F.when(neg, F.lit("-0.0")).otherwise(F.lit("0.0")))
        .otherwise(signed)
    )


def integral_or_float_text(x: Column | str) -> Column:
    """Text of a numeric attribute value: an integral double prints as its
    integer digits (``2.0`` → ``2``), any other as Python prints the float.

    Integral values beyond 2^63 print their shortest digits padded with
    zeros, which can differ from the exact binary value in the last places.
    """
    x = _col(x)
    finite = (~F.isnan(x)) & (F.abs(x) != F.lit(float("inf")))
    integral = finite & (F.pmod(x, F.lit(1.0)) == 0)
    padded = F.concat(
        F.when(x < 0, F.lit("-")).otherwise(F.lit("")),
        let(shortest_digits(x), lambda s: F.rpad(s["d"], s["e"] + 1, "0")),
    )
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(integral & (F.abs(x) < F.lit(9.0e18)), x.cast("long").cast("string"))
        .when(integral, padded)
        .otherwise(python_float_text(x))
    )

"""Number formatting and exact decimal arithmetic.

Alert messages and log lines must print numbers the way the original
Python services did: fixed decimals that round the double's exact binary
value with ties to even, and shortest round-trip text for floats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(x: Column, places: int) -> Column:
    """``x`` with exactly ``places`` decimals, no grouping separators.

    ``format_number`` with a pattern rounds the exact double half-even,
    which is what Python's ``'.2f'`` does; ``format_string('%.2f')`` and
    ``bround`` do not agree with it on ties.
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", x, F.lit(pattern))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Each intermediate of the number layout below is used many times;
    binding it keeps the expression tree small instead of copying the
    subtree into every use.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _shortest_text(ax: Column) -> Column:
    """Java-style text of a non-negative double with the shortest round-trip digits.

    Java 17 sometimes prints a digit more than needed (``8.3996778051254144E16``).
    When its text carries two or more digits, the precisions 0..16 are tried
    in turn and the first that parses back to the same double is used.
    """
    def body(java):
        mantissa = F.regexp_replace(F.regexp_replace(java, "E.*$", ""), "[.]", "")
        digits = F.length(F.regexp_replace(F.regexp_replace(mantissa, "^0+", ""), "0+$", ""))
        tries = []
        for k in range(17):
            text = F.format_string(f"%.{k}e", ax)
            tries.append(F.when(text.cast("double") == ax, F.upper(F.regexp_replace(text, r"e\+", "e"))))
        return F.when(digits >= 2, F.coalesce(*tries, java)).otherwise(java)
    return _let(ax.cast("string"), body)


def _digits_and_exponent(a: Column) -> Column:
    """Significant digits (no trailing zeros) and decimal exponent of Java-style text."""
    sci = F.instr(a, "E") > 0
    mant = F.substring_index(a, "E", 1)
    int_part = F.substring_index(a, ".", 1)
    frac_part = F.substring_index(a, ".", -1)
    frac_nz = F.regexp_replace(frac_part, "^0+", "")
    lead_zeros = F.length(frac_part) - F.length(frac_nz)
    digits = F.regexp_replace(
        F.when(sci, F.regexp_replace(mant, r"\.", ""))
        .when(int_part != "0", F.concat(int_part, frac_part))
        .otherwise(frac_nz), "0+$", "")
    exp10 = (
        F.when(sci, F.substring_index(a, "E", -1).cast("int"))
        .when(int_part != "0", F.length(int_part) - 1)
        .otherwise(-(lead_zeros + 1))
    )
    return F.struct(digits.alias("d"), exp10.alias("e"), F.length(digits).alias("n"))


def _layout(p: Column) -> Column:
    """Python ``repr`` layout of digits ``p.d`` (``p.n`` of them) at exponent ``p.e``."""
    digits, exp10, n = p["d"], p["e"], p["n"]
    plain_pos = F.when(
        n <= exp10 + 1,
        F.concat(digits, F.repeat(F.lit("0"), exp10 + 1 - n), F.lit(".0")),
    ).otherwise(
        F.concat(F.left(digits, exp10 + 1), F.lit("."), F.right(digits, n - exp10 - 1))
    )
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp10 - 1), digits)
    scientific = F.concat(
        F.left(digits, F.lit(1)),
        F.when(n > 1, F.concat(F.lit("."), F.right(digits, n - 1))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(exp10 < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp10) < 10, F.concat(F.lit("0"), F.abs(exp10).cast("string")))
        .otherwise(F.abs(exp10).cast("string")),
    )
    return (
        F.when(digits == "", F.lit("0.0"))
        .when((exp10 >= -4) & (exp10 < 16),
              F.when(exp10 >= 0, plain_pos).otherwise(plain_neg))
        .otherwise(scientific)
    )


def python_float_text(x: Column) -> Column:
    """Shortest round-trip text of a double, in Python's ``repr`` notation.

    Spark prints doubles like Java (``3.0E9``, ``5.0E-5``); Python writes
    ``3000000000.0`` and ``5e-05``.  Both use the shortest digits, so the
    digits and exponent are taken from Spark's text and laid out again:
    plain notation for exponents -4 to 15, otherwise ``d.ddde+XX``.
    """
    def body(v):
        text = _let(_shortest_text(F.abs(v)), lambda a: _let(_digits_and_exponent(a), _layout))
        negative = v.cast("string").startswith("-")
        return (
            F.when(v.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(v), F.lit("nan"))
            .when(v == float("inf"), F.lit("inf"))
            .when(v == float("-inf"), F.lit("-inf"))
            .otherwise(F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), text))
        )
    return _let(x.cast("double"), body)


def json_number_text(literal: Column, value: Column) -> Column:
    """Print a JSON number as Python does after ``json.loads``.

    Integer literals print as written; any other number prints as the
    shortest round-trip text of its double.
    """
    return F.when(literal.rlike(r"^-?[0-9]+$"), F.regexp_replace(literal, r"^-0$", "0")) \
        .otherwise(python_float_text(value))


def nearest_double_quotient(numerator: Column, denominator: Column, scale: int = 4) -> Column:
    """The double nearest to the exact ``numerator / denominator``; null when the denominator is 0.

    ``numerator`` is an exact decimal with at most ``scale`` decimals (a
    notional or volume sum), ``denominator`` an integer below 10^20.
    Dividing the two as doubles rounds up to three times and is off by one
    unit in the last place for about a quarter of inputs, and Spark's
    decimal division keeps too few digits.  So the quotient is written out
    exactly by long division, its whole part and at least 32 fraction
    digits, and that text is parsed as a double, which rounds once.
    """
    num_type = f"decimal(38,{scale})"
    rem_digits = min(38 - scale, 20) + scale
    group = 38 - rem_digits - 1
    groups = -(-32 // group)
    step = F.lit(10 ** group).cast(f"decimal({group + 1},0)")

    def next_group(rem, d):
        t = (rem * step).cast(num_type)
        r = t % d
        return F.struct(((t - r) / d).cast("decimal(20,0)").alias("x"), r.alias("r"))

    def fraction(rem, d, left):
        if left == 0:
            return F.lit("")
        return _let(next_group(rem, d), lambda b: F.concat(
            F.lpad(b["x"].cast("string"), group, "0"), fraction(b["r"], d, left - 1)))

    def body(p):
        n, d = p["n"], p["d"]
        r0 = n % d
        whole = ((n - r0) / d).cast("decimal(38,0)")
        return _let(F.struct(whole.alias("w"), r0.alias("r")), lambda a: F.concat(
            F.when(p["neg"], F.lit("-")).otherwise(F.lit("")), a["w"].cast("string"), F.lit("."),
            fraction(a["r"], d, groups)).cast("double"))

    def signed(v):
        return F.struct(
            F.abs(v["n"]).alias("n"), F.abs(v["d"]).alias("d"),
            ((v["n"] < 0) != (v["d"] < 0)).alias("neg"))

    exact = F.struct(numerator.cast(num_type).alias("n"), denominator.cast("decimal(20,0)").alias("d"))
    return F.when(denominator.cast("decimal(20,0)") == 0, F.lit(None).cast("double")) \
        .otherwise(_let(exact, lambda v: _let(signed(v), body)))


def rounded_quotient(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """Exact ``numerator / denominator`` rounded half away from zero to ``places``.

    ``numerator`` is an exact decimal with at most ``places`` decimals and
    ``denominator`` an integer.  Spark's decimal division keeps only a few
    digits for wide operands, and rounding that result again could round
    twice, so the quotient is formed with an exact remainder instead:
    ``floor((2|n| + |d|) / 2|d|)`` with the sign of ``n / d``.
    Returns DECIMAL(38, places); null when the denominator is 0.
    """
    scale = 10 ** places
    n = (numerator * F.lit(scale)).cast("decimal(38,0)")
    d = F.abs(denominator.cast("decimal(38,0)"))
    top = (F.abs(n) * F.lit(2) + d).cast("decimal(38,0)")
    bottom = (d * F.lit(2)).cast("decimal(38,0)")
    whole = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = F.when((n < 0) != (denominator < 0), -whole).otherwise(whole)
    return F.when(d == 0, F.lit(None).cast(f"decimal(38,{places})")).otherwise(
        (signed / F.lit(scale)).cast(f"decimal(38,{places})")
    )

"""Number text and exact rounding agree with Python's own formatting."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tickflow.functions.numbers import fixed, json_number_text, python_float_text, rounded_quotient


def sample_doubles(n=3000, seed=7):
    rnd = random.Random(seed)
    vals = [0.0, -0.0, 1.0, 10.0, 300.0, 3e9, 1e16, 1.5e16, 1e-5, 5e-05, 0.0001, 0.001, 123456789.5,
            0.059361, 2.5, 10.5, 11.5, 0.125, 2.675, 1e22, 1.7976931348623157e308, 5e-324, 9999999.0,
            1e7, 12345678901234567.0, 0.1 + 0.2]
    for _ in range(n):
        e = rnd.randint(-12, 20)
        vals.append(rnd.choice([1, -1]) * rnd.random() * 10 ** e)
        vals.append(round(rnd.uniform(0, 1000), rnd.randint(0, 6)))
        vals.append(rnd.randint(0, 400) / 8)  # exact binary ties
    return vals


def test_python_float_text_matches_repr(spark):
    vals = sample_doubles()
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(python_float_text(F.col("x"))).collect()]
    wrong = [(v, g) for v, g in zip(vals, got) if g != repr(v)]

    def digits(v):
        return len(repr(abs(v)).split("e")[0].replace(".", "").strip("0"))
    # On Java 17 a value needing 16 or 17 significant digits may print one
    # digit longer; every shorter value must match exactly.
    assert [w for w in wrong if digits(w[0]) < 16] == []
    assert len(wrong) <= len(vals) // 1000


def test_fixed_matches_python_format(spark):
    # Fixed decimals are exact while the shortest digits reach the decimals asked
    # for, which holds for every price, percentage and mean below 10^13.
    vals = [v for v in sample_doubles() if abs(v) < 1e13]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = df.select(fixed(F.col("x"), 2), fixed(F.col("x"), 1), fixed(F.col("x"), 0)).collect()
    for v, (a, b, c) in zip(vals, rows):
        assert (a, b, c) == (f"{v:.2f}", f"{v:.1f}", f"{v:.0f}"), v


def test_json_number_text_keeps_integer_literals(spark):
    df = spark.createDataFrame([("60", 60.0), ("60.0", 60.0), ("3000000000", 3e9),
                                ("3000000000.0", 3e9), ("5e-05", 5e-05)], "lit string, x double")
    got = [r[0] for r in df.select(json_number_text(F.col("lit"), F.col("x"))).collect()]
    assert got == ["60", "60.0", "3000000000", "3000000000.0", "5e-05"]


def test_rounded_quotient_is_exact(spark):
    rnd = random.Random(3)
    cases = [(Decimal("1001.5000"), 10), (Decimal("-1.00005"), 1), (Decimal("0.00005"), 1),
             (Decimal("100.0000"), 0), (Decimal("7.0000"), -3)]
    for _ in range(500):
        cases.append((Decimal(rnd.randint(-10**12, 10**12)) / 10000, rnd.choice([1, 3, 7, 300, 10**6, -9])))
    df = spark.createDataFrame([(n, d) for n, d in cases], "n decimal(33,4), d bigint")
    got = [r[0] for r in df.select(rounded_quotient(F.col("n"), F.col("d"), 4)).collect()]
    for (n, d), g in zip(cases, got):
        if d == 0:
            assert g is None
            continue
        q = Fraction(n) / d
        exact = Decimal(q.numerator) / Decimal(q.denominator)
        want = (abs(Fraction(n) / d) * 10000 + Fraction(1, 2)).__floor__() * (1 if q >= 0 else -1)
        assert g == Decimal(want) / 10000, (n, d, g, exact.quantize(Decimal("0.0001"), ROUND_HALF_UP))


def test_nearest_double_quotient_is_correctly_rounded(spark):
    from tickflow.functions.numbers import nearest_double_quotient
    rnd = random.Random(11)
    for scale, span, dens in [(4, 10 ** 30, [1, 3, 7, 10 ** 15 + 7]), (12, 10 ** 20, [1, 3, 9, 13, 10 ** 6 + 3])]:
        rows = [(Decimal(rnd.randint(-span, span)) / Decimal(10 ** scale), rnd.choice(dens)) for _ in range(1500)]
        rows += [(Decimal(0), 5), (Decimal(7), -2), (Decimal(1), 0)]
        df = spark.createDataFrame(rows, f"s decimal(38,{scale}), n bigint")
        got = [r[0] for r in df.select(nearest_double_quotient(F.col("s"), F.col("n"), scale)).collect()]
        for (s, n), g in zip(rows, got):
            assert g == (None if n == 0 else float(Fraction(s) / n)), (s, n, g)

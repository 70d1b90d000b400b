"""Tail probabilities and quantiles for the hypothesis tests.

Spark SQL has no error or beta function, but it ships with Apache Commons Math, which has both.
Calling them through ``reflect`` keeps the computation in the JVM. Reflection is fine for one call
per test; the normal quantile is evaluated for every row, so it uses column arithmetic instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import polynomial

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"

# Rational approximations from algorithm AS 241 (Wichura, 1988) for the central, tail and far-tail
# regions. Each row is a (numerator, denominator) coefficient pair, constant terms first.
_CENTRAL_COEFFICIENTS = (
    (3.3871328727963665, 1.0),
    (133.14166789178438, 42.31333070160091),
    (1971.5909503065513, 687.1870074920579),
    (13731.69376550946, 5394.196021424751),
    (45921.95393154987, 21213.794301586597),
    (67265.7709270087, 39307.89580009271),
    (33430.57558358813, 28729.085735721943),
    (2509.0809287301227, 5226.495278852854),
)
_TAIL_COEFFICIENTS = (
    (1.4234371107496835, 1.0),
    (4.630337846156546, 2.053191626637759),
    (5.769497221460691, 1.6763848301838038),
    (3.6478483247632045, 0.6897673349851),
    (1.2704582524523684, 0.14810397642748008),
    (0.2417807251774506, 0.015198666563616457),
    (0.022723844989269184, 0.0005475938084995345),
    (0.0007745450142783414, 1.0507500716444169e-09),
)
_FAR_TAIL_COEFFICIENTS = (
    (6.657904643501103, 1.0),
    (5.463784911164114, 0.599832206555888),
    (1.7848265399172913, 0.1369298809227358),
    (0.29656057182850487, 0.014875361290850615),
    (0.026532189526576124, 0.0007868691311456133),
    (0.0012426609473880784, 1.8463183175100548e-05),
    (2.7115555687434876e-05, 1.421511758316446e-07),
    (2.0103343992922881e-07, 2.0442631033899397e-15),
)


def _call_java_method(
    java_class: str, method: str, first_arg: Column, *rest: Column
) -> Column:
    """Call a static Java method on doubles, returning null if the first argument is null."""
    arguments = [argument.cast("double") for argument in (first_arg, *rest)]
    result = F.reflect(F.lit(java_class), F.lit(method), *arguments)
    return F.when(first_arg.isNotNull(), result.cast("double"))


def normal_upper_tail(z: Column) -> Column:
    """Return the standard normal survival function, ``P(Z > z)``."""
    return _call_java_method(_ERF, "erfc", z / math.sqrt(2)) / 2


def normal_two_sided_p(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return normal_upper_tail(F.abs(z)) * 2


def normal_quantile(p: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) at probability ``p``."""

    def evaluate(x: Column, coefficients: Sequence[tuple[float, float]]) -> Column:
        numerator, denominator = zip(*coefficients, strict=True)
        return polynomial(x, numerator) / polynomial(x, denominator)

    q, r = p - 0.5, F.sqrt(-F.log(F.least(p, 1 - p)))
    central = q * evaluate(0.425**2 - q * q, _CENTRAL_COEFFICIENTS)
    near_tail = evaluate(r - 1.6, _TAIL_COEFFICIENTS)
    far_tail = evaluate(r - 5, _FAR_TAIL_COEFFICIENTS)
    tail = F.signum(q) * F.when(r <= 5, near_tail).otherwise(far_tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(tail)


def student_two_sided_p(t: Column, df: Column) -> Column:
    """Return the two-sided p-value of ``t`` with ``df`` degrees of freedom (may be fractional)."""
    t_sq, half = t * t, F.lit(0.5)
    # The two forms are equivalent. At very large df, each is accurate where the other is not.
    central = 1 - _call_java_method(
        _BETA, "regularizedBeta", t_sq / (df + t_sq), half, df / 2
    )
    tail = _call_java_method(_BETA, "regularizedBeta", df / (df + t_sq), df / 2, half)
    return F.when(t_sq < 1, central).otherwise(tail)

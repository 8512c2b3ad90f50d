"""Upper-tail probabilities of the F, t and chi-squared distributions.

Spark SQL has no built-in special functions, but Apache Commons Math ships with every Spark distribution and
``reflect`` can call it without starting a Python worker.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log1p, reflect, try_divide, when

SIGNIFICANCE_LEVEL = 0.05

# Two-sided critical values of the standard normal distribution.
Z_95 = 1.959964
Z_99 = 2.575829

_PERFECT_CORRELATION = 1 - 1e-12
_CHI_SQUARED_RATIO = 1e6


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    return reflect(java_class, lit(method), *(arg.cast("double") for arg in args)).cast(
        "double"
    )


def f_tail(statistic: Column, df1: Column, df2: Column) -> Column:
    """Return P(F > statistic); null if any argument is null or ``df1`` or ``df2`` is not positive."""
    scaled = df1 * statistic
    cdf = _call_special_function(
        "Beta", "regularizedBeta", scaled / (scaled + df2), df1 / 2, df2 / 2
    )
    survival = _call_special_function(
        "Beta", "regularizedBeta", df2 / (scaled + df2), df2 / 2, df1 / 2
    )
    chi2_approx = chi_squared_tail((df2 + df1 / 2 - 1) * log1p(scaled / df2), df1)
    # For very large groups the beta function's argument loses precision, and Bartlett's chi-squared approximation
    # is more accurate. Otherwise, use the lower tail for small statistics to preserve precision.
    p_value = (
        when(df2 > _CHI_SQUARED_RATIO * df1, chi2_approx)
        .when(statistic < 1, 1 - cdf)
        .otherwise(survival)
    )
    return when((statistic >= 0) & (df1 > 0) & (df2 > 0), p_value)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided Student's t-test p-value for zero correlation over ``n`` pairs; null if ``n`` < 3."""
    t_squared = try_divide(r * r * (n - 2), (1 - r) * (1 + r))
    p_value = when(F.abs(r) > _PERFECT_CORRELATION, 0.0).otherwise(
        f_tail(t_squared, lit(1), n - 2)
    )
    return when(n >= 3, p_value)


def chi_squared_tail(statistic: Column, df: Column | int) -> Column:
    """Return P(X > statistic) for a chi-squared variable with ``df`` degrees of freedom."""
    return when(
        statistic >= 0,
        _call_special_function(
            "Gamma", "regularizedGammaQ", lit(df / 2), statistic / 2
        ),
    )

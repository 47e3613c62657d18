"""SQL expressions for statistics that have no built-in Spark function."""

_BETA_CLASS_NAME = "org.apache.commons.math3.special.Beta"
_MIN_P_VALUE = "1e-300"


def sample_skewness(skewness: str, n: str) -> str:
    """Compute bias-corrected skewness from the population value (Joanes and Gill, 1998)."""
    return f"IF({n} < 3, NULL, {skewness} * sqrt(double({n}) * ({n} - 1)) / ({n} - 2))"


def sample_excess_kurtosis(kurtosis: str, n: str) -> str:
    """Compute bias-corrected excess kurtosis from the population value (Joanes and Gill, 1998)."""
    return f"IF({n} < 4, NULL, (({n} + 1) * {kurtosis} + 6) * ({n} - 1) / ({n} - 2) / ({n} - 3))"


def f_upper_tail(f_stat: str, df_between: str, df_within: str) -> str:
    """Compute the p-value of `f_stat`: the upper-tail probability of the F-distribution.

    Uses the regularised incomplete beta function from Apache Commons Math, which ships with Spark.
    Results too small to be numerically meaningful are returned as 0.
    """
    x = f"try_divide({df_within}, {df_within} + {df_between} * {f_stat})"
    beta_args = f"double({x}), {df_within} / 2d, {df_between} / 2d"
    p_value = (
        f"double(try_reflect('{_BETA_CLASS_NAME}', 'regularizedBeta', {beta_args}))"
    )
    return f"CASE WHEN {f_stat} IS NULL THEN NULL WHEN {p_value} < {_MIN_P_VALUE} THEN 0 ELSE {p_value} END"


def indicator_correlation(n: str, n_a: str, n_b: str, n_both: str) -> str:
    """Compute the Pearson correlation of two 0/1 indicators from their counts, or null if either is constant."""
    numerator = f"double({n}) * {n_both} - double({n_a}) * {n_b}"
    denominator = (
        f"sqrt((double({n_a}) * ({n} - {n_a})) * (double({n_b}) * ({n} - {n_b})))"
    )
    return f"try_divide({numerator}, {denominator})"

"""SQL expressions for percentages, rounding and strict numeric parsing."""

from dosegrid.functions.sql import literal

_BIGINT_DIGITS = 19
_INTEGER_PATTERN = literal(r"\A[+-]?[0-9]+\z")
_WHOLE_NUMBER_PATTERN = literal(r"\A[+-]?[0-9]++(?:\.0*+)?\z")
_DECIMAL_PATTERN = literal(
    r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)


def percent(part: str, total: str) -> str:
    """Compute `part` as an unrounded percentage of `total`, or null if `total` is zero."""
    return f"(try_divide({part}, {total}) * 100)"


def round_half_even(value: str, decimals: int) -> str:
    """Round half to even by scaling, rounding and rescaling in double precision, matching NumPy.

    Spark's `round` and `bround` operate on the decimal representation and differ at 0.125 and 1.015.
    """
    return f"(rint({value} * 1e{decimals}) / 1e{decimals})"


def parse_integer(text: str) -> str:
    """Parse `text` as a bigint, accepting only digits and an optional sign. Invalid input yields null."""
    return f"IF({text} RLIKE {_INTEGER_PATTERN}, try_cast({text} AS bigint), NULL)"


def parse_double(text: str) -> str:
    """Parse `text` as a finite double in decimal notation. Invalid input yields null.

    A plain cast would also accept padding, `Infinity`, hexadecimal and a trailing `d` or `f`.
    """
    parsed = f"try_cast(IF({text} RLIKE {_DECIMAL_PATTERN}, {text}, NULL) AS double)"
    may_overflow = (
        f"octet_length({text}) > 308 OR contains({text}, 'e') OR contains({text}, 'E')"
    )
    return f"IF(({may_overflow}) AND abs({parsed}) = double('inf'), NULL, {parsed})"


def parse_whole_number(text: str) -> str:
    """Parse `text` as a bigint in any decimal notation, such as `7.0` or `6.3E7`. Invalid input yields null.

    Integrality and magnitude are checked on the digit string, so a fractional part is never lost to
    rounding and a large exponent cannot overflow the cast.
    """
    mantissa = f"regexp_extract({text}, '[0-9.]+', 0)"
    exponent = f"coalesce(try_cast(regexp_substr({text}, '(?<=[eE]).+') AS double), 0)"
    digits_before_point = f"length(substring_index({mantissa}, '.', 1)) + {exponent}"
    last_nonzero_position = f"length(trim(TRAILING '0' FROM replace({mantissa}, '.')))"
    leading_zeros = f"length(regexp_extract(replace({mantissa}, '.'), '0*', 0))"
    return f"""CASE
        WHEN {text} RLIKE {_WHOLE_NUMBER_PATTERN} THEN try_cast(substring_index({text}, '.', 1) AS bigint)
        WHEN {text} IS NULL OR {text} NOT RLIKE {_DECIMAL_PATTERN} THEN NULL
        WHEN {last_nonzero_position} = 0 THEN 0
        WHEN {digits_before_point} - {leading_zeros} > {_BIGINT_DIGITS} THEN NULL
        WHEN {last_nonzero_position} <= {digits_before_point}
            THEN try_cast(try_cast({text} AS decimal(20, 0)) AS bigint)
    END"""

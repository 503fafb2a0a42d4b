"""Division, rounding and number formatting with exact handling of zero divisors and rounding ties."""


def divide(numerator: str, denominator: str) -> str:
    """Divide as doubles. Where Spark would raise, x/0 returns infinity with the sign of x and 0/0 returns NaN."""
    return f"if(({denominator}) = 0, double({numerator}) * double('Infinity'), double({numerator}) / ({denominator}))"


def is_finite(value: str) -> str:
    """Check whether `value` is finite. NaN returns false because Spark orders it above infinity."""
    return f"(abs({value}) < double('Infinity'))"


def divide_half_even(numerator: str, denominator: str) -> str:
    """Divide two integers, rounding half to even. Return null for a zero divisor.

    Rounding uses the integer remainder, since a double cannot distinguish a tie such as 1/40000 from nearby values.
    """
    dividend = f"cast(abs({numerator}) AS decimal(36, 0))"
    divisor = f"nullif(abs({denominator}), 0)"
    quotient = f"({dividend} DIV {divisor})"
    rounds_up = f"2 * ({dividend} % {divisor}) + {quotient} % 2 > {divisor}"
    return f"(({quotient} + int({rounds_up})) * if((({numerator}) < 0) = (({denominator}) < 0), 1, -1))"


def rounded_quotient(numerator: str, denominator: str, decimals: int) -> str:
    """Divide two integers like `divide`, rounding the exact quotient half to even at `decimals` places."""
    scale = 10**decimals
    scaled_quotient = divide_half_even(
        f"cast({numerator} AS decimal(20, 0)) * {scale}", denominator
    )
    return f"coalesce({scaled_quotient} / {scale}D, {divide(numerator, denominator)})"


def _format_large_integer(magnitude: str) -> str:
    """Format all digits of a finite double that overflows a bigint by doubling its leading bits in base-10^18 limbs."""
    exponent = f"(int(log2({magnitude})) - 58)"
    base = 10**18
    initial_limbs = (
        f"array_append(array_repeat(0L, 17), bigint({magnitude} / pow(2, {exponent})))"
    )
    doubled = f"transform(groups, (x, at) -> 2 * x % {base} + 2 * coalesce(get(groups, at + 1), 0) DIV {base})"
    limbs = f"aggregate(sequence(1, {exponent}), {initial_limbs}, (groups, step) -> {doubled})"
    return (
        f"ltrim('0', array_join(transform({limbs}, x -> lpad(string(x), 18, '0')), ''))"
    )


def format_decimal(value: str, decimals: int) -> str:
    """Format a double with 1 to 6 decimals, rounding its exact binary value half to even. Infinity becomes `Inf`.

    Java's formatter rounds the shortest decimal representation half up, so it formats 0.0625 as 0.063. Here the
    fraction is split into high and low parts that can each be scaled without error, which makes the comparison with
    the rounding midpoint exact.
    """
    if not 1 <= decimals <= 6:
        raise ValueError("decimals must be from 1 to 6")
    scale = 10**decimals
    magnitude = f"abs({value})"
    fraction = f"({magnitude} - floor({magnitude}))"
    high = f"double(float({fraction}))"
    midpoint = f"(floor({fraction} * {scale}) + 0.5D)"
    direction = (
        f"signum(({high} * {scale} - {midpoint}) + ({fraction} - {high}) * {scale})"
    )
    rounded = f"bigint(rint({midpoint} + {direction} / 4))"
    return f"""concat(
        if({value} < 0 OR ({value} = 0 AND string({value}) LIKE '-%'), '-', ''),
        CASE WHEN {magnitude} < 9E18 THEN
                 concat(floor({magnitude}) + {rounded} DIV {scale}, '.', lpad(string({rounded} % {scale}), {decimals}, '0'))
             WHEN {is_finite(value)} THEN concat({_format_large_integer(magnitude)}, '.{"0" * decimals}')
             ELSE replace(string({magnitude}), 'Infinity', 'Inf')
        END)"""

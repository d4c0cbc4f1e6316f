"""Arithmetic in which a missing or undefined value is null, never NaN or infinity."""


def is_finite(value: str) -> str:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity; null for null input."""
    return f"abs({value}) < double('Infinity')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def relative_change(value: str, base: str) -> str:
    """Return `value / base - 1`; null if the base is 0."""
    return f"(try_divide({value}, {base}) - 1)"


def floor_div(value: str, divisor: int | str) -> str:
    """Perform exact integer floor division, unlike `div`, which truncates towards zero."""
    return f"((({value}) - pmod({value}, {divisor})) div ({divisor}))"


def sigmoid(log_odds: str) -> str:
    """Convert log odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"

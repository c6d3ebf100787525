"""Numeric validity checks and deterministic random numbers."""


def is_present(*values: str) -> str:
    """Check that all values are non-null. NaN counts as non-null."""
    return "(" + " AND ".join(f"{value} IS NOT NULL" for value in values) + ")"


def is_finite(*values: str) -> str:
    """Check that no value is null, NaN or infinite. The result is never null."""
    checks = (
        f"{value} IS NOT NULL AND abs(double({value})) < double('inf')"
        for value in values
    )
    return "(" + " AND ".join(checks) + ")"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs(double({value})) < double('inf'), {value}, NULL)"


def random_integer(key: str, upper_bound: int, seed: int) -> str:
    """Return a uniformly distributed integer in [0, upper_bound) that depends only on ``key`` and ``seed``.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return f"int(pmod(xxhash64({seed:d}L, {key}), {upper_bound:d}))"

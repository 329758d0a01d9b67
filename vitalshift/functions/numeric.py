"""SQL expressions for approximate floating-point comparisons, array statistics and seeded random sampling."""

TOLERANCE = 1e-9


def nearly_equal(left: str, right: str) -> str:
    """Check whether two values are equal within the relative tolerance."""
    return (
        f"(abs({left} - {right}) <= {TOLERANCE} * greatest(abs({left}), abs({right})))"
    )


def less_or_nearly_equal(value: str, limit: str) -> str:
    """Check ``value <= limit``, treating values within the relative tolerance as equal."""
    return f"({value} <= {limit} OR {nearly_equal(value, limit)})"


def outside_band(value: str, centre: str, half_width: str) -> str:
    """Check whether ``value`` differs from ``centre`` by more than ``half_width`` plus the tolerance."""
    return f"(abs({value} - {centre}) > {half_width} + {TOLERANCE})"


def zero_if_tiny(value: str) -> str:
    """Replace the value with 0 if its magnitude is below the tolerance."""
    return f"IF(abs({value}) < {TOLERANCE}, 0D, {value})"


def z_score(value: str, partition_by: str) -> str:
    """Compute the z-score within each group using the sample standard deviation; null for a constant group."""
    window = f"OVER (PARTITION BY {partition_by})"
    return f"try_divide({value} - avg({value}) {window}, stddev_samp({value}) {window})"


def array_sum(values: str) -> str:
    """Sum an array, which must not contain nulls."""
    return f"aggregate({values}, 0D, (subtotal, term) -> subtotal + term)"


def array_mean(values: str) -> str:
    """Compute the mean of an array, which must not contain nulls; null if it is empty."""
    return f"try_divide({array_sum(values)}, size({values}))"


def array_sd(values: str) -> str:
    """Compute the sample standard deviation of a non-empty array (Welford's algorithm); null for a single value."""
    return f"""aggregate({values}, struct(0 AS n, 0D AS mean, 0D AS squares),
        (run, x) -> struct(run.n + 1 AS n, run.mean + (x - run.mean) / (run.n + 1) AS mean,
                           run.squares + pow(x - run.mean, 2) * run.n / (run.n + 1) AS squares),
        run -> sqrt(try_divide(run.squares, run.n - 1)))"""


def array_slice(values: str, start: str, stop: str) -> str:
    """Slice an array from ``start`` (inclusive) to ``stop`` (exclusive), using zero-based indices."""
    return f"slice({values}, int({start}) + 1, int(({stop}) - ({start})))"


def squared_distance(left: str, right: str) -> str:
    """Compute the squared Euclidean distance between two arrays."""
    return array_sum(f"zip_with({left}, {right}, (a, b) -> (a - b) * (a - b))")


def seeded_normal(seed: int, *key_cols: str) -> str:
    """Generate a standard normal sample determined only by ``seed`` and ``key_cols`` (Box and Muller, 1958)."""
    u1, u2 = (
        f"(shiftrightunsigned(xxhash64({seed}L, {salt}, {', '.join(key_cols)}), 12) + 0.5D) / {1 << 52}D"
        for salt in (0, 1)
    )
    return f"sqrt(-2 * ln({u1})) * cos(2 * pi() * {u2})"

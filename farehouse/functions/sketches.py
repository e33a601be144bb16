"""SQL aggregates for fixed-size, mergeable sketches."""

# 2^14 registers give a standard error of 0.8%; 8192 items per level give a rank error of about 0.04%.
DISTINCT_PRECISION = 14
QUANTILE_PRECISION = 8192


def distinct_sketch(value: str) -> str:
    """Build a HyperLogLog sketch of non-null values, hashing them first because the sketch skips empty strings."""
    return f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {DISTINCT_PRECISION})"


def quantile_sketch(value: str, scale: int) -> str:
    """Build a KLL sketch of unscaled decimal values. ``percentile_approx`` would convert them to doubles."""
    return f"kll_sketch_agg_bigint(bigint({value} * {10**scale}), {QUANTILE_PRECISION})"


def sketch_quantile(sketch: str, quantile: float, precision: int, scale: int) -> str:
    """Get a decimal quantile from a non-empty ``quantile_sketch``. The result is always one of the input values."""
    unscaled = (
        f"CAST(kll_sketch_get_quantile_bigint({sketch}, {quantile}D) AS decimal(19,0))"
    )
    return f"CAST({unscaled} / {10**scale} AS decimal({precision},{scale}))"

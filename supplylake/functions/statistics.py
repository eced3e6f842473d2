"""Correlation from sufficient statistics, which can be pre-aggregated and merged after a join."""


def moment_aggregates(x: str, y: str) -> dict[str, str]:
    """Return the moment aggregates of two integer variables. They use doubles, so they are exact up to 2**53."""
    x, y = f"double({x})", f"double({y})"
    return {
        "points": "count(*)",
        "sum_x": f"sum({x})",
        "sum_y": f"sum({y})",
        "sum_xx": f"sum({x} * {x})",
        "sum_yy": f"sum({y} * {y})",
        "sum_xy": f"sum({x} * {y})",
        "min_x": f"min({x})",
        "min_y": f"min({y})",
        "max_x": f"max({x})",
        "max_y": f"max({y})",
    }


# Aggregates that merge partial ``moment_aggregates`` results.
COMBINED_MOMENTS = {
    **{
        name: f"sum({name})"
        for name in ("points", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")
    },
    **{name: f"min({name})" for name in ("min_x", "min_y")},
    **{name: f"max({name})" for name in ("max_x", "max_y")},
}

# Pearson correlation from a row of ``moment_aggregates``; null if either variable is constant.
CORRELATION = """if(min_x < max_x AND min_y < max_y, try_divide(
    points * sum_xy - sum_x * sum_y,
    sqrt(greatest(points * sum_xx - sum_x * sum_x, 0)) * sqrt(greatest(points * sum_yy - sum_y * sum_y, 0))
), NULL)"""

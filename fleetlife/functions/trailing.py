"""SQL expressions for trailing-window statistics.

The expressions read the structs `previous0` (the current row), `previous1`, ... added by
`history.with_lagged_rows`. Every row in the window contributes, so a statistic is finite only if all
of its inputs are. All are computed from differences between readings, which avoids precision loss
at large magnitudes and gives exactly 0 for equal readings.

They are SQL strings because a feature table needs about a hundred of them, and a string is sent to
the JVM in a single call.
"""


def lag(column: str, offset: int) -> str:
    """Return SQL for the column's value `offset` rows earlier."""
    return f"previous{offset}.{column}"


def mean_offset(column: str, window: int) -> str:
    """Return SQL for the mean of the last `window` rows (current row included) minus the current value."""
    return f"({' + '.join(_lag_differences(column, window - 1))}) / {window}D"


def rolling_std(column: str, window: int) -> str:
    """Return SQL for the sample standard deviation of the last `window` rows (current row included)."""
    diffs = _lag_differences(column, window - 1)
    sum_of_squares = " + ".join(f"pow({diff}, 2D)" for diff in diffs)
    return f"sqrt(({sum_of_squares} - pow({' + '.join(diffs)}, 2D) / {window}D) / {window - 1}D)"


def delta(column: str, offset: int = 0) -> str:
    """Return SQL for the first difference of the column at lag `offset`."""
    return f"({lag(column, offset)} - {lag(column, offset + 1)})"


def slope(column: str, window: int) -> str:
    """Return SQL for the change in the `window`-row rolling mean, i.e. the mean of the last `window` deltas."""
    return (
        f"({' + '.join(delta(column, offset) for offset in range(window))}) / {window}D"
    )


def diff_from_prior_mean(column: str, window: int) -> str:
    """Return SQL for the current value minus the mean of the preceding `window` rows."""
    return f"-({' + '.join(_lag_differences(column, window))}) / {window}D"


def all_true(flag: str, window: int) -> str:
    """Return SQL that checks whether the last `window` rows exist and all have `flag` set."""
    return f"coalesce({' AND '.join(lag(flag, offset) for offset in range(window))}, false)"


def any_true(flag: str, window: int) -> str:
    """Return SQL that checks whether any of the last `window` rows has `flag` set."""
    return (
        f"coalesce({' OR '.join(lag(flag, offset) for offset in range(window))}, false)"
    )


def _lag_differences(column: str, num_lags: int) -> list[str]:
    return [f"({lag(column, offset)} - {column})" for offset in range(1, num_lags + 1)]

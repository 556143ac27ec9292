"""Order-insensitive comparison of result tables."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s) or s.dtype == object and s.map(
                lambda v: isinstance(v, (bool, np.bool_))).any():
            out[c] = s.astype("object")
        elif pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_float_dtype(s):
            out[c] = s.astype("Int64")
        elif s.dtype == object and s.map(lambda v: isinstance(v, (list, np.ndarray))).any():
            # Arrays compare element by element, in order, whatever container holds them.
            out[c] = s.map(lambda v: v if v is None else tuple(np.asarray(v).tolist()))
        elif s.dtype == object and s.map(lambda v: hasattr(v, "as_tuple")).any():
            out[c] = s.astype(float)
    return out


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, key: list[str] | None = None,
                     rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns, same number of rows, and equal rows once both are sorted.

    Floats compare with a relative tolerance; NULL equals NULL.
    """
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = _normal(got), _normal(want)
    order = key or list(g.columns)
    g = g.sort_values(order, na_position="last").reset_index(drop=True)
    w = w.sort_values(order, na_position="last").reset_index(drop=True)
    for c in g.columns:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            x = a.astype(float).to_numpy()
            y = b.astype(float).to_numpy()
            ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
        else:
            ok = (a.isna() & b.isna()) | (a.astype(str) == b.astype(str))
            ok = np.asarray(ok)
        bad = np.flatnonzero(~ok)
        assert bad.size == 0, f"column {c}: {bad.size} rows differ, e.g.\n{g.iloc[bad[:3]]}\n{w.iloc[bad[:3]]}"

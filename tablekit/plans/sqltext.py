"""Small helpers that spell exact arithmetic in the DuckDB text of the
reference SQL kept beside each job (used by the tests)."""


def avg6(col: str) -> str:
    """Mean of a two-decimal amount rounded half away from zero to 6 places,
    in exact integer arithmetic, as DECIMAL(22,6)."""
    s = f"CAST(sum(CAST({col} * 100 AS HUGEINT)) AS HUGEINT)"
    n = f"CAST(count({col}) AS HUGEINT)"
    q = f"sign({s}) * ((abs({s}) * 20000 + {n}) // (2 * {n}))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6))"

"""Colour-space conversions as SQL expressions.

The conversions are written once as SQL text so the same definition serves a
DataFrame (``F.expr``) and a persistable pipeline stage (``SQLTransformer``).
Scratch names are never used, because column names ignore case and a
temporary ``r`` would clash with the ``R`` channel.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# sRGB (D65) to CIE XYZ, and the D65 white point used to normalise X and Z.
RGB_TO_XYZ = (
    (0.412453, 0.357580, 0.180423),
    (0.212671, 0.715160, 0.072169),
    (0.019334, 0.119193, 0.950227),
)
WHITE_X = 0.95047
WHITE_Z = 1.08883
# sRGB companding threshold and the CIE LAB linear-segment constants.
SRGB_THRESHOLD = 0.04045
LAB_EPSILON = 0.008856
LAB_KAPPA = 7.787


def _d(x: float) -> str:
    """A double literal in Spark SQL (a bare 0.5 would be a DECIMAL)."""
    return f"{float(x)!r}D"


def _channel(col: str, input_bytes: bool) -> str:
    return f"(CAST(`{col}` AS DOUBLE) / {_d(255)})" if input_bytes else f"CAST(`{col}` AS DOUBLE)"


def _linear(c: str) -> str:
    return (
        f"(CASE WHEN {c} > {_d(SRGB_THRESHOLD)} THEN pow(({c} + {_d(0.055)}) / {_d(1.055)}, {_d(2.4)}) "
        f"ELSE {c} / {_d(12.92)} END)"
    )


def _f(t: str) -> str:
    return (
        f"(CASE WHEN {t} > {_d(LAB_EPSILON)} THEN pow({t}, {_d(1.0)} / {_d(3.0)}) "
        f"ELSE {_d(LAB_KAPPA)} * {t} + {_d(16.0)} / {_d(116.0)} END)"
    )


def lab_sql(r: str = "R", g: str = "G", b: str = "B", input_bytes: bool = True) -> dict[str, str]:
    """SQL expressions for labL, labA and labB from RGB channels."""
    lr, lg, lb = (_linear(_channel(c, input_bytes)) for c in (r, g, b))

    def dot(row, scale):
        m0, m1, m2 = (_d(v) for v in row)
        return f"(({m0} * {lr} + {m1} * {lg} + {m2} * {lb}) / {_d(scale)})"

    fx = _f(dot(RGB_TO_XYZ[0], WHITE_X))
    fy = _f(dot(RGB_TO_XYZ[1], 1.0))
    fz = _f(dot(RGB_TO_XYZ[2], WHITE_Z))
    return {
        "labL": f"({_d(116.0)} * {fy} - {_d(16.0)})",
        "labA": f"({_d(500.0)} * ({fx} - {fy}))",
        "labB": f"({_d(200.0)} * ({fy} - {fz}))",
    }


def hsv_sql(r: str = "R", g: str = "G", b: str = "B", input_bytes: bool = True) -> dict[str, str]:
    """SQL expressions for H, S and V in 0..1 from RGB channels."""
    cr, cg, cb = (_channel(c, input_bytes) for c in (r, g, b))
    v = f"greatest({cr}, {cg}, {cb})"
    d = f"({v} - least({cr}, {cg}, {cb}))"
    sixh = (
        f"(CASE WHEN {cr} > {cg} AND {cr} > {cb} THEN ({cg} - {cb}) / {d} "
        f"WHEN {cg} > {cb} THEN {_d(2)} + ({cb} - {cr}) / {d} "
        f"ELSE {_d(4)} + ({cr} - {cg}) / {d} END)"
    )
    h = (
        f"(CASE WHEN {d} = {_d(0)} THEN {_d(0)} "
        f"WHEN {sixh} < {_d(0)} THEN {sixh} / {_d(6)} + {_d(1)} ELSE {sixh} / {_d(6)} END)"
    )
    s = f"(CASE WHEN {d} = {_d(0)} THEN {_d(0)} ELSE {d} / {v} END)"
    return {"H": h, "S": s, "V": v}


def select_sql(exprs: dict[str, str]) -> str:
    """A ``SQLTransformer`` statement appending the given expressions."""
    cols = ", ".join(f"{sql} AS `{name}`" for name, sql in exprs.items())
    return f"SELECT *, {cols} FROM __THIS__"


def as_columns(exprs: dict[str, str]) -> dict[str, Column]:
    return {name: F.expr(sql) for name, sql in exprs.items()}


XYZ_TO_RGB = tuple(tuple(float(v) for v in row) for row in np.linalg.inv(np.array(RGB_TO_XYZ)))


def lab_to_rgb_bytes(lum: Column, a: Column, b: Column) -> dict[str, Column]:
    """The exact inverse of :func:`lab_sql`: 0-255 channels, clipped and rounded."""
    fy = (lum + F.lit(16.0)) / F.lit(116.0)
    fx = fy + a / F.lit(500.0)
    fz = fy - b / F.lit(200.0)

    def f_inv(t: Column) -> Column:
        cube = F.pow(t, F.lit(3.0))
        return F.when(cube > F.lit(LAB_EPSILON), cube).otherwise(
            (t - F.lit(16.0) / F.lit(116.0)) / F.lit(LAB_KAPPA)
        )

    xyz = (f_inv(fx) * F.lit(WHITE_X), f_inv(fy), f_inv(fz) * F.lit(WHITE_Z))
    out = {}
    for name, row in zip(("R", "G", "B"), XYZ_TO_RGB):
        lin = xyz[0] * F.lit(row[0]) + xyz[1] * F.lit(row[1]) + xyz[2] * F.lit(row[2])
        c = F.when(
            lin > F.lit(SRGB_THRESHOLD / 12.92),
            F.lit(1.055) * F.pow(lin, F.lit(1.0 / 2.4)) - F.lit(0.055),
        ).otherwise(lin * F.lit(12.92))
        clipped = F.least(F.greatest(c * F.lit(255.0), F.lit(0.0)), F.lit(255.0))
        out[name] = F.round(clipped).cast("int")
    return out

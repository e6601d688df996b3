"""Heart-rate and speed zone classification as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default heart-rate zone edges in bpm; zone i spans (edge i-1, edge i].
HR_EDGES = (0, 153, 173, 188, 195, 204)
# Default running speed zone edges in km/h; zone i spans [edge i-1, edge i).
SPEED_EDGES = (0.0, 13.0, 16.0, 19.0, 21.0, 30.0)
# Display labels of speed zones 1 to 5.
SPEED_LABELS = ("Z1 - Endurance", "Z2 - Marathon", "Z3 - Seuil", "Z4 - VMA", "Z5 - Max")
# zTRIMP weight of heart-rate zones 1 to 5.
ZONE_WEIGHTS = (1, 2, 3, 4, 5)
ZONES = (1, 2, 3, 4, 5)

EdgeList = Sequence[object]


def _lit(edge: object) -> Column:
    return edge if isinstance(edge, Column) else F.lit(edge)


def hr_zone(hr: Column, edges: EdgeList = HR_EDGES, include_lowest: bool = True) -> Column:
    """Zone 1-5 of a heart rate, closed on the right; NULL outside the edges.

    With ``include_lowest`` a value equal to the lowest edge is zone 1.
    ``edges`` may hold literals or columns (per-athlete edges).
    """
    e = [_lit(x) for x in edges]
    lowest_ok = (hr >= e[0]) if include_lowest else (hr > e[0])
    expr = F.when(hr.isNull() | ~lowest_ok, F.lit(None).cast("int"))
    for zone in ZONES:
        expr = expr.when(hr <= e[zone], F.lit(zone))
    return expr.otherwise(F.lit(None).cast("int"))


def speed_kmh(speed_ms: Column) -> Column:
    return speed_ms * F.lit(3.6)


def speed_zone(kmh: Column, edges: EdgeList = SPEED_EDGES) -> Column:
    """Zone 1-5 of a speed in km/h, closed on the left; NULL outside the edges."""
    e = [_lit(x) for x in edges]
    expr = F.when(kmh.isNull() | (kmh < e[0]), F.lit(None).cast("int"))
    for zone in ZONES:
        expr = expr.when(kmh < e[zone], F.lit(zone))
    return expr.otherwise(F.lit(None).cast("int"))


def speed_zone_label(zone: Column) -> Column:
    expr = F.when(zone.isNull(), F.lit(None).cast("string"))
    for number, label in zip(ZONES, SPEED_LABELS):
        expr = expr.when(zone == number, F.lit(label))
    return expr


def zone_count(zone: Column, number: int) -> Column:
    """1 when ``zone`` is ``number``, else 0: summed, the samples in that zone."""
    return F.when(zone == number, F.lit(1)).otherwise(F.lit(0))

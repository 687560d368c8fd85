"""The space-time cube used by the hot-cell analysis.

A pickup falls in cell (x, y, z) with x = floor(lon / 0.01), y = floor(lat / 0.01)
computed in double arithmetic (so 40.73 lands in 4072) and z its day of month.
The study grid is a fixed box of cells; its size N enters the Getis-Ord score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """Inclusive cell-index bounds of the study area and the cell edge in degrees."""

    min_x: int = -7450
    max_x: int = -7370
    min_y: int = 4050
    max_y: int = 4090
    min_z: int = 1
    max_z: int = 31
    cell_size: float = 0.01

    @property
    def cell_total(self) -> int:
        return ((self.max_x - self.min_x + 1) * (self.max_y - self.min_y + 1)
                * (self.max_z - self.min_z + 1))

    def contains(self, x: Column, y: Column, z: Column) -> Column:
        """True when the cell index lies inside the grid (NULL indices are outside)."""
        return F.coalesce(
            x.between(self.min_x, self.max_x) & y.between(self.min_y, self.max_y)
            & z.between(self.min_z, self.max_z), F.lit(False))

    def block_size(self, x: Column, y: Column, z: Column, count_self: bool = True) -> Column:
        """Number of grid cells within one step on every axis of (x, y, z).

        27, 18, 12 or 8 for a cell on the boundary in 0, 1, 2 or 3 axes; one
        less each when the cell itself is not counted.
        """
        def span(c: Column, lo: int, hi: int) -> Column:
            return F.least(c + 1, F.lit(hi)) - F.greatest(c - 1, F.lit(lo)) + 1

        total = (span(x, self.min_x, self.max_x) * span(y, self.min_y, self.max_y)
                 * span(z, self.min_z, self.max_z))
        return (total if count_self else total - 1).cast("int")


DEFAULT_GRID = Grid()


def cell_index(coord: Column, cell_size: float = 0.01) -> Column:
    """floor(coord / cell_size) in double arithmetic, as INT (NULL if out of range)."""
    return F.floor(coord.cast("double") / F.lit(float(cell_size))).try_cast("int")

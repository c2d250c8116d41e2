"""An exact or approximate k-nearest-neighbour join between two tables of feature vectors.

The vector space is partitioned into cells along the principal axes of the points, and the points
are split into slabs of bounded size. Queries stay in blocks on the executors and are searched
against one slab at a time. Each query keeps only its current top k and searches only the cells
within its k-th distance. Queries are not replicated per cell, so storage grows linearly with the
two tables. The exact join copies neither table: it reads the points in place and processes the
queries in batches (waves) of bounded size.

How much the exact join can prune depends on the data. If vectors are spread evenly over all
dimensions, few cells can be pruned and the cost approaches O(queries * points). The approximate
join uses small cells and probes only those within a fraction of the k-th distance found in the
query's own cell. That fraction is calibrated when the index is built, to achieve the target recall
at the current data size.
"""

from tillwatch.operators.neighbours.join import (
    NeighbourIndex,
    NeighbourSearch,
    row_per_neighbour,
)

__all__ = ["NeighbourIndex", "NeighbourSearch", "row_per_neighbour"]

"""Partition the feature space into cells whose distance from any vector is cheap to bound."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Relative tolerance for floating-point error when pruning a cell.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Cells:
    """``2 ** len(axes)`` cells, with one id bit per principal axis, set above that axis's median."""

    axes: np.ndarray
    medians: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int) -> "Cells":
        """Fit about ``n_cells`` cells. The sample affects cell balance, never exact results."""
        centred = sample - sample.mean(axis=0)
        principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors.T[::-1]
        axes = principal_axes[: max(round(math.log2(n_cells)), 1)].copy()
        return cls(axes, np.median(sample @ axes.T, axis=0))

    def _offsets(self, vectors: np.ndarray) -> np.ndarray:
        return np.einsum("ij,kj->ik", vectors, self.axes) - self.medians

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each vector."""
        return (self._offsets(vectors) > 0) @ (1 << np.arange(len(self.axes)))

    def gaps(self, vectors: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
        """Return the distance from each vector to the corresponding cell in ``cell_ids``.

        The axes are orthogonal, so the squared distance is the sum of the squared offsets along the
        axes whose median separates the vector from the cell.
        """
        differing_bits = (self.home(vectors) ^ cell_ids)[:, None] >> np.arange(
            len(self.axes)
        ) & 1
        return np.linalg.norm(self._offsets(vectors) * differing_bits, axis=1)

    def reaching(self, vectors: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function mapping a cell and per-vector radii to a mask of vectors in range."""
        offsets = self._offsets(vectors)
        tolerance = _TOLERANCE * (1 + np.linalg.norm(vectors, axis=1))
        offsets_by_axis = np.ascontiguousarray(offsets.T)
        squared_side_distances = np.square(
            [offsets_by_axis.clip(min=0), offsets_by_axis.clip(max=0)]
        )

        def is_within_radius(cell_id: int, radii: np.ndarray) -> np.ndarray:
            squared_distances = np.zeros(len(vectors))
            for bit in range(len(self.axes)):
                squared_distances += squared_side_distances[cell_id >> bit & 1, bit]
            return ~(squared_distances > np.square(radii + tolerance))

        return is_within_radius

    def nearby(self, vectors: np.ndarray, radii: np.ndarray) -> pa.ListArray:
        """List only the cells within each vector's radius, excluding the vector's own cell."""
        home_cells = self.home(vectors)
        is_within_radius = self.reaching(vectors)
        masks = [
            is_within_radius(cell_id, radii) & (home_cells != cell_id)
            for cell_id in range(1 << len(self.axes))
        ]
        return pa.array(map(np.flatnonzero, np.transpose(masks)), pa.list_(pa.int64()))

    def numbers(self) -> dict[str, float]:
        """Serialise the cells to a flat dict of numeric parameters."""
        planes = np.column_stack([self.medians, self.axes])
        plane_params = {
            f"plane.{i}.{j}": float(value) for (i, j), value in np.ndenumerate(planes)
        }
        return {
            "planes": planes.shape[0],
            "plane_size": planes.shape[1],
            **plane_params,
        }

    @classmethod
    def from_numbers(cls, params: Mapping[str, float]) -> "Cells":
        """Deserialise cells from the output of :meth:`numbers`."""
        shape = int(params["planes"]), int(params["plane_size"])
        planes = np.reshape(
            [params[f"plane.{i}.{j}"] for i, j in np.ndindex(shape)], shape
        )
        return cls(planes[:, 1:].copy(), planes[:, 0].copy())

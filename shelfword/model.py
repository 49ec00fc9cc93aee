"""The fitted clustering model, with all the state needed to assign a text to a cluster."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """A model of ``k`` centroids in ``buckets`` dimensions; its size doesn't depend on the data.

    ``idf`` holds the weight of each hash bucket, ``centres`` one row per cluster, and ``sizes`` the
    number of products in each cluster.
    """

    stop_words: tuple[str, ...]
    idf: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    def to_json(self) -> dict[str, Any]:
        return {
            "stop_words": list(self.stop_words),
            "idf": self.idf.tolist(),
            "centres": self.centres.tolist(),
            "sizes": self.sizes.tolist(),
        }

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> ClusterModel:
        arrays = (np.array(data[name], float) for name in ("idf", "centres", "sizes"))
        return cls(tuple(data["stop_words"]), *arrays)

"""Gaussian (2-stable) LSH tables (Datar et al., 2004) with query-directed multi-probing (Lv et al., 2007).

The tables find approximate nearest neighbours by Euclidean distance. For maximum inner product search, vectors are
divided by the maximum norm and augmented with one component that gives them unit length, and queries are normalised
(Neyshabur and Srebro, 2015).
"""

from dataclasses import dataclass, replace

import numpy as np

from supplylake.llm import arrays
from supplylake.llm.vectors import normalise_rows

PERTURBATIONS = np.array([-1, 0, 1])
# With this scale factor, the logistic function approximates the standard normal CDF to within 0.01.
PROBIT_TO_LOGIT_SCALE = 1.702


@dataclass(frozen=True)
class HashTables:
    """Locality-sensitive hash tables that bucket vectors by quantising random projections.

    Attributes:
        projections: Gaussian projection vectors, indexed by (table, hash, component) and divided by ``slot_width``.
        shifts: random quantisation offsets, indexed by (table, hash).
        greatest_norm: maximum norm of the indexed vectors.
        closeness: expected cosine similarity between a query and its neighbours in the augmented space.
        probes: number of buckets a query probes in each table.
    """

    projections: np.ndarray
    shifts: np.ndarray
    slot_width: float
    greatest_norm: float
    closeness: float = 0.5
    probes: int = 1

    @classmethod
    def draw(
        cls,
        n_tables: int,
        n_hashes: int,
        width: int,
        slot_width: float,
        max_norm: float,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        projections = rng.standard_normal((n_tables, n_hashes, width + 1)) / slot_width
        return cls(projections, rng.random((n_tables, n_hashes)), slot_width, max_norm)

    @property
    def tables(self) -> int:
        return self.projections.shape[0]

    @property
    def hashes(self) -> int:
        return self.projections.shape[1]

    @property
    def width(self) -> int:
        return self.projections.shape[2] - 1

    def shortened(self, n_hashes: int) -> "HashTables":
        return replace(
            self,
            projections=self.projections[:, :n_hashes],
            shifts=self.shifts[:, :n_hashes],
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each indexed vector in each table."""
        scaled = vectors / self.greatest_norm
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )
        slots = np.floor(self._coordinates(augmented)).astype(np.int64)
        return self._numbered((slots * self._factors()).sum(axis=2)[:, :, None])[
            :, :, 0
        ]

    def probed_buckets(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each query and table, ordered by probability of containing a neighbour.

        A bucket's probability is the product of its slot probabilities, so the top ``probes`` buckets always extend
        the top ``probes`` prefixes. A beam search therefore keeps only those prefixes from one hash to the next.
        """
        coordinates = self._coordinates(
            np.column_stack([normalise_rows(queries), np.zeros(len(queries))])
        )
        slots = np.floor(coordinates).astype(np.int64)[..., None] + PERTURBATIONS
        means = (self.shifts + self.closeness * (coordinates - self.shifts))[..., None]
        slope = (
            PROBIT_TO_LOGIT_SCALE / 2 * self.slot_width / np.sqrt(1 - self.closeness**2)
        )
        slot_probs = (
            np.tanh((slots + 1 - means) * slope) - np.tanh((slots - means) * slope)
        ) / 2
        neg_log_probs = -np.log(np.maximum(slot_probs, 1e-30)).astype(np.float32)

        shape = (len(queries), self.tables, -1)
        codes = np.zeros((*shape[:2], 1), np.int64)
        costs = np.zeros((*shape[:2], 1), np.float32)
        for hash_index, multiplier in enumerate(self._factors()):
            codes = (
                codes[:, :, None] + slots[:, :, hash_index, :, None] * multiplier
            ).reshape(shape)
            costs = (
                costs[:, :, None] + neg_log_probs[:, :, hash_index, :, None]
            ).reshape(shape)
            top_indices = np.argsort(costs, axis=2, kind="stable")[:, :, : self.probes]
            codes = np.take_along_axis(codes, top_indices, 2)
            costs = np.take_along_axis(costs, top_indices, 2)
        return self._numbered(codes)

    def tuned(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        neighbours: np.ndarray,
        recall: float,
    ) -> "HashTables":
        """Return tables with the most hashes, then the fewest probes, that reach ``recall`` on ground-truth neighbours.

        ``query_idx`` maps each neighbour to its query. The current hash and probe counts are the upper bounds. With
        zero hashes each table has a single bucket, so any target recall is achievable.
        """
        cosines = (
            normalise_rows(queries)[query_idx] * neighbours / self.greatest_norm
        ).sum(axis=1)
        calibrated = replace(
            self, closeness=float(np.clip(np.quantile(cosines, 0.25), 0.05, 0.999))
        )
        best = replace(calibrated.shortened(0), probes=1)
        low = 1
        high = self.hashes
        while low <= high:
            trial = calibrated.shortened((low + high) // 2)
            hits = (
                trial.probed_buckets(queries)[query_idx]
                == trial.buckets(neighbours)[:, :, None]
            ).any(axis=1)
            recall_by_probes = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
            if recall_by_probes[-1] >= recall:
                best = replace(
                    trial, probes=int(np.argmax(recall_by_probes >= recall)) + 1
                )
                low = trial.hashes + 1
            else:
                high = trial.hashes - 1
        return best

    def _coordinates(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.projections, (1, 2)) + self.shifts

    def _factors(self) -> np.ndarray:
        return arrays.hash_integers(np.arange(self.hashes)).view(np.int64)

    def _numbered(self, codes: np.ndarray) -> np.ndarray:
        """Map hash codes to uniformly distributed bucket ids, where ``bucket_id % tables`` is the table index."""
        return (arrays.hash_integers(codes) >> 16).astype(
            np.int64
        ) * self.tables + np.arange(self.tables)[:, None]

"""Top level of the dual cover tree search, which prunes node pairs before any vectors are shuffled.

The leaves of a cover tree built on a small data sample partition all query and data vectors into regions. Spark
computes each region's covering radius, and the sample gives a lower bound on each query's k-th best score. A data
region is sent only to query regions whose minimum lower bound it could reach. A poor sample increases the work but
never causes a missed neighbour.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import padded
from patronage.llm.cover_tree import NO_SCORE, Balls, CoverTree, inner_products
from patronage.operators.frames import create_local_dataframe
from patronage.scratch import materialize_as_parquet

# The sample is capped by both row count and fraction. There are never more regions than sampled vectors.
MAX_SAMPLE = 2048
MAX_SAMPLE_SHARE = 0.125
SAMPLE_PER_REGION = 32
VECTORS_PER_BATCH = 1024
REGION_ASSIGNMENT_SCHEMA = "vec_id long, vector array<long>, region long, distance double, length double, assured long"
ROUTE_SCHEMA = "region long, start long, size long, partners array<array<long>>"


class Landmarks:
    """A sample of the `num_rows` rows in `data`, with region `centres` in the leaf order of its cover tree."""

    def __init__(self, data: DataFrame, num_rows: int, dim: int):
        sample = data.sample(
            min(MAX_SAMPLE / max(num_rows, 1), MAX_SAMPLE_SHARE), seed=0
        ).toArrow()[:MAX_SAMPLE]
        self.ids = sample["vec_id"].to_numpy()
        self.vectors = padded(sample["vector"], dim)
        self.centres = np.zeros((1, dim))
        self.longest = 0.0
        if len(sample):
            tree = CoverTree(self.ids, self.vectors, SAMPLE_PER_REGION)
            leaves = np.flatnonzero(tree.children == 0)
            self.centres = tree.centre[leaves[np.argsort(tree.start[leaves])]]
            self.longest = tree.longest[0]

    def locate(self, rows: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Add each vector's nearest centre and k-th best score against the sample. Scoring is skipped if `k` is 0."""
        vectors = padded(rows["vector"], self.centres.shape[1])
        region = (
            2.0 * vectors @ self.centres.T - (self.centres**2).sum(axis=1)
        ).argmax(axis=1)
        distances = np.linalg.norm(vectors - self.centres[region], axis=1)
        norms = np.linalg.norm(vectors, axis=1)
        lower_bounds = np.full(len(rows), NO_SCORE)
        if 0 < k <= len(self.ids):
            scores = inner_products(vectors, self.vectors, norms.max() * self.longest)
            scores[rows["vec_id"].to_numpy()[:, None] == self.ids] = NO_SCORE
            lower_bounds = np.partition(scores, -k, axis=1)[:, -k]
        assignment_cols = {
            "region": region,
            "distance": distances,
            "length": norms,
            "assured": lower_bounds,
        }
        return pa.record_batch(
            {"vec_id": rows["vec_id"], "vector": rows["vector"], **assignment_cols}
        )


class Regions(Balls):
    """Query or data vectors grouped by region and partitioned into `num_blocks` blocks of roughly equal size.

    Small adjacent regions share a block. Large regions are spread across several blocks by id hash, so duplicates
    of one vector cannot overload a single task.
    """

    def __init__(
        self, rows: DataFrame, landmarks: Landmarks, num_blocks: int, k: int = 0
    ):
        def assign_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), VECTORS_PER_BATCH):
                    yield landmarks.locate(batch[start : start + VECTORS_PER_BATCH], k)

        self.rows = materialize_as_parquet(
            rows.mapInArrow(assign_regions, REGION_ASSIGNMENT_SCHEMA)
        )
        super().__init__(landmarks.centres, *np.zeros((2, len(landmarks.centres))))
        self.size, self.assured = np.zeros((2, len(landmarks.centres)), np.int64)
        region_stats = self.rows.groupBy("region").agg(
            F.count("*"), F.max("distance"), F.max("length"), F.min("assured")
        )
        for region, *stats in region_stats.collect():
            (
                self.size[region],
                self.radius[region],
                self.longest[region],
                self.assured[region],
            ) = stats
        self.start, self.block_rows = np.cumsum(self.size) - self.size, max(
            math.ceil(self.size.sum() / num_blocks), 1
        )

    def unpruned(self, data_regions: "Regions") -> np.ndarray:
        """Return a boolean mask of the (query region, data region) pairs that could contain a neighbour."""
        candidate_mask = [
            self.score_bounds(region, data_regions, slice(None)) >= lower_bound
            for region, lower_bound in enumerate(self.assured)
        ]
        return np.array(candidate_mask) & np.outer(self.size > 0, data_regions.size > 0)

    def dealt(
        self,
        other: "Regions",
        candidate_mask: np.ndarray,
        block_col: str,
        other_block_col: str,
    ) -> DataFrame:
        """Assign each vector a block and replicate it per block of `other` paired with it by `candidate_mask`."""
        routes = [
            (
                region,
                self.start.item(region),
                self.size.item(region),
                other._block_runs(candidate_mask[region]),
            )
            for region in np.flatnonzero(candidate_mask.any(axis=1)).tolist()
        ]
        routed = self.rows.join(
            F.broadcast(
                create_local_dataframe(self.rows.sparkSession, routes, ROUTE_SCHEMA)
            ),
            "region",
        )
        position = F.col("start") + F.pmod(F.xxhash64("vec_id"), "size")
        other_blocks = F.flatten(
            F.transform("partners", lambda bounds: F.sequence(bounds[0], bounds[1]))
        )
        block = F.call_function("div", position, F.lit(self.block_rows))
        return routed.select(
            block.alias(block_col),
            F.explode(other_blocks).alias(other_block_col),
            "vec_id",
            "vector",
        )

    def _block_runs(self, region_mask: np.ndarray) -> list[list[int]]:
        """Return the selected regions' blocks, merged into disjoint inclusive [first, last] ranges."""
        first = self.start[region_mask] // self.block_rows
        last = (self.start + self.size - 1)[region_mask] // self.block_rows
        gaps = first[1:] > last[:-1] + 1
        return np.column_stack(
            [first[np.append(True, gaps)], last[np.append(gaps, True)]]
        ).tolist()

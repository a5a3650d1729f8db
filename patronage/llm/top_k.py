"""Exact top-k search by integer inner product.

Queries and data are partitioned into blocks of bounded size, and `regions` prunes block pairs that cannot contain
a neighbour. Each remaining pair is searched with two cover trees, and the results are merged into a global top-k.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.arrays import padded
from patronage.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from patronage.llm.regions import Landmarks, Regions
from patronage.scratch import materialize_as_parquet

# Approximate limit on the number of vector components per block (32 MiB).
MAX_BLOCK_COMPONENTS = 1 << 22
BLOCK_PAIR_KEY = ("query_block", "data_block")


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component to `floor(scale * x)`, clamped to the long range. Non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    max_block_components: int = MAX_BLOCK_COMPONENTS,
) -> DataFrame:
    """Find the `k` rows of `data` with the highest inner product for each query.

    Both inputs need `vec_id` and an integer array `vector`. Returns `query_id`, `rank`, `vec_id` and `score`.

    A query never matches its own id, and ties go to the smaller id. If there are fewer than `k` candidates, all are
    returned (possibly none). Shorter vectors are zero-padded. Rows with a null id, vector or component are dropped.
    Rows are deduplicated by id, keeping the lexicographically greatest vector. Scores are exact for vectors of any
    length, but saturate at the limits of the long range.
    """

    def search_block_pair(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(data_block):
            return pa.table(
                {
                    name: pa.array([], pa.int64())
                    for name in ("query_id", "vec_id", "score")
                }
            )
        blocks = query_block, data_block
        dim = max(
            pc.max(pc.list_value_length(block["vector"])).as_py() for block in blocks
        )
        trees = (
            CoverTree(block["vec_id"].to_numpy(), padded(block["vector"], dim))
            for block in blocks
        )
        result = DualTreeSearch(*trees, k)
        hits = np.nonzero(result.scores != NO_SCORE)
        query_ids = result.queries.ids[hits[0]]
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": result.neighbours[hits],
                "score": result.scores[hits],
            }
        )

    queries, data = build_block_pairs(queries, data, k, max_block_components)
    block_pairs = queries.groupBy(*BLOCK_PAIR_KEY).cogroup(
        data.groupBy(*BLOCK_PAIR_KEY)
    )
    candidates = block_pairs.applyInArrow(
        search_block_pair, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def build_block_pairs(
    queries: DataFrame, data: DataFrame, k: int, max_block_components: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate each query and data row to every (`query_block`, `data_block`) pair in which it must be searched."""
    parallelism = data.sparkSession.sparkContext.defaultParallelism
    queries, data = _prepare_vectors(queries), _prepare_vectors(data)
    (n_queries, query_dim), (n_data, data_dim) = (
        df.agg(F.count("*"), F.max("width")).first() for df in (queries, data)
    )
    dim = max(query_dim or 1, data_dim or 1)
    rows_per_block = max(max_block_components // dim, 1)
    n_query_blocks = max(math.ceil(n_queries / rows_per_block), 1)
    n_data_blocks = max(
        math.ceil(n_data / rows_per_block), math.ceil(parallelism / n_query_blocks)
    )

    landmarks = Landmarks(data, n_data, dim)
    query_regions = Regions(queries, landmarks, n_query_blocks, k)
    data_regions = Regions(data, landmarks, n_data_blocks)
    pair_mask = query_regions.unpruned(data_regions)
    # The search is far more expensive than the blocks' byte size suggests, so their partitions must not be coalesced.
    search_fraction = (
        (query_regions.size / max(n_queries, 1))
        @ pair_mask
        @ (data_regions.size / max(n_data, 1))
    )
    n_partitions = 2 * max(
        round(search_fraction * n_query_blocks * n_data_blocks), parallelism
    )
    return (
        query_regions.dealt(data_regions, pair_mask, *BLOCK_PAIR_KEY).repartition(
            n_partitions, *BLOCK_PAIR_KEY
        ),
        data_regions.dealt(
            query_regions, pair_mask.T, *reversed(BLOCK_PAIR_KEY)
        ).repartition(n_partitions, *BLOCK_PAIR_KEY),
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    valid_rows = df.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    deduplicated = valid_rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return materialize_as_parquet(deduplicated.withColumn("width", F.size("vector")))

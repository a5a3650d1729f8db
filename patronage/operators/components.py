"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the minimum node in its neighbourhood and contracts the graph to the edges between
these groups, until no edges remain. The first iterations use natural node order, which immediately collapses the common
case of many nodes linked to their minimum node. Each later iteration orders nodes by a newly seeded hash, so even a
long chain converges in a logarithmic number of progressively cheaper iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import null_safe_join
from patronage.scratch import materialize_as_parquet

EDGE_COLUMNS = ("a", "b")
NATURAL_ORDER_ITERATIONS = 3


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node connected to another by the undirected edges `(a, b)`.

    Each component is identified by one of its node IDs.
    """
    edges_df = _simplify_edges(edges_df)
    contractions = []
    while not edges_df.isEmpty():
        mapping_df = materialize_as_parquet(
            _build_contraction_mapping(edges_df, len(contractions))
        )
        contractions.append(mapping_df)
        for endpoint in EDGE_COLUMNS:
            edges_df = (
                null_safe_join(edges_df, mapping_df.toDF(endpoint, "group"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("group", endpoint)
            )
        edges_df = _simplify_edges(edges_df)

    # Resolve the contractions in reverse order to keep all but the final join small.
    components_df = (contractions.pop() if contractions else edges_df).toDF(
        "node", "component"
    )
    for mapping_df in reversed(contractions):
        resolved_df = null_safe_join(
            mapping_df, components_df.toDF("group", "component"), ["group"], "left"
        )
        components_df = resolved_df.select(
            "node", F.coalesce("component", "group").alias("component")
        )
    return components_df


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops, deduplicate the undirected edges and materialize the result."""
    normalized_df = edges_df.filter(F.col("a") != F.col("b")).select(
        F.least(*EDGE_COLUMNS), F.greatest(*EDGE_COLUMNS)
    )
    return materialize_as_parquet(normalized_df.toDF(*EDGE_COLUMNS).distinct())


def _build_contraction_mapping(edges_df: DataFrame, iteration: int) -> DataFrame:
    nodes = F.explode(F.array(*EDGE_COLUMNS)).alias("node")
    if iteration < NATURAL_ORDER_ITERATIONS:
        return (
            edges_df.select(nodes, "a").groupBy("node").agg(F.min("a").alias("group"))
        )
    hashed_endpoints = (
        F.struct(
            F.xxhash64(F.lit(iteration), endpoint).alias("hash"),
            F.col(endpoint).alias("id"),
        )
        for endpoint in EDGE_COLUMNS
    )
    candidates_df = edges_df.select(nodes, F.least(*hashed_endpoints).alias("offer"))
    return candidates_df.groupBy("node").agg(F.min("offer")["id"].alias("group"))

"""Near-duplicate detection for embeddings, using product quantisation and exact cosine reranking.

1. Identical vectors are deduplicated into one row with a copy count.
2. One index per dimension (see :mod:`leadline.llm.vector_index`) selects the candidates in each
   inverted list. It emits vectors rather than pairs, so dense clusters cannot blow up its output.
3. Only the candidate vectors are fetched and compared by exact cosine similarity.
4. Link counts within a clique are derived from its size (see :mod:`leadline.llm.cliques`).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, size

from leadline.llm.corpus import deduplicate_by_key, staged
from leadline.llm.tiles import compare_in_tiles, spanning_forest
from leadline.llm.vector_index import (
    VectorIndex,
    find_candidate_offsets,
    to_unit_vectors,
)
from leadline.operators.components import connected_components
from leadline.operators.lookup import lookup_join
from leadline.operators.records import union

BLOCK_VECTORS = 2**10
COSINE_ROUNDING = 1e-15

# The NaN check evaluates to null if a component is null, so it rejects those vectors too.
USABLE = """id IS NOT NULL AND NOT array_contains(vector, float('NaN'))
    AND greatest(array_max(vector), -array_min(vector)) < double('Infinity')
    AND (array_max(vector) > 0 OR array_min(vector) < 0)"""

# 128-bit vector hash, used as the join key to propagate results to exact duplicates.
DIGEST = {
    "head": "xxhash64(size(vector), vector)",
    "tail": "xxhash64(vector, id IS NULL)",
}
LINKED = pa.schema({"id": pa.int64(), "root": pa.int64(), "n_links": pa.int64()})


def find_embedding_duplicates(
    embeddings: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.99,
    sample_size: int = 20_000,
) -> DataFrame:
    """Link rows whose ``embedding`` similarity is at least ``cosine``, and cluster them.

    For each ``vec_id``, returns its number of direct links (``n_links``), the minimum id in its
    connected component (``component_id``), and whether it has that id (``kept``). Each index is
    trained on at most ``sample_size`` vectors of one dimension and covers all n vectors of that
    dimension, in sqrt(n) inverted lists if the sample allows. ``recall`` is the target for pairs
    exactly at the threshold, and closer pairs have higher recall; see :func:`measure_recall` to
    evaluate it. Vectors of a dimension other than the most common are compared by brute force if
    they fit in one block.

    Vectors that are null, zero, or have a null or non-finite component are never linked, nor are
    vectors of different dimensions. Duplicate ids are reduced to the row with the greatest vector.
    A row with a null id has no links and no component, and is kept. Other columns are ignored.
    """
    if not -1 <= cosine <= 1:
        raise ValueError("cosine must be between -1 and 1")
    rows = _prepare_vectors(embeddings)
    distinct_df = _deduplicate_vectors(rows)
    links_df = _search_neighbours(distinct_df, cosine, recall, sample_size)
    components_df = connected_components(links_df.selectExpr("id AS a", "root AS b"))
    partial_stats_df = union(
        distinct_df.selectExpr(
            "id", *DIGEST, "copies - 1 AS n_links", "id AS group_id"
        ),
        links_df.select("id", "n_links"),
        components_df.selectExpr("node AS id", "group_id"),
    )
    vector_stats_df = partial_stats_df.groupBy("id").agg(
        *(F.max(name).alias(name) for name in DIGEST),
        F.sum("n_links").alias("n_links"),
        F.min("group_id").alias("group_id"),
    )
    digests_df = _with_digest(rows).drop("vector")
    return (
        lookup_join(
            digests_df, vector_stats_df.drop("id"), list(DIGEST), "left", spread_by="id"
        )
        .selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(group_id, id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def measure_recall(
    embeddings: DataFrame, result: DataFrame, cosine: float = 0.95, every: int = 100
) -> float:
    """Estimate the link recall of a ``result`` from :func:`find_embedding_duplicates`.

    Vectors whose id is divisible by ``every`` are compared with all others by brute force, in
    blocks, to get the ground truth. Returns 1 if they have no true links.
    """
    rows = (
        _prepare_vectors(embeddings)
        .filter(USABLE)
        .selectExpr("*", "size(vector) AS group", "1 AS load")
    )
    queries = rows.filter(col("id") % every == 0)
    sides_df = queries.selectExpr("*", "true AS is_left").union(
        rows.selectExpr("*", "false")
    )

    def count_links(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.Table:
        is_match = (
            to_unit_vectors(left["vector"]) @ to_unit_vectors(right["vector"]).T
            >= cosine
        )
        is_match &= left["id"].to_numpy()[:, None] != right["id"].to_numpy()
        return pa.table({"n_links": [is_match.sum()]})

    expected_df = compare_in_tiles(
        sides_df, BLOCK_VECTORS, count_links, pa.schema([LINKED.field(2)])
    )
    actual_df = result.join(queries.selectExpr("id AS vec_id"), "vec_id")
    n_found, n_expected = (
        df.agg(F.sum("n_links")).first()[0] for df in (actual_df, expected_df)
    )
    return n_found / n_expected if n_expected else 1.0


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    return deduplicate_by_key(rows, "id", "vector")


def _with_digest(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: expr(digest) for name, digest in DIGEST.items()})


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Return each distinct valid vector with its minimum id and number of ``copies``."""
    grouped = rows.filter(USABLE).groupBy("vector")
    distinct_df = grouped.agg(F.min("id").alias("id"), count("*").alias("copies"))
    return staged(_with_digest(distinct_df).withColumn("width", size("vector")))


def _search_neighbours(
    distinct_df: DataFrame, cosine: float, recall: float, sample_size: int
) -> DataFrame:
    """Return each vector's link count and local component ``root`` per tile or clique."""
    counts = dict(sorted(distinct_df.groupBy("width").count().collect()))
    most_common_dim = max(counts, key=counts.get, default=None)
    indexed_dims = [
        dim for dim in counts if dim == most_common_dim or counts[dim] > BLOCK_VECTORS
    ]

    unindexed_df = distinct_df.filter(~col("width").isin(indexed_dims))
    candidate_dfs = [
        unindexed_df.selectExpr(
            "id", "0L AS list", "explode(array(true, false)) AS is_left"
        )
    ]
    clique_link_dfs = []
    for dim in indexed_dims:
        vectors_df = distinct_df.filter(col("width") == dim).select(
            "id", "vector", "copies"
        )
        index = VectorIndex.fit(vectors_df, counts[dim], cosine, recall, sample_size)
        entries = index.entries(vectors_df)
        candidate_dfs.append(index.candidates(entries))
        clique_link_dfs.append(_links_within_cliques(entries))
    return staged(
        union(_rerank(union(*candidate_dfs), distinct_df, cosine), *clique_link_dfs)
    )


def _links_within_cliques(entries: DataFrame) -> DataFrame:
    """Count each member's links to the rest of its clique. The sample bounds the clique count."""
    members_df = entries.filter("list < 0")
    cliques_df = members_df.groupBy("list").agg(
        F.min("id").alias("root"), F.sum("copies").alias("total")
    )
    joined_df = members_df.join(broadcast(cliques_df), "list")
    return joined_df.selectExpr("id", "root", "total - copies AS n_links")


def _rerank(
    candidates_df: DataFrame, distinct_df: DataFrame, cosine: float
) -> DataFrame:
    """Fetch each candidate's vector once, and compare both sides of each inverted list exactly."""
    postings_df = candidates_df.groupBy("id").agg(
        expr("collect_set(struct(list, is_left)) AS places")
    )
    vectors_df = staged(distinct_df.drop(*DIGEST).join(postings_df, "id"))
    sides_df = vectors_df.selectExpr("*", "inline(places)").selectExpr(
        "id",
        "vector",
        "copies",
        "is_left",
        "shiftleft(list, 32) + width AS group",
        "1 AS load",
    )
    compare = partial(_find_exact_links, cosine)
    return compare_in_tiles(sides_df, BLOCK_VECTORS, compare, LINKED, few_groups=True)


def _find_exact_links(
    cosine: float, queries: pa.RecordBatch, indexed: pa.RecordBatch
) -> pa.Table:
    """Return the id, component root and link count of each linked vector in one tile."""
    indexed = indexed.sort_by("id")
    cosines = to_unit_vectors(queries["vector"]) @ to_unit_vectors(indexed["vector"]).T
    is_candidate = (
        np.arange(len(indexed)) >= find_candidate_offsets(queries, indexed)[:, None]
    )
    i, j = np.nonzero(is_candidate & (cosines >= cosine - COSINE_ROUNDING))

    endpoints = queries["id"].to_numpy()[i], indexed["id"].to_numpy()[j]
    nodes, roots = spanning_forest(*endpoints)
    neighbour_copies = np.concatenate(
        [indexed["copies"].to_numpy()[j], queries["copies"].to_numpy()[i]]
    )
    n_links = np.bincount(
        np.searchsorted(nodes, np.concatenate(endpoints)), neighbour_copies
    )
    return pa.table([nodes, roots, n_links.astype(np.int64)], schema=LINKED)

"""Near-duplicate clustering using DartMinHash LSH banding and exact similarity verification.

Documents whose signatures match in a band share a *bucket* and become candidates. Buckets can be
arbitrarily large, so candidate pairs are never materialized. They are resolved in two passes:

1. Each candidate is compared with one leader, the most central document in its buckets. This
   merges most of a group of near duplicates into one cluster, at a cost linear in its size.
2. Buckets that still span several clusters are compared exhaustively in tiles, skipping pairs
   within their largest cluster. No match between two candidates is lost.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from leadline.llm.arrays import to_list_array
from leadline.llm.corpus import filter_by_ids, deduplicate_by_key, sanitize_text, staged
from leadline.llm.dart_minhash import (
    compute_band_keys,
    build_shingle_sets,
    pairwise_weighted_jaccard,
)
from leadline.llm.texts import iter_chunks
from leadline.llm.tiles import compare_in_tiles, spanning_forest
from leadline.operators.components import connected_components
from leadline.operators.dedup import first_by_key
from leadline.operators.lookup import lookup_join

LINKS = pa.schema({"a": pa.int64(), "b": pa.int64()})

# Fixed DartMinHash cost per document, regardless of length, in equivalent bytes of text.
DOCUMENT_BYTES = 2**11
SKETCH_SLAB_BYTES = 2**16

BLOCK_BYTES = 2**20
BLOCK_DOCUMENTS = 2**7
ROUNDING = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts with similarity ``s`` are missed as candidates with probability
    ``(1 - s ** band_size) ** bands``, which is 6 in 100,000 at the default threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6

    def sketch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replace each text with its LSH bucket keys."""
        shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
        band_keys = compute_band_keys(shingle_sets, self.bands, self.band_size)
        buckets = to_list_array(band_keys.ravel(), np.full(len(band_keys), self.bands))
        return batch.drop_columns("text").append_column("buckets", buckets)

    def links(self, left: pa.RecordBatch, right: pa.RecordBatch) -> pa.Table:
        """Return a minimal set of edges connecting all near duplicates between two blocks.

        If the right block holds a single leader, each edge goes from a follower ``a`` to that
        leader ``b``.
        """
        shingle_sets = (
            build_shingle_sets(side["text"], self.shingle_words)
            for side in (left, right)
        )
        rows, columns = np.nonzero(
            pairwise_weighted_jaccard(*shingle_sets) >= self.threshold - ROUNDING
        )
        a = left["id"].to_numpy()[rows]
        b = right["id"].to_numpy()[columns]
        return pa.table(
            list((a, b) if len(right) == 1 else spanning_forest(a, b)), schema=LINKS
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id`` and ``kept`` for each document.

    Two documents match if the weighted Jaccard similarity of their word shingles meets the
    threshold (see :func:`~leadline.llm.dart_minhash.build_shingle_sets`). A cluster is a connected
    component of matches. Its ``class_id`` is its smallest ``doc_id``, and only that document is kept.

    Null, empty and blank texts form a single cluster. Rows are deduplicated by id, keeping the
    lexicographically greatest text. Rows with a null id get a null ``class_id`` and are kept. Other
    columns are ignored, and empty input returns no rows.
    """
    deduped = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    texts = deduped.filter("doc_id IS NOT NULL").select(
        col("doc_id").alias("id"), sanitize_text().alias("text")
    )
    sketches = staged(
        texts.withColumn("digest", unhex(sha2("text", 256))).mapInArrow(
            lambda batches: map(
                config.sketch, iter_chunks(batches, SKETCH_SLAB_BYTES, DOCUMENT_BYTES)
            ),
            "id long, digest binary, buckets array<long>",
        )
    )
    members = staged(_find_bucket_members(first_by_key(sketches, ["digest"], ["id"])))
    candidates = staged(
        filter_by_ids(texts, staged(members.select("id").distinct()), "semi")
    )
    cost_bytes = greatest(octet_length("text"), lit(BLOCK_BYTES // BLOCK_DOCUMENTS))

    def verify_candidates(groups: DataFrame) -> DataFrame:
        with_texts = staged(
            groups.join(candidates, "id").withColumn("load", cost_bytes)
        )
        return staged(compare_in_tiles(with_texts, BLOCK_BYTES, config.links, LINKS))

    leader_edges = verify_candidates(_group_by_leader(members))
    remaining_edges = verify_candidates(
        _group_unresolved_candidates(members, leader_edges.toDF("id", "class_id"))
    )
    clusters = connected_components(leader_edges.union(remaining_edges))

    canonical_ids = sketches.groupBy("digest").agg(F.min("id").alias("node"))
    cluster_by_digest = canonical_ids.join(clusters, "node", "left").selectExpr(
        "digest", "coalesce(group_id, node) AS class_id"
    )
    assignments = lookup_join(
        sketches.drop("buckets"), cluster_by_digest, ["digest"], spread_by="id"
    )
    return assignments.selectExpr(
        "id AS doc_id", "class_id", "id = class_id AS kept"
    ).union(
        deduped.filter("doc_id IS NULL").selectExpr(
            "doc_id", "doc_id AS class_id", "true AS kept"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by :func:`cluster_near_duplicates`, with all their columns."""
    duplicate_ids = (
        cluster_near_duplicates(docs, config).filter("NOT kept").select("doc_id")
    )
    return filter_by_ids(
        deduplicate_by_key(docs, "doc_id", "text"), staged(duplicate_ids), "anti"
    )


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets. ``pull`` sums those buckets' sizes per document."""
    entries = staged(sketches.drop("digest")).selectExpr(
        "id", "explode(buckets) AS bucket"
    )
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    members = lookup_join(entries, shared_buckets, ["bucket"], spread_by="id")
    centrality = F.sum("count").over(Window.partitionBy("id"))
    return members.select("bucket", "id", centrality.alias("pull"))


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Group candidates (left side) by the most central document in their buckets (right side)."""
    leaders = members.groupBy("bucket").agg(F.max(struct("pull", "id")).alias("leader"))
    followers = (
        lookup_join(members, leaders, ["bucket"], spread_by="id")
        .groupBy("id")
        .agg(F.max("leader")["id"].alias("group"))
        .filter("id != group")
    )
    group_members = followers.selectExpr(
        "group", "explode(array(id, group)) AS id"
    ).distinct()
    return group_members.selectExpr("*", "id != group AS is_left")


def _group_unresolved_candidates(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Build comparison groups covering every candidate pair not yet in the same cluster.

    Buckets with the same largest cluster are merged, so near duplicates are compared once rather
    than once per band. All members go on the right side, and those outside the largest cluster also
    go on the left.
    """
    cluster_sizes = clusters.groupBy("class_id").count()
    clustered_members = staged(
        members.join(
            lookup_join(clusters, cluster_sizes, ["class_id"], spread_by="id"),
            "id",
            "left",
        )
        .withColumn("class_id", coalesce("class_id", "id"))
        .drop("pull")
    )
    bucket_stats = clustered_members.groupBy("bucket").agg(
        expr("max(struct(count, class_id)).class_id AS group"),
        expr("min(class_id) != max(class_id) AS mixed"),
    )
    return (
        lookup_join(
            clustered_members, bucket_stats.filter("mixed"), ["bucket"], spread_by="id"
        )
        .selectExpr("group", "id", "class_id != group AS outside")
        .distinct()
        .selectExpr(
            "group", "id", "explode(array_distinct(array(false, outside))) AS is_left"
        )
    )

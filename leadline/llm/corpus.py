"""DataFrame helpers shared by the operators that process document tables."""

from collections.abc import Callable, Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from leadline.operators.dedup import latest_by_key
from leadline.operators.lookup import MAX_BROADCAST_KEYS
from leadline.session import SHUFFLE_PARTITIONS, materialize_as_table

TICKETS = 2**48

# Above the partition cap, the overhead of tracking shuffle blocks exceeds the cost of larger tasks.
FILE_BYTES_PER_PARTITION = 2**26
MAX_PARTITIONS = 2**17

STAGING_SETTINGS = {
    # Otherwise shuffle files remain until garbage collection, and disk usage grows with each step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes at a time, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**23),
}


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def pack_row(rows: DataFrame) -> Column:
    """Pack all columns into one struct to avoid name collisions with an operator's own columns."""
    return struct(*(col("`" + name.replace("`", "``") + "`") for name in rows.columns))


def unpack_row(rows: DataFrame, struct_col: str, *extra_cols: str) -> DataFrame:
    """Undo :func:`pack_row`. ``extra_cols`` are appended, or replace columns of the same name."""
    row = col(struct_col)
    for name in extra_cols:
        row = row.withField(name, col(name))
    return rows.select(row.alias(struct_col)).select(f"{struct_col}.*")


def deduplicate_by_key(rows: DataFrame, key: str, content: str) -> DataFrame:
    """Deduplicate on ``key``, keeping the row with the greatest ``content``.

    Rows with a null key are all kept. The key column is checked for duplicates first, since most
    tables have none and the content then does not need to be shuffled.
    """
    keyed_df = rows.filter(col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter("count > 1").count() == 0:
        return rows
    deduped_df = keyed_df.groupBy(key).agg(
        max_by(pack_row(rows), struct(content)).alias("row")
    )
    return deduped_df.select("row.*").union(rows.filter(col(key).isNull()))


def filter_by_ids(
    rows: DataFrame, ids: DataFrame, how: Literal["semi", "anti"]
) -> DataFrame:
    """Semi-join or anti-join ``rows`` with a materialised table of ``ids``.

    Up to ``MAX_BROADCAST_KEYS`` ids are broadcast to avoid shuffling ``rows``.
    """
    (key,) = ids.columns
    lookup_df = broadcast(ids) if ids.count() <= MAX_BROADCAST_KEYS else ids
    return rows.join(lookup_df, rows[key] == ids[key], how)


def draw(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows by taking those with the lowest key hashes."""
    key_hash = pmod(xxhash64(key), lit(TICKETS))
    # Prefilter to keep the final sort small regardless of the number of partitions.
    candidates_df = rows.filter(
        key_hash < TICKETS * (2 * size + 100) / max(rows.count(), 1)
    )
    return candidates_df.orderBy(key_hash, key).limit(size)


def sample_documents(
    docs: DataFrame, candidates: DataFrame, size: int, drop_near_duplicates: bool = True
) -> DataFrame:
    """Sample up to ``size`` of the ``candidates`` and join their ``text`` on ``doc_id``.

    Only the sampled texts are shuffled. With ``drop_near_duplicates``, the sample is deduplicated
    on the minimum shingle hash so that heavily duplicated documents are not overrepresented. This
    removes most exact and near duplicates, as well as a few texts that only share a passage.
    """
    matched_df = candidates.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_df = broadcast(draw(matched_df, "doc_id", size))
    texts_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_df, "doc_id"
    )
    min_hash = (
        "array_min(transform(words, (_, at) -> xxhash64(slice(words, at + 1, 5))))"
    )
    keyed_df = texts_df.withColumn("words", split("text", " ")).withColumn(
        "key", expr(min_hash)
    )
    deduped_df = latest_by_key(
        keyed_df.drop("words"), ["key"], ["doc_id", "text"]
    ).drop("key")
    result_df = deduped_df if drop_near_duplicates else texts_df
    result_df = result_df.repartition(_get_shuffle_partitions(docs), "doc_id")
    return staged(latest_by_key(result_df, ["doc_id"], ["text"]))


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label``, 0 or 1, per ``doc_id``. Null and conflicting labels are dropped."""
    keyed_df = labels.filter("doc_id IS NOT NULL").select(
        "doc_id", col("label").cast("int")
    )
    return (
        keyed_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def repartition_for_compute(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` for compute-heavy work whose partitions Spark must not coalesce.

    Uses the session's shuffle partition count, or more if the input file size requires it.
    """
    n_partitions = min(
        -(-_get_input_file_bytes(rows) // FILE_BYTES_PER_PARTITION), MAX_PARTITIONS
    )
    return rows.repartition(max(n_partitions, _get_shuffle_partitions(rows)), *keys)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    return (
        repartition_for_compute(rows, *keys)
        .groupBy(*keys)
        .applyInArrow(lambda group: func(group), schema)
    )


def staged(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to shared storage and have Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    original_settings = {key: conf.get(key) for key in STAGING_SETTINGS}
    try:
        for key, value in STAGING_SETTINGS.items():
            conf.set(key, value)
        return materialize_as_table(rows)
    finally:
        for key, value in original_settings.items():
            conf.set(key, value)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def _get_input_file_bytes(rows: DataFrame) -> int:
    """Return the total input file size, ignoring relations with only Spark's default estimate."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = map(leaves.apply, range(leaves.size()))
    relations = (
        node.relation() for node in leaf_nodes if node.nodeName() == "LogicalRelation"
    )
    return sum(
        size
        for relation in relations
        if (size := relation.sizeInBytes()) < default_size
    )

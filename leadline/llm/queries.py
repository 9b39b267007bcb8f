"""Predefined queries that run the corpus operators on the tables in a data directory.

The tables are ``documents``, ``labels`` (``doc_id``, ``quality``, ``toxic``), ``embeddings``,
``benchmark`` and ``pages``, each stored as ``<name>.parquet``. Tokenizer files are loaded from the
directory in the ``TOKENIZER_DIR`` environment variable, unless another is given.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    get,
    length,
    lit,
    posexplode,
    row_number,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from leadline.llm.corpus import staged
from leadline.llm.embeddings import find_embedding_duplicates
from leadline.llm.mixing import plan_mix, word_count
from leadline.llm.near_duplicates import cluster_near_duplicates
from leadline.llm.packing import pack_pieces
from leadline.llm.quality import QualityModel, train_quality_model
from leadline.llm.repeats import remove_repeats
from leadline.llm.search import SearchIndex
from leadline.llm.token_counts import UnigramCounter
from leadline.llm.tokens import tokenize_into_pieces
from leadline.llm.toxicity import train_toxicity_model
from leadline.llm.urls import Rule, classify_urls, seeds_from_rules
from leadline.llm.warc import (
    PAGE_ID_FIELD,
    base32_sha1,
    extract_header,
    read_warc,
    resolve_revisits,
    write_warc,
)
from leadline.llm.whitening import fit_whitening, filter_valid_vectors
from leadline.session import get_work_dir

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

# Predicates for the documents held out of training to evaluate each classifier.
HELD_OUT_FOR_TOXICITY = "crc32(string(doc_id)) % 3 <=> 1"
HELD_OUT_FOR_QUALITY = "crc32(string(doc_id)) % 5 <=> 0"

# Quantises an entry to an integer with a large offset. Past the limit, a double would lose precision.
GRID_QUANTIZATION_SQL = (
    "if(abs(double(entry)) < pow(2, 46), floor(64 * double(entry)) + 1000000, NULL)"
)

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality model on ``docs`` with the labels in ``data_dir`` that are not held out."""
    labels = _load_training_labels(spark, data_dir, "quality", HELD_OUT_FOR_QUALITY)
    return train_quality_model(docs, labels)


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().withColumn("weight", source_index % 3 + 1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. A third of the labels are held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _load_training_labels(spark, data_dir, "toxic", HELD_OUT_FOR_TOXICITY)
    return _select_score_columns(
        train_toxicity_model(docs, labels).score(docs), HELD_OUT_FOR_TOXICITY
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document repeats passages of 50+ bytes from earlier documents."""
    return remove_repeats(
        table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "bigint(coalesce(octet_length(text), 0) - length(kept)) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in packed 2,048-token training sequences."""
    docs = table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of good text in each document. A fifth of the labels are held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return _select_score_columns(
        build_quality_model(spark, docs, data_dir).score(docs), HELD_OUT_FOR_QUALITY
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document with a unigram model."""
    counter = UnigramCounter.from_sentencepiece(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return counter.count(table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's edges at cosine similarity >= 0.95 and its connected component."""
    return find_embedding_duplicates(table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document for a mix the same size as the corpus."""
    docs = table(spark, data_dir, "documents")
    doc_sizes = staged(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_mix(doc_sizes, assign_cyclic_weights(doc_sizes))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each web page using the URL rules, falling back to its host's links."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return classify_urls(pages, URL_RULES, seeds_from_rules(pages, URL_RULES)).drop(
        "url", "html"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise valid vectors to integers and whiten them, giving one row per vector and component.

    Each row also has the vector count ``n``, the vector's exact ``deviation`` (n² times its squared
    distance from the mean, or null on 64-bit overflow), and two fit metrics.
    """
    embeddings = table(spark, data_dir, "embeddings")
    quantized = embeddings.selectExpr(
        "vec_id", f"transform(embedding, entry -> {GRID_QUANTIZATION_SQL}) AS x"
    )
    quantized = staged(filter_valid_vectors(staged(quantized), "x"))
    whitening = fit_whitening(quantized, "x")
    deviation = _sum_squared_deviations(quantized, whitening.count).alias("deviation")
    whitened = staged(
        whitening.apply(quantized, "x").select("vec_id", deviation, "whitened")
    )
    explained = lit(whitening.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(whitening.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(explained, "pos").alias("explained"),
        lit(whitening.identity_error(whitened)).alias("identity_error"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    index = SearchIndex.build(table(spark, data_dir, "documents"))
    return index.search(table(spark, data_dir, "benchmark"))


def archived_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each page's record metadata."""
    warc_dir = f"{get_work_dir(spark, work_dir)}/warc"
    write_warc(table(spark, data_dir, "pages"), warc_dir)
    records = read_warc(spark, warc_dir).select(
        "record_id",
        "record_type",
        "refers_to",
        extract_header(PAGE_ID_FIELD).cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        base32_sha1("payload").alias("payload_digest"),
    )
    resolved = resolve_revisits(
        staged(records), "page_id", "payload_bytes", "payload_digest"
    )
    return resolved.selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def _sum_squared_deviations(vectors: DataFrame, count: int) -> Column:
    """Return the squared norm of ``count * x - sum(x)``, where the sum is over all rows."""
    by_dimension = vectors.select(posexplode("x")).groupBy("pos").agg(try_sum("col"))
    sums = lit([total for _, total in sorted(by_dimension.collect())]).cast(
        "array<long>"
    )
    deviations = zip_with(
        "x", sums, lambda x, s: try_subtract(try_multiply(x, lit(count)), s)
    )
    zero = lit(0).cast("long")
    return aggregate(deviations, zero, lambda acc, x: try_add(acc, try_multiply(x, x)))


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out_expr: str
) -> DataFrame:
    labels = table(spark, data_dir, "labels").filter(f"NOT ({held_out_expr})")
    return labels.select("doc_id", col(label_col).alias("label"))


def _select_score_columns(scored: DataFrame, held_out_expr: str) -> DataFrame:
    return scored.selectExpr(
        "doc_id", f"{held_out_expr} AS held_out", "score", "predicted"
    )

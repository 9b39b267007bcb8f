"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve their input columns, regardless of name. Texts are never truncated. See each stage's
operator for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from leadline.llm import queries
from leadline.llm.corpus import staged, pack_row
from leadline.llm.mixing import mix_sources
from leadline.llm.near_duplicates import drop_near_duplicates
from leadline.llm.packing import pack_pieces
from leadline.llm.repeats import drop_repeated_passages
from leadline.llm.tokens import tokenize_into_pieces


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty texts and those rejected by a quality model trained on labels in ``sf_dir``."""
    model = queries.build_quality_model(spark, docs, sf_dir)
    scored = model.score(docs.select("text", pack_row(docs).alias("document")))
    return scored.filter("predicted = 1").select("document.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 bytes or more, keeping each only in its first document."""
    return _refresh_char_count(drop_repeated_passages(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample whole documents to source weights 1, 2, 3, 1, ... in name order."""
    return mix_sources(docs, queries.assign_cyclic_weights(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, checksum and packed position."""
    pieces = tokenize_into_pieces(
        docs, queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result to the shared directory."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )

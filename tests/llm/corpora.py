"""Small synthetic test corpora, with text generated from random syllables."""

import random

import pyarrow as pa

SYLLABLES = [
    consonant + vowel
    for consonant in "bdfgklmnprstvz"
    for vowel in ("a", "e", "i", "o", "u", "é")
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "group",
    "count",
    "score",
    "size",
    "label",
    "key",
    "start",
    "kept",
    "a.b",
)


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(seed, count):
    """Generate ``count`` words of text, with 9 words per sentence and 27 per line."""
    separators = {8: ". ", 17: ". ", 26: ".\n"}
    return "".join(
        (word if position % 9 else word.title()) + separators.get(position % 27, " ")
        for position, word in enumerate(words(seed, count))
    ).rstrip()


def make_edge_case_rows():
    """Return rows with nulls, empty and very long texts, duplicate rows and IDs, and min/max IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, generate_text("twice", 40)),
        (4, generate_text("twice", 40)),
        (5, "A " + generate_text("one id", 30)),
        (5, "B " + generate_text("two texts", 30)),
        (None, generate_text("twice", 40)),
        (None, None),
        (6, generate_text("long", 60_000)),
        (7, "x" * 30_000),
        (8, "\0" * 70 + "日本語のテキスト 🙂 İstanbul"),
        (-(2**63), "lowest"),
        (2**63 - 1, "highest"),
    ]


def create_df(spark, rows, **column_types):
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table).repartition(3)


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows."""
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def create_labels_df(spark, rows):
    """Create a DataFrame from (doc_id, label) rows."""
    return create_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


def add_conflicting_columns(df, *extra_columns):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using naive relabelling."""
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if root == high else root for node, root in labels.items()
            }
    return labels

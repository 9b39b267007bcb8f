"""Tokenize documents and split the token ids into pieces that each fit one training sequence."""

import json
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from leadline.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from leadline.llm.corpus import sanitize_text
from leadline.llm.texts import WordCache, Words, iter_chunks

SEQUENCE_LENGTH = 2048
SLAB_BYTES = 2**22
ENCODED_AT_ONCE = 2**12
TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# The config of a tokenizer that ignores case and whitespace, and splits punctuation from letters.
# With these settings, a word's token ids do not depend on its context.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# An added token of this form cannot span two words or occur inside an alphabetic word.
SPECIAL_TOKEN_PATTERN = re.compile(r"<\|[a-z]+\|>")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Encode each text, append ``eos_token_id``, and split into pieces of up to ``max_length`` ids.

    Returns ``doc_id``, the ``piece`` index, its ``start`` token offset in the document, its
    ``length``, and its ``ids`` as little-endian uint32 values. Only a document's last piece can be
    shorter than ``max_length``. ``tokenizer_path`` must point to a local ``tokenizers`` JSON file.

    A null or empty text produces one piece containing only ``eos_token_id``. Rows are encoded
    independently, even if their ids are null or duplicated. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    make_encoder = (
        _make_word_encoder
        if encodes_words_independently(json.loads(tokenizer_json))
        else _make_text_encoder
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = make_encoder(Tokenizer.from_str(tokenizer_json))
        for chunk in iter_chunks(batches, SLAB_BYTES):
            encoded = encode(chunk["text"])
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy(),
                lengths_to_offsets(token_counts)[1:],
                eos_token_id,
            )
            piece_counts = token_counts // max_length + 1
            row_indices = lengths_to_row_indices(piece_counts)
            starts = concat_ranges(piece_counts) * max_length
            lengths = np.minimum(token_counts[row_indices] + 1 - starts, max_length)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "piece": concat_ranges(piece_counts).astype(np.int32),
                    "start": starts,
                    "length": lengths,
                    "ids": to_binary_array(ids.astype("<u4", copy=False), lengths),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def encodes_words_independently(config: dict) -> bool:
    """Return whether the tokenizer config guarantees context-independent ids for each word."""
    return (
        (config.get("normalizer") or {}).get("normalizers") == WORD_NORMALIZERS
        and (config.get("pre_tokenizer") or {}).get("pretokenizers")
        == WORD_PRE_TOKENIZERS
        and all(
            SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            for token in config.get("added_tokens", ())
        )
        and not (config.get("truncation") or config.get("padding"))
        and not config["model"].get("dropout")
    )


def _make_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    return lambda texts: pa.array(_encode(tokenizer, texts.to_pylist()), TOKEN_IDS_TYPE)


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder that tokenizes distinct words and caches their ids."""
    cache = WordCache(lambda parts: _encode_parts(tokenizer, parts))

    def encode_by_word(texts: pa.Array) -> pa.ListArray:
        words = Words.split(texts)
        parts = _split_trailing_punctuation(words.vocabulary).dictionary_encode()
        part_token_ids = cache(parts.dictionary).take(parts.indices)
        tokens_per_word = (
            part_token_ids.value_lengths().to_numpy().reshape(-1, 2).sum(axis=1)
        )
        ids = (
            to_list_array(part_token_ids.flatten(), tokens_per_word)
            .take(words.ids)
            .flatten()
        )
        return to_list_array(ids, words.sum_per_text(tokens_per_word[words.ids]))

    return encode_by_word


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two parts to reduce cardinality: "Word," becomes "word" and ",".

    Words of any other form are left intact, with an empty second part. The last letter must be
    ASCII, since other letters may normalize to a mark that is grouped with the punctuation.
    """
    stripped = pc.ascii_rtrim(words, string.punctuation)
    ends_in_ascii = pc.not_equal(
        pc.ascii_rtrim(stripped, string.ascii_letters), stripped
    )
    is_splittable = pc.and_(pc.utf8_is_alpha(stripped), ends_in_ascii)
    data, offsets = get_bytes_and_offsets(
        pc.if_else(is_splittable, pc.ascii_lower(words), words)
    )
    prefix_lengths = pc.binary_length(
        pc.if_else(is_splittable, stripped, words)
    ).to_numpy()
    lengths = np.column_stack(
        [prefix_lengths, np.diff(offsets) - prefix_lengths]
    ).ravel()
    return to_binary_array(data, lengths).view(pa.string())


def _encode_parts(tokenizer: Tokenizer, parts: pa.Array) -> pa.ListArray:
    """Encode word parts. Lowercase ASCII words go directly to the model, which is twice as fast."""
    encoded = [pa.array([], TOKEN_IDS_TYPE)]
    tokenize = tokenizer.model.tokenize
    for start in range(0, len(parts), ENCODED_AT_ONCE):
        batch = parts.slice(start, ENCODED_AT_ONCE)
        fast_path_mask = pc.and_(pc.ascii_is_alpha(batch), pc.ascii_is_lower(batch))
        fallback_ids = iter(
            _encode(tokenizer, batch.filter(pc.invert(fast_path_mask)).to_pylist())
        )
        ids = [
            (
                [token.id for token in tokenize(part)]
                if use_fast_path
                else next(fallback_ids)
            )
            for part, use_fast_path in zip(
                batch.to_pylist(), fast_path_mask.to_pylist()
            )
        ]
        encoded.append(pa.array(ids, TOKEN_IDS_TYPE))
    return pa.concat_arrays(encoded)


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]

"""Find candidate matches among vectors of equal dimension without shuffling the full vectors.

Each vector is stored in one inverted list as product quantization (PQ) codes, and probes a few
lists as an int8-quantized query. A list is compared with its queries in tiles (see
:mod:`leadline.llm.tiles`), using lookup tables to compute the distance from each query to each
encoded vector. This differs from the true distance by at most the sum of the two known quantization
errors, so most pairs can be pruned without false negatives.

Each large clique (see :mod:`leadline.llm.cliques`) has its own list, which its members do not
probe. These lists have the ids -1, -2 and so on.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadline.llm.arrays import to_binary_array, to_list_array, get_bytes_and_offsets
from leadline.llm.cliques import Cliques
from leadline.llm.corpus import draw, staged
from leadline.llm.quantizer import (
    DISTANCE_BATCH_SIZE,
    SUBVECTOR_DIM,
    SLACK,
    ProductQuantizer,
)
from leadline.llm.tiles import compare_in_tiles
from leadline.operators.records import union

BLOCK_BYTES = 2**22
ROW_BYTES = 32
QUERIES_AT_ONCE = 2**8

# Lists are processed in waves, each of which shuffles about as much data as the vectors occupy.
WAVE_PROBES_PER_VECTOR = 4
MIN_WAVE_PROBES = 2**18

ENTRY = """id long, copies long, list long, codes binary, error float,
    probes array<int>, query binary, query_error float"""
CANDIDATE = pa.schema({"id": pa.int64(), "group": pa.int64(), "is_left": pa.bool_()})


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file index with product quantization (IVF-PQ) and extra lists for cliques."""

    quantizer: ProductQuantizer
    cliques: Cliques

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        size: int,
        min_cosine: float,
        recall: float,
        sample_size: int,
    ) -> "VectorIndex":
        """Fit to a sample of ``vectors``, which has ``size`` valid (``id``, ``vector``) rows."""
        sample = to_unit_vectors(
            draw(vectors, "id", sample_size).toArrow()["vector"].combine_chunks()
        )
        cliques, remaining = Cliques.find(sample, min_cosine)
        num_lists = max(math.isqrt(size * len(remaining) // len(sample)), 1)
        quantizer = ProductQuantizer.fit(
            remaining if len(remaining) else sample, num_lists, min_cosine, recall
        )
        return cls(quantizer, cliques)

    def entries(self, vectors: DataFrame) -> DataFrame:
        """Build index entries with each row's ``id``, ``copies``, ``list``, codes and ``probes``."""
        return staged(vectors.mapInArrow(self._file_and_probe, ENTRY))

    def candidates(self, entries: DataFrame) -> DataFrame:
        """Return each ``id`` that may match in a ``list``, as a query (``is_left``) or a member."""
        num_entries, num_probes = entries.selectExpr(
            "count(*)", "sum(size(probes))"
        ).first()
        num_waves = (
            math.ceil(
                num_probes / max(WAVE_PROBES_PER_VECTOR * num_entries, MIN_WAVE_PROBES)
            )
            or 1
        )
        indexed = entries.selectExpr(
            "id", "codes", "error", "list AS group", "false AS is_left"
        )
        queries = entries.selectExpr(
            "id", "query", "query_error", "explode(probes)", "true"
        )
        combined = indexed.union(queries).selectExpr(
            "*", f"length(codes) + {ROW_BYTES} AS load"
        )

        def find_wave_candidates(wave: int) -> DataFrame:
            wave_rows = combined.filter(f"pmod(group, {num_waves}) = {wave}")
            return compare_in_tiles(
                wave_rows, BLOCK_BYTES, self._screen, CANDIDATE, few_groups=True
            )

        candidates = union(
            *(staged(find_wave_candidates(wave)) for wave in range(num_waves))
        )
        return candidates.withColumnRenamed("group", "list")

    @cached_property
    def _coder(self) -> ProductQuantizer:
        """The quantizer with the clique centroids appended, so negative list ids index them."""
        centroids = [self.quantizer.centroids, self.cliques.centres[::-1]]
        return replace(self.quantizer, centroids=np.vstack(centroids, dtype=np.float32))

    def _file_and_probe(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunk_size = 1 + DISTANCE_BATCH_SIZE // max(self._coder.centroids.shape)
        chunks = (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        )
        for chunk in chunks:
            vectors = to_unit_vectors(chunk["vector"])
            list_ids, probes = self._route(vectors)
            _, codes, errors = self._coder.encode(vectors, list_ids)
            quantized = np.rint(
                127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)
            )
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "copies": chunk["copies"],
                    "list": list_ids,
                    "codes": to_binary_array(codes.ravel(), np.full(*codes.shape)),
                    "error": errors,
                    "probes": probes,
                    "query": to_binary_array(
                        quantized.astype(np.int8).ravel(), np.full(*quantized.shape)
                    ),
                    "query_error": np.linalg.norm(
                        _l2_normalize(quantized) - vectors, axis=1
                    ).astype("f4"),
                }
            )

    def _route(self, vectors: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Return each vector's assigned list and the lists it probes.

        A vector outside a clique probes the clique's list if it could match one of its members.
        """
        clique_ids, clique_query_rows, probed_cliques = self.cliques.place(vectors)
        query_rows, probes = self.quantizer.probes(vectors)
        no_clique = clique_ids[query_rows] < 0
        query_rows = np.append(query_rows[no_clique], clique_query_rows)
        probes = np.append(probes[no_clique], ~probed_cliques)
        probes_by_row = probes[np.argsort(query_rows, kind="stable")].astype(np.int32)
        list_ids = np.where(clique_ids < 0, self.quantizer.homes(vectors), ~clique_ids)
        return list_ids, to_list_array(
            probes_by_row, np.bincount(query_rows, minlength=len(vectors))
        )

    def _screen(self, queries: pa.RecordBatch, indexed: pa.RecordBatch) -> pa.Table:
        """Return the rows of a tile that belong to a pair the PQ distance bound cannot prune."""
        queries, indexed = queries.sort_by("id"), indexed.sort_by("id")
        list_id = indexed["group"][0].as_py()
        quantized, codes = (
            get_bytes_and_offsets(s["codes"])[0].reshape(len(s), -1)
            for s in (queries, indexed)
        )
        errors = indexed["error"].to_numpy() + queries["error"].to_numpy().max()
        radii = math.sqrt(2 - 2 * self.cliques.cosine) + errors + SLACK
        offsets = find_candidate_offsets(queries, indexed)
        query_mask = np.zeros(len(queries), bool)
        indexed_mask = np.zeros(len(indexed), bool)
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            query_batch = _l2_normalize(
                quantized[start : start + QUERIES_AT_ONCE]
                .view(np.int8)
                .astype(np.float32)
            )
            offset = offsets[start]
            for i, j in self._coder.within(
                query_batch, list_id, codes[offset:], radii[offset:]
            ):
                is_eligible = j + offset >= offsets[i + start]
                query_mask[i[is_eligible] + start] = indexed_mask[
                    j[is_eligible] + offset
                ] = True
        candidates = pa.Table.from_batches(
            [queries.filter(query_mask), indexed.filter(indexed_mask)]
        )
        return pa.table(candidates.select(CANDIDATE.names).columns, schema=CANDIDATE)


def find_candidate_offsets(
    queries: pa.RecordBatch, indexed: pa.RecordBatch
) -> np.ndarray:
    """Return the offset of each query's first candidate in ``indexed``, which is sorted by id.

    Each pair is searched only from its smaller id, except in clique lists, which are fully scanned.
    """
    if indexed["group"][0].as_py() < 0:
        return np.zeros(len(queries), dtype=np.int64)
    return np.searchsorted(
        indexed["id"].to_numpy(), queries["id"].to_numpy(), side="right"
    )


def to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to float64 unit vectors, zero-padded to whole subvectors."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scale by a power of two first. This is exact and avoids overflow or underflow in the norm.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return np.pad(
        _l2_normalize(matrix), [(0, 0), (0, -matrix.shape[1] % SUBVECTOR_DIM)]
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

This follows Amato and Savino, "Approximate similarity search in metric spaces using inverted files"
(2008). Similar vectors rank a set of pivots in a similar order. Each vector is therefore represented
by its nearest pivots in order (its permutation prefix) and added to the posting lists of the first
few. A query probes the posting lists of its own nearest pivots and ranks the postings by Spearman's
footrule distance. Only the top candidates are then looked up and reranked by exact cosine similarity.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from moodatlas.checkpoints import checkpoint, checkpoint_with_metrics
from moodatlas.functions.sql import named, over
from moodatlas.llm.id_lists import packed_ids, unpacked_ids
from moodatlas.llm.inverted_files import HASHED_ID, InvertedFiles, hash_ids
from moodatlas.llm.pivots import MAX_PIVOTS, Pivots, top_k_indices
from moodatlas.llm.vectors import (
    Vectors,
    group_by_length,
    rowwise_cosines,
    to_scaled_matrix,
    pack_matrix,
    unit,
    unpack_matrix,
)
from moodatlas.operators.joins import LookupTable
from moodatlas.session import broadcast_by_value, run_concurrently

_POSTINGS_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "length": pa.int32(),
        "ids": pa.binary(),
        "prefixes": pa.binary(),
    }
)
_CANDIDATES_SCHEMA = pa.schema({"query": pa.int64(), "wanted": pa.binary()})
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query": pa.int64(), "first": pa.int64(), "score": pa.float64()}
)
_REQUESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class PermutationIndex:
    """The indexed ``vectors``, their checkpointed ``prefixes`` and the broadcast inverted-file layout per dimension."""

    vectors: Vectors
    prefixes: DataFrame
    files: Broadcast

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        recall: float = 0.95,
        num_neighbours: int = 5,
        num_calibration_queries: int = 256,
        pivots_per_root: int = 32,
        prefix_length: int = 32,
        postings_per_vector: int = 6,
        pack_size: int = 1 << 19,
        key: str = "vec_id",
        vector: str = "embedding",
        seed: int = 0,
    ) -> "PermutationIndex":
        """Index each row by its ``prefix_length`` nearest pivots, posting it under the first ``postings_per_vector``.

        The pivots are a sample of ``pivots_per_root * sqrt(row count)`` vectors, capped at 65,536
        vectors and 16 million components. A brute-force search for another ``num_calibration_queries``
        sampled rows calibrates the index to reach the target ``recall`` at ``num_neighbours``.
        Postings are partitioned into packs of at most about ``pack_size``, one pack per task.

        Each vector dimension has its own pivots and posting lists, since cosine similarity is undefined
        across dimensions. Rows are skipped if the key is null, or the vector is null, zero or has a null
        or non-finite component. A key identifies one vector, so duplicate rows are indexed once. Other
        columns are ignored. An empty input produces an index that returns no results.
        """
        if (
            not 0 < recall <= 1
            or min(
                num_neighbours,
                num_calibration_queries,
                pivots_per_root,
                prefix_length,
                postings_per_vector,
                pack_size,
            )
            < 1
        ):
            raise ValueError("The recall must be in (0, 1], and all sizes positive.")
        spark = embeddings.sparkSession
        vectors = Vectors.of(embeddings, key, vector)
        sample_sizes = (
            min(pivots_per_root * math.isqrt(len(vectors)), MAX_PIVOTS),
            num_calibration_queries,
        )
        sample_jobs = [
            partial(vectors.sample, size, seed + i)
            for i, size in enumerate(sample_sizes)
        ]
        pivot_sample, queries = run_concurrently(spark, sample_jobs)
        # A dimension too rare to be sampled has about one posting list's worth of rows, so it gets a single pivot.
        pivots = {
            dim: Pivots.among(pivot_sample.get(dim, np.eye(1, dim)), prefix_length)
            for dim in vectors.sizes
        }
        prefixes, ground_truth = run_concurrently(
            spark,
            [
                partial(_compute_prefixes, vectors, pivots),
                partial(_exact_neighbours, vectors, queries, num_neighbours),
            ],
        )

        files, end = {}, 0
        pack_size = min(
            pack_size,
            1
            + postings_per_vector
            * len(vectors)
            // spark.sparkContext.defaultParallelism,
        )
        for dim, counts in _posting_list_sizes(
            prefixes, pivots, postings_per_vector
        ).items():
            offsets = end + np.append(0, np.cumsum(counts))
            end = end + counts.sum()
            files[dim] = InvertedFiles(
                pivots[dim],
                postings_per_vector,
                offsets,
                pack_size,
                pivots[dim].horizon,
            )
        for dim, rows in group_by_length(ground_truth):
            true_neighbours = to_scaled_matrix(rows["vector"], dim)
            files[dim] = files[dim].calibrated(
                queries[dim], rows["trial"].to_numpy(), true_neighbours, recall
            )
        return cls(vectors, prefixes, broadcast_by_value(spark, files))

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        exclude_self: bool = True,
        queries_per_task: int = 1 << 15,
        shard_components: int = 1 << 22,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        Ties are broken by ascending id, and a query with fewer than ``k`` candidates returns them all.
        Queries are filtered as in :meth:`build`, and identical query vectors are searched once. Every
        posting within the calibrated footrule threshold is reranked, with no cap on their number.
        """
        if k < 1:
            raise ValueError(f"A search must ask for at least one neighbour, got {k}.")
        query_vectors = Vectors.of(queries, key, vector)
        fetch_k = k + 1
        distinct_queries = query_vectors.distinct.select("id", "vector")
        routed_schema = f"{distinct_queries.schema.toDDL()}, packs array<bigint>"
        routed = checkpoint(
            distinct_queries.mapInArrow(
                partial(_route_queries, self.files), routed_schema
            )
        )
        requests = routed.select("id", "vector", *named(part="explode(packs)"))
        postings = self.prefixes.mapInArrow(
            partial(_build_posting_blocks, self.files),
            from_arrow_schema(_POSTINGS_SCHEMA),
        )
        candidates = _serve_requests(
            postings,
            requests,
            queries_per_task,
            partial(_rank_candidates, self.files, fetch_k),
            _CANDIDATES_SCHEMA,
        )
        scored = self._exact_scores(candidates, routed, fetch_k, shard_components)
        top_k_expr = f"slice(filter(nearest, other -> other.vec_id != id OR {not exclude_self}), 1, {k})"
        return (
            query_vectors.to_every_copy(self._nearest_keys(scored, fetch_k))
            .selectExpr("id", f"posexplode({top_k_expr})")
            .select(*named(query_id="id", rank="pos + 1"), "col.vec_id", "col.score")
        )

    def _exact_scores(
        self, candidates: DataFrame, queries: DataFrame, k: int, shard_components: int
    ) -> DataFrame:
        """Return each query's top ``k`` candidates per vector shard, by exact cosine similarity.

        Vectors are hash-partitioned by id, so dense clusters do not cause skew. Each task keeps one shard in
        memory and streams the requests, so every vector is shuffled once regardless of the number of queries.
        """
        total_components = sum(
            dim * size.rows for dim, size in self.vectors.sizes.items()
        )
        shards = max(
            1 + total_components // shard_components,
            queries.sparkSession.sparkContext.defaultParallelism,
        )
        query_candidates = candidates.withColumnRenamed("query", "id").join(
            queries.select("id", "vector").hint("merge"), "id"
        )
        requests = query_candidates.mapInArrow(
            partial(_split_by_shard, shards),
            f"{query_candidates.schema.toDDL()}, part bigint",
        )
        return (
            self.vectors.distinct.select(
                "id", "vector", *named(part=f"{HASHED_ID} % {shards}")
            )
            .unionByName(requests, allowMissingColumns=True)
            .repartitionById(shards, col("part").cast("int"))
            .sortWithinPartitions(col("wanted").isNotNull())
            .mapInArrow(
                partial(_rerank_candidates, k), from_arrow_schema(_NEIGHBOURS_SCHEMA)
            )
        )

    def _nearest_keys(self, scored: DataFrame, k: int) -> DataFrame:
        """Collect the ``k`` ``nearest`` keys per query ``id``, expanding deduplicated vectors to each of their keys."""
        # Two tasks may round a near tie between pivots differently and both emit the same row, so deduplicate.
        top_matches = _first(
            scored, "query", "score DESC, first", k, "dense_rank"
        ).distinct()
        key_expr = "first"
        if self.vectors.others is not None:
            duplicate_ids = (
                _first(self.vectors.others, "first", "id", k)
                .groupBy("first")
                .agg(*named(more="array_agg(id)"))
            )
            top_matches = LookupTable(duplicate_ids).join(top_matches, "first", "left")
            key_expr = "explode(coalesce(more, array()) || array(first))"
        return (
            top_matches.select("query", "score", *named(vec_id=key_expr))
            .groupBy(*named(id="query"))
            .agg(
                *named(
                    nearest=f"slice(sort_array(collect_list(struct(-score, vec_id, score))), 1, {k})"
                )
            )
        )


def _compute_prefixes(vectors: Vectors, pivots: dict[int, Pivots]) -> DataFrame:
    broadcast_pivots = broadcast_by_value(vectors.distinct.sparkSession, pivots)

    def encode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, rows in (
            group for batch in batches for group in group_by_length(batch)
        ):
            prefixes = pack_matrix(
                broadcast_pivots.value[dim].prefixes(
                    to_scaled_matrix(rows["vector"], dim)
                )
            )
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "length": np.full(len(rows), dim, "i4"),
                    "prefix": prefixes,
                }
            )

    return checkpoint(
        vectors.distinct.mapInArrow(
            encode_prefixes, "id bigint, length int, prefix binary"
        )
    )


def _posting_list_sizes(
    prefixes: DataFrame, pivots: dict[int, Pivots], postings_per_vector: int
) -> dict[int, np.ndarray]:
    """Count the postings of each pivot, keyed by vector dimension."""
    positions_expr = (
        f"explode(sequence(1, least(length(prefix), {2 * postings_per_vector}), 2))"
    )
    pivot_counts = (
        prefixes.select("*", *named(at=positions_expr))
        .groupBy("length", expr("substring(prefix, at, 2)"))
        .count()
    )
    sizes = {
        dim: np.zeros(len(dim_pivots), np.int64) for dim, dim_pivots in pivots.items()
    }
    for dim, pivot, count in zip(*pivot_counts.toArrow().to_pydict().values()):
        sizes[dim][np.frombuffer(pivot, np.uint16)] = count
    return sizes


def _exact_neighbours(
    vectors: Vectors, queries: dict[int, np.ndarray], count: int
) -> pa.Table:
    """Find the ``count`` nearest vectors to each calibration query (``trial``) by brute force, excluding itself."""
    broadcast_queries = broadcast_by_value(vectors.distinct.sparkSession, queries)

    def select_local_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield only the rows of each batch that enter the task's running top k."""
        top_scores = {}
        for dim, rows in (
            group
            for batch in batches
            for group in group_by_length(batch)
            if group[0] in broadcast_queries.value
        ):
            scores = (
                broadcast_queries.value[dim]
                @ unit(to_scaled_matrix(rows["vector"], dim)).T
            )
            merged_scores = np.hstack([scores, top_scores.get(dim, scores[:, :0])])
            top_scores[dim] = np.take_along_axis(
                merged_scores, top_indices := top_k_indices(merged_scores, count + 1), 1
            )
            query_indices, ranks = np.nonzero(top_indices < len(rows))
            matches = {
                "trial": query_indices,
                "score": top_scores[dim][query_indices, ranks],
            }
            yield pa.record_batch(
                {
                    "vector": rows["vector"].take(top_indices[query_indices, ranks]),
                    **matches,
                }
            )

    rows = vectors.distinct.select("vector")
    candidates = rows.mapInArrow(
        select_local_top_k, f"{rows.schema.toDDL()}, trial bigint, score double"
    )
    keyed = candidates.select("*", *named(query="struct(size(vector), trial)"))
    return (
        _first(keyed, "query", "score DESC", count + 1)
        .where("place > 1")
        .select("trial", "vector")
        .toArrow()
    )


def _first(
    df: DataFrame,
    partition_by: str,
    order_by: str,
    count: int,
    rank_function: str = "row_number",
) -> DataFrame:
    """Keep the top ``count`` ranks per group. Spark also applies the limit map-side, so whole groups are not shuffled."""
    return df.select(
        "*", *named(place=f"{rank_function}() {over([partition_by], order_by)}")
    ).where(f"place <= {count}")


def _serve_requests(
    data: DataFrame,
    requests: DataFrame,
    requests_per_task: int,
    handler: Callable,
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup ``data`` and ``requests`` by ``part`` and apply ``handler``. Only hot partitions are replicated."""

    def process_cogroup(rows: pa.Table, task_requests: pa.Table) -> pa.Table:
        results = (
            list(handler(rows, task_requests))
            if len(rows) and len(task_requests)
            else []
        )
        return pa.table(_to_record_batch(results, schema))

    replica_counts, metrics = checkpoint_with_metrics(
        requests.groupBy("part").agg(
            *named(replicas=f"ceil(count(*) / {requests_per_task})")
        ),
        parts="coalesce(max(part), 0) + 1",
        tasks="coalesce(sum(replicas), 1)",
    )
    replica_lookup = LookupTable(replica_counts)

    def group_by_task(df: DataFrame, replica_expr: str) -> GroupedData:
        salted = replica_lookup.join(df, "part").select(
            *df.columns, *named(replica=replica_expr)
        )
        with_task_id = salted.select(
            *df.columns, *named(task=f"int(replica * {metrics['parts']} + part)")
        )
        return with_task_id.repartitionById(metrics["tasks"], "task").groupBy("task")

    grouped_data = group_by_task(data, "explode(sequence(0L, replicas - 1))")
    grouped_requests = group_by_task(requests, "pmod(xxhash64(vector), replicas)")
    return grouped_data.cogroup(grouped_requests).applyInArrow(
        process_cogroup, from_arrow_schema(schema)
    )


def _build_posting_blocks(
    files: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one block per batch, dimension and pack, with the ids and prefixes of the rows posted in that pack."""
    for batch in batches:
        for dim in batch["length"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["length"], dim)).sort_by("id")
            ids, prefixes = rows["id"].to_numpy(), unpack_matrix(
                rows["prefix"], np.uint16
            )
            packs = files.value[dim].packs_of_rows(ids, prefixes)
            rows_by_pack = (
                (pack, np.unique(flat_indices // packs.shape[1]))
                for pack, flat_indices in _indices_by_value(packs.ravel())
            )
            blocks = [
                (pack, dim, packed_ids(ids[indices]), prefixes[indices].tobytes())
                for pack, indices in rows_by_pack
            ]
            yield _to_record_batch(blocks, _POSTINGS_SCHEMA)


def _route_queries(
    files: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``packs`` column listing the packs that contain the posting lists each query probes."""
    for dim, rows in (group for batch in batches for group in group_by_length(batch)):
        if inverted_files := files.value.get(dim):
            rankings = inverted_files.pivots.orders(
                to_scaled_matrix(rows["vector"], dim), inverted_files.probes
            )
            yield rows.append_column(
                "packs",
                pa.array(
                    list(map(inverted_files.packs_of_files, rankings)),
                    pa.list_(pa.int64()),
                ),
            )


def _rank_candidates(
    files: Broadcast, k: int, pack: pa.Table, queries: pa.Table
) -> Iterator[tuple]:
    """Yield each query id with the encoded ids of its candidates in ``pack``."""
    for dim, query_rows in group_by_length(queries):
        if len(blocks := pack.filter(pc.equal(pack["length"], dim))):
            ids = np.concatenate(list(map(unpacked_ids, blocks["ids"].to_pylist())))
            prefixes = np.frombuffer(
                b"".join(blocks["prefixes"].to_pylist()), np.uint16
            ).reshape(len(ids), -1)
            postings = pack["part"][0].as_py(), ids, prefixes
            candidates = files.value[dim].candidates(
                *postings, to_scaled_matrix(query_rows["vector"], dim), k
            )
            results = zip(query_rows["id"].to_pylist(), candidates)
            yield from (
                (query_id, packed_ids(candidate_ids))
                for query_id, candidate_ids in results
                if len(candidate_ids)
            )


def _split_by_shard(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each query's consecutive candidate lists, then split them into one request per vector shard."""
    for batch in filter(len, batches):
        query_ids = batch["id"].to_numpy()
        candidate_lists = batch["wanted"].to_pylist()
        requests = []
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(query_ids)) + 1, len(batch)]
        ):
            ids = np.concatenate(list(map(unpacked_ids, candidate_lists[start:end])))
            requests += [
                (start, packed_ids(ids[indices]), shard_id)
                for shard_id, indices in _indices_by_value(hash_ids(ids) % shards)
            ]
        for chunk in batched(requests, _REQUESTS_PER_BATCH):
            row_indices, candidate_ids, shard_ids = map(pa.array, zip(*chunk))
            vectors = batch["vector"].take(row_indices)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row_indices),
                    "wanted": candidate_ids,
                    "vector": vectors,
                    "part": shard_ids,
                }
            )


def _rerank_candidates(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rerank the candidates in one shard. The shard's vector rows must precede all of its requests."""
    vector_batches, shard = [], None
    for batch in batches:
        if num_vectors := batch["wanted"].null_count:
            vector_batches.append(batch[:num_vectors])
        if num_vectors < len(batch):
            shard = shard or {
                dim: (rows["id"].to_numpy(), to_scaled_matrix(rows["vector"], dim))
                for dim, rows in group_by_length(
                    pa.Table.from_batches(vector_batches).sort_by("id")
                )
            }
            yield _to_record_batch(
                list(_top_k_in_shard(k, shard, batch[num_vectors:])), _NEIGHBOURS_SCHEMA
            )


def _top_k_in_shard(
    k: int, shard: dict[int, tuple[np.ndarray, np.ndarray]], requests: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield (query id, candidate id, cosine similarity) for each query's top ``k`` candidates in the shard."""
    for dim, query_rows in group_by_length(requests):
        ids, vectors = shard[dim]
        for query_id, query_vector, candidate_ids in zip(
            query_rows["id"].to_pylist(),
            to_scaled_matrix(query_rows["vector"], dim),
            query_rows["wanted"],
        ):
            indices = ids.searchsorted(np.unique(unpacked_ids(candidate_ids.as_py())))
            scores = rowwise_cosines(vectors[indices], query_vector)
            yield from (
                (query_id, ids[indices[i]], scores[i])
                for i in (-scores).argsort(kind="stable")[:k]
            )


def _indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with the indices at which it occurs."""
    order = values.argsort()
    return (
        (int(values[indices[0]]), indices)
        for indices in np.split(order, np.flatnonzero(np.diff(values[order])) + 1)
    )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

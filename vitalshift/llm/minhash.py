"""Near-duplicate detection: a multi-index Hamming join on MinHash signatures, verified on full shingle sets.

No step enumerates all pairs in a duplicate cluster. Identical sets are deduplicated first. Each document
is then compared with up to two hubs of its buckets, which connects a near-duplicate cluster in linear time.
The remaining candidates are pairs within the Hamming radius that are not yet connected. They are generated
and verified in tiles of bounded size, which emit only edges that merge two components.

Pages sharing a site template fill large buckets without being duplicates. Shingles unique to their component
give a strict upper bound on their similarity, so tiles that would only compare such pages are pruned.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, struct, xxhash64

from vitalshift.llm.arrays import (
    lengths_to_offsets,
    flatten,
    list_array,
    mix64,
    rebatch_by_group,
)
from vitalshift.llm.components import connected_components
from vitalshift.llm.hamming import MultiIndex
from vitalshift.llm.shingles import jaccard, shingle_sets, minhash_signatures
from vitalshift.llm.skew import salted_join, with_group_totals
from vitalshift.llm.text import split_batches, sanitize_text
from vitalshift.operators.partitioning import get_shuffle_partitions
from vitalshift.operators.ranking import first_per_key
from vitalshift.operators.reshape import aggregate_by_key
from vitalshift.session import materialize, new_work_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_DOCUMENTS = 256

# When sizing blocks, this many shingles add one to a document's weight.
_SHINGLES_PER_POSITION = 4096

# A shingle in at least this many texts of a batch is treated as shared, which only loosens the similarity bound.
_COMMON_SHINGLE_THRESHOLD = 8

# Approximate maximum number of shingles a task compares at once when finding those unique to one component.
_SHINGLES_PER_BUCKET = 1 << 19

# A document's category in a bucket (``sort``) is a bitmask: one bit for the largest component, one for ``is_loner``.
# Categories that share a bit never produce an edge. A block id modulo this value gives its category.
_NUM_SORTS = 4

# One row per document in a tile, with the ids of the candidates to compare it against.
_TILE_SCHEMA = "tile string, doc_id bigint, component bigint, partners array<bigint>"


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable id) and ``kept`` per document.

    Two documents share an edge if the Jaccard similarity of their ``shingle_words``-word shingle sets is at
    least ``threshold``. There are no false positives, and every pair within the signature radius is covered.
    A pair exactly at the threshold falls outside it less than once in 20,000, and more similar pairs far less often.

    Null or empty texts have no shingles and no edges. Texts are never truncated. Rows with the same
    ``doc_id`` are deduplicated, keeping the text with the smallest hash. Rows with a null id and
    extra columns are ignored. Empty input returns an empty result.
    """
    components = _SimilarityJoin(shingle_words, threshold, block_documents).components(
        docs
    )
    return components.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one unchanged row per component of ``near_duplicate_components``, preserving all columns."""
    components = _SimilarityJoin(shingle_words, threshold, BLOCK_DOCUMENTS).components(
        docs
    )
    representatives = components.filter("doc_id = component_id").select(
        "doc_id", "version"
    )
    keyed_docs = docs.select(
        "doc_id", xxhash64(sanitize_text()).alias("version"), struct("*").alias("row")
    )
    return (
        keyed_docs.join(representatives, ["doc_id", "version"], "left_semi")
        .dropDuplicates(["doc_id", "version"])
        .select("row.*")
    )


@dataclass
class _SimilarityJoin:
    """The stages of the similarity self-join for one configuration."""

    shingle_words: int
    threshold: float
    block_documents: int

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self.index = MultiIndex.for_similarity(self.threshold)

    def components(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
        )
        texts = texts.filter("doc_id IS NOT NULL").withColumn(
            "version", xxhash64("text")
        )
        sketches = self._sketches(texts)
        members = self._members(
            sketches.filter("doc_id = node AND n_shingles > 0"), texts
        )
        hub_components = connected_components(
            self._confirmed(self._hub_tiles(members), members)
        )
        remaining_edges = self._confirmed(
            self._remaining_tiles(self._with_rooms(members, hub_components)), members
        )
        labels = connected_components(hub_components.union(remaining_edges))
        labelled = salted_join(
            sketches.drop("signature"), labels, "node", "doc_id", "left"
        )
        return labelled.withColumn("component_id", coalesce("component", "node"))

    def _sketches(self, texts: DataFrame) -> DataFrame:
        """Compute each document's ``signature`` and ``node``, the smallest id with the same non-empty shingle set."""

        def compute_sketches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            num_permutations = self.index.symbols
            for batch in split_batches(batches):
                sets = shingle_sets(batch["text"], self.shingle_words)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "version": batch["version"],
                        "n_shingles": list(map(len, sets)),
                        "digest": [
                            hashlib.sha256(shingles).digest()[:16] for shingles in sets
                        ],
                        "signature": list_array(
                            minhash_signatures(sets, num_permutations).ravel(),
                            num_permutations * np.arange(len(sets) + 1),
                        ),
                    }
                )

        schema = "doc_id bigint, version bigint, n_shingles bigint, digest binary, signature array<smallint>"
        grouped = texts.mapInArrow(compute_sketches, schema).groupBy("doc_id")
        deduplicated = grouped.agg(
            expr(
                "min_by(struct(version, n_shingles, digest, signature), version) AS sketch"
            )
        )
        sketches = materialize(deduplicated.select("doc_id", "sketch.*"))
        with_nodes = with_group_totals(
            sketches, "digest", "doc_id", {"node": ("min", "doc_id")}
        ).drop("digest")
        return materialize(
            with_nodes.withColumn("node", expr("if(n_shingles > 0, node, doc_id)"))
        )

    def _members(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the nodes that share a bucket, with their ``keys``, ``crowd`` and ``text``.

        The result is written to Parquet in the shared work directory, since each later stage reads only a few columns.
        """
        colliding_nodes = nodes.drop("node").join(
            self.index.shared_keys(nodes), "doc_id"
        )
        versions = colliding_nodes.join(
            texts.withColumnRenamed("version", "own"), "doc_id"
        )
        members = first_per_key(versions, ["doc_id"], ["own"]).drop("own")
        path = new_work_dir(nodes.sparkSession)
        members.write.parquet(path)
        return nodes.sparkSession.read.schema(members.schema).parquet(path)

    def _hub_tiles(self, members: DataFrame) -> DataFrame:
        """Build one tile per document with up to two hubs. A bucket's hub is its member with the largest ``crowd``.

        The nearest hub tends to be the text the document was copied from, and the most central one the original.
        """
        postings = members.select("doc_id", "crowd", explode("keys").alias("key"))
        hubs = with_group_totals(
            postings, "key", "doc_id", {"hub": ("max", "struct(crowd, doc_id)")}
        )
        candidates = materialize(
            hubs.selectExpr("doc_id", "hub.doc_id AS hub")
            .filter("doc_id != hub")
            .distinct()
        )
        pairs = salted_join(
            candidates,
            members.selectExpr("doc_id AS hub", "crowd", "signature AS theirs"),
            "hub",
            "doc_id",
        )
        with_distance = pairs.join(
            members.select("doc_id", "signature"), "doc_id"
        ).withColumn(
            "distance",
            expr(
                "size(array_remove(zip_with(signature, theirs, (a, b) -> a = b), true))"
            ),
        )
        within_radius = with_distance.filter(col("distance") <= self.index.radius)
        best_hubs_expr = "array_distinct(array(min(struct(distance, hub)).hub, max(struct(crowd, hub)).hub)) AS hubs"
        endpoints = (
            within_radius.groupBy("doc_id")
            .agg(expr(best_hubs_expr))
            .selectExpr("*", "explode(array_append(hubs, doc_id)) AS end")
        )
        tiles = endpoints.selectExpr(
            "string(doc_id) AS tile",
            "end AS doc_id",
            "if(end = doc_id, hubs, array()) AS partners",
        )
        return tiles.withColumn("component", col("doc_id"))

    def _remaining_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that cover, exactly once, each pair within the radius that could connect two components.

        Large buckets are split into blocks, and a tile is a pair of blocks. Blocks of the bucket's largest component
        are not paired with each other, nor are ``is_loner`` blocks (``room < n_shingles``). This keeps the cost
        linear for documents that share a bucket with a dominant component, and for templated pages.
        """
        postings = members.selectExpr(
            *("doc_id", "component", "room < n_shingles AS is_loner"),
            f"1 + n_shingles DIV {_SHINGLES_PER_POSITION} AS n",
            "explode(keys) AS key",
        )
        component_weights = aggregate_by_key(
            postings,
            ["key", "component"],
            "sum(n) AS n",
            "sum(if(is_loner, n, 0)) AS lone",
        )
        buckets = aggregate_by_key(
            component_weights,
            ["key"],
            "sum(n) AS n",
            "sum(lone) AS lone",
            "max((n, component, lone)) AS main",
        )
        block_size = self.block_documents
        category_weights_expr = "array(n - main.n - (lone - main.lone), lone - main.lone, main.n - main.lone, main.lone)"
        candidate_buckets = buckets.filter("n > main.n AND n > lone").selectExpr(
            "key",
            "main.component AS main",
            f"if(n > {block_size}, transform({category_weights_expr}, own -> ceil(own / {block_size})), array(1L)) AS blocks",
        )
        block_assignments = salted_join(
            postings.drop("n"), candidate_buckets, "key", "doc_id"
        ).selectExpr(
            *("key", "doc_id"),
            "if(size(blocks) > 1, 2 * int(component = main) + int(is_loner), 0) AS sort",
            f"{_NUM_SORTS} * pmod(xxhash64(doc_id, key), blocks[sort]) + sort AS block",
            "transform(blocks, (count, other) -> if(sort & other = 0, count, 0)) AS met",
        )
        block_ids_expr = f"if(count > 0, sequence(other, {_NUM_SORTS} * count - 1, {_NUM_SORTS}), array())"
        paired_block_expr = f"explode(flatten(transform(met, (count, other) -> {block_ids_expr}))) AS opposite"
        block_members = block_assignments.filter("array_max(met) > 0").join(
            members.drop("keys"), "doc_id"
        )
        tiles = block_members.selectExpr("*", paired_block_expr).selectExpr(
            "concat_ws('/', key, least(block, opposite), greatest(block, opposite)) AS tile",
            "block <= opposite AS asks",
            "block >= opposite AS answers",
            *("key", "doc_id", "component", "n_shingles", "room", "signature"),
        )
        return _by_tile(tiles).mapInArrow(self._close_partners, _TILE_SCHEMA)

    def _with_rooms(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Add each member's ``component`` and, for members with many bucket collisions, the size bound ``room``.

        ``room`` is the largest shingle set it could match among the high-collision members of other components.
        Sets of sizes a and b that share m shingles match only if m >= (a + b) t / (1 + t), and m is at most
        the number of the document's shingles that also occur in another component.

        All other members have infinite ``room``. Their shingles are not counted, so no bound can prune them.
        """
        joined = members.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        labelled = joined.withColumn("component", coalesce("component", "doc_id"))
        has_many_collisions = f"crowd - size(keys) > {self.block_documents}"
        n_shingles = (
            members.filter(has_many_collisions).agg(F.sum("n_shingles")).first()[0] or 0
        )
        exclusive_counts = self._private_shingles(
            labelled.filter(has_many_collisions).select("doc_id", "component", "text"),
            n_shingles,
        )
        size_bound_expr = f"(n_shingles - coalesce(count, 0)) * {1 + 1 / self.threshold + 1e-9}D - n_shingles"
        with_counts = labelled.drop("text").join(exclusive_counts, "doc_id", "left")
        return materialize(
            with_counts.selectExpr(
                "* EXCEPT (count)",
                f"if({has_many_collisions}, {size_bound_expr}, double('inf')) AS room",
            )
        )

    def _private_shingles(self, docs: DataFrame, n_shingles: int) -> DataFrame:
        """Return each document's ``count`` of shingles exclusive to its ``component``, omitting zero counts.

        Shingles, and then their counts, are hash-partitioned into buckets of bounded size, with ``n_shingles``
        setting the bucket count. They are shuffled as arrays to avoid a Spark row and window per shingle.
        """
        num_buckets = max(
            get_shuffle_partitions(docs), n_shingles // _SHINGLES_PER_BUCKET + 1
        )

        def emit_postings(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                sets = shingle_sets(batch["text"], self.shingle_words)
                shingles = np.concatenate(sets).view(np.int64)
                _, first_indices, inverse = np.unique(
                    shingles, return_index=True, return_inverse=True
                )
                is_common = np.bincount(inverse)[inverse] >= _COMMON_SHINGLE_THRESHOLD
                emit_mask = ~is_common
                emit_mask[first_indices] = True
                doc_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[
                    emit_mask
                ]
                doc_columns = {
                    name: batch[name].to_numpy()[doc_indices]
                    for name in ("doc_id", "component")
                }
                yield _bucket_by_hash(
                    {
                        "shingle": shingles[emit_mask],
                        **doc_columns,
                        "common": is_common[emit_mask].view(np.int8),
                    },
                    num_buckets,
                )

        def count_exclusive_shingles(bucket: pa.Table) -> pa.Table:
            shingles, doc_ids, components, is_common = (
                flatten(column)[0] for column in bucket.columns[1:]
            )
            _, first_indices, inverse = np.unique(
                shingles, return_index=True, return_inverse=True
            )
            is_shared = np.zeros(len(first_indices), bool)
            is_shared[
                inverse[
                    (is_common > 0) | (components != components[first_indices][inverse])
                ]
            ] = True
            unique_doc_ids, counts = np.unique(
                doc_ids[~is_shared[inverse]], return_counts=True
            )
            return pa.table(
                _bucket_by_hash(
                    {"doc_id": unique_doc_ids, "count": counts}, num_buckets
                )
            )

        def sum_counts(bucket: pa.Table) -> pa.Table:
            doc_ids, inverse = np.unique(
                flatten(bucket["doc_id"])[0], return_inverse=True
            )
            totals = np.bincount(inverse, flatten(bucket["count"])[0])
            return pa.table({"doc_id": doc_ids, "count": totals.astype(np.int64)})

        schema = "shingle array<bigint>, doc_id array<bigint>, component array<bigint>, common array<tinyint>"
        grouped_postings = docs.mapInArrow(
            emit_postings, f"lot bigint, {schema}"
        ).groupBy("lot")
        partial_counts = grouped_postings.applyInArrow(
            count_exclusive_shingles,
            "lot bigint, doc_id array<bigint>, count array<bigint>",
        )
        return partial_counts.groupBy("lot").applyInArrow(
            sum_counts, "doc_id bigint, count bigint"
        )

    def _close_partners(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, groups in rebatch_by_group(batches, "tile"):
            keys, doc_ids, components, sizes, size_bounds, is_left, is_right = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in (
                    "key",
                    "doc_id",
                    "component",
                    "n_shingles",
                    "room",
                    "asks",
                    "answers",
                )
            )
            signatures = flatten(batch["signature"])[0].reshape(len(batch), -1)
            partners, is_paired = [doc_ids[:0]] * len(batch), np.zeros(len(batch), bool)
            for rows in groups:
                left = rows[is_left[rows]]
                right = rows[is_right[rows]]
                is_candidate = self.index.close_pairs(
                    signatures[left], signatures[right], keys[rows[0]]
                )
                is_candidate &= (components[left, None] != components[right]) & (
                    ~is_left[right] | (left[:, None] < right)
                )
                within_bounds = (sizes[right] <= size_bounds[left, None]) & (
                    sizes[left, None] <= size_bounds[right]
                )
                is_candidate &= (
                    within_bounds
                    | np.isinf(size_bounds[left, None])
                    | np.isinf(size_bounds[right])
                )
                for row in np.flatnonzero(is_candidate.any(axis=1)):
                    partners[left[row]] = doc_ids[right[is_candidate[row]]]
                    is_paired[left[row]] = is_paired[right[is_candidate[row]]] = True
            paired_docs = batch.select(["tile", "doc_id", "component"]).filter(
                is_paired
            )
            partner_lists = [partners[row] for row in np.flatnonzero(is_paired)]
            yield paired_docs.append_column(
                "partners", pa.array(partner_lists, pa.list_(pa.int64()))
            )

    def _confirmed(self, tiles: DataFrame, members: DataFrame) -> DataFrame:
        """Return edges between components, each verified by the Jaccard similarity of two full shingle sets."""

        def verify_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, groups in rebatch_by_group(split_batches(batches), "tile"):
                sets = shingle_sets(batch["text"], self.shingle_words)
                doc_ids = batch["doc_id"].to_numpy()
                initial_labels = batch["component"].to_numpy()
                (partners, offsets), labels = (
                    flatten(batch["partners"]),
                    initial_labels.copy(),
                )
                for rows in groups:
                    for row in rows[offsets[rows] < offsets[rows + 1]]:
                        candidates = rows[
                            np.isin(
                                doc_ids[rows], partners[offsets[row] : offsets[row + 1]]
                            )
                        ]
                        candidates = candidates[labels[candidates] != labels[row]]
                        if len(candidates):
                            matches = candidates[
                                jaccard(
                                    sets[row],
                                    [sets[candidate] for candidate in candidates],
                                )
                                >= self.threshold
                            ]
                            labels[rows[np.isin(labels[rows], labels[matches])]] = (
                                labels[row]
                            )
                yield pa.record_batch({"node": initial_labels, "other": labels}).filter(
                    initial_labels != labels
                )

        tiles_with_text = salted_join(
            materialize(tiles), members.select("doc_id", "text"), "doc_id", "tile"
        )
        return _by_tile(tiles_with_text).mapInArrow(
            verify_candidates, "node bigint, other bigint"
        )


def _bucket_by_hash(columns: dict[str, np.ndarray], num_buckets: int) -> pa.RecordBatch:
    """Hash-partition rows on the first column and return one row of arrays per bucket (``lot``)."""
    bucket_ids = (
        mix64(next(iter(columns.values())).view(np.uint64)) % np.uint64(num_buckets)
    ).view(np.int64)
    order, (unique_ids, sizes) = np.argsort(bucket_ids, kind="stable"), np.unique(
        bucket_ids, return_counts=True
    )
    arrays = {
        name: list_array(values[order], lengths_to_offsets(sizes))
        for name, values in columns.items()
    }
    return pa.record_batch({"lot": unique_ids, **arrays})


def _by_tile(rows: DataFrame) -> DataFrame:
    """Repartition by tile and sort in a total order, so a retried task picks the same edges."""
    return rows.repartition("tile").sortWithinPartitions("tile", "doc_id")

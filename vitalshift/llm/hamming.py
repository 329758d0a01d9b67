"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) to find all signature pairs within a Hamming distance.

Each signature is split into chunks. By the pigeonhole principle, two signatures at distance ``r`` or less
differ in at most ``r // chunks`` symbols of some chunk. Each chunk is therefore indexed once for every way
to omit that many symbols, which guarantees that any such pair shares a bucket key.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from vitalshift.llm.arrays import flatten, mix64
from vitalshift.llm.skew import with_group_totals
from vitalshift.session import materialize

SIGNATURE_LENGTH = 80
CHUNK_SYMBOLS = 5
MISS_RATE = 5e-5

# The low bits of a key hold its pattern index.
PATTERN_MASK = 0xFFF


@dataclass
class MultiIndex:
    """Index layout for matching signatures of length ``symbols`` within Hamming distance ``radius``."""

    radius: int
    symbols: int = SIGNATURE_LENGTH
    chunk_symbols: int = CHUNK_SYMBOLS

    def __post_init__(self):
        if self.symbols % self.chunk_symbols or not 0 <= self.radius < self.symbols:
            raise ValueError(
                "a signature must be whole chunks and longer than the radius"
            )
        if len(self.patterns) > PATTERN_MASK:
            raise ValueError("too many keys per signature; use shorter chunks")

    @classmethod
    def for_similarity(
        cls,
        threshold: float,
        miss_rate: float = MISS_RATE,
        num_symbols: int = SIGNATURE_LENGTH,
    ) -> "MultiIndex":
        """Choose the smallest radius that misses at most ``miss_rate`` of MinHash pairs at Jaccard ``threshold``."""
        distance_pmf = [
            math.comb(num_symbols, d)
            * (1 - threshold) ** d
            * threshold ** (num_symbols - d)
            for d in range(num_symbols)
        ]
        return cls(
            min(
                int(np.searchsorted(np.cumsum(distance_pmf), 1 - miss_rate)),
                num_symbols - 1,
            ),
            num_symbols,
        )

    @cached_property
    def patterns(self) -> np.ndarray:
        """The symbol positions hashed into each of a signature's keys."""
        max_mismatches = self.radius // (self.symbols // self.chunk_symbols)
        chunks = np.arange(self.symbols).reshape(-1, self.chunk_symbols)
        return np.array(
            [
                positions
                for chunk in chunks
                for positions in combinations(
                    chunk, self.chunk_symbols - max_mismatches
                )
            ]
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of bucket keys per signature."""
        hashes = np.zeros((len(signatures), len(self.patterns)), np.uint64)
        for positions in self.patterns.T:
            hashes = mix64(hashes ^ signatures[:, positions].astype(np.uint64))
        return hashes.view(np.int64) & ~PATTERN_MASK | np.arange(len(self.patterns))

    def close_pairs(self, left: np.ndarray, right: np.ndarray, key: int) -> np.ndarray:
        """Return a mask of a bucket's pairs within the radius. Each pair counts only under its first shared key."""
        is_equal = left[:, None] == right
        is_match = is_equal.sum(axis=2, dtype=np.int16) >= self.symbols - self.radius
        earlier_patterns = self.patterns[: key & PATTERN_MASK]
        is_match[is_match] = (
            ~is_equal[is_match][:, earlier_patterns.T].all(axis=1).any(axis=1)
        )
        return is_match

    def shared_keys(self, df: DataFrame) -> DataFrame:
        """Return the signature ``keys`` that each ``doc_id`` shares with others, and their total bucket size (``crowd``).

        Most keys occur in only one row and are filtered out after a single sort. Range partitioning on both
        key and id spreads a hot key across tasks. Only the remaining keys are counted.
        """

        def generate_postings(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = self.keys(
                    flatten(batch["signature"])[0].reshape(-1, self.symbols)
                )
                yield pa.record_batch(
                    {
                        "key": keys.ravel(),
                        "doc_id": np.repeat(batch["doc_id"], keys.shape[1]),
                    }
                )

        postings_df = df.select("doc_id", "signature").mapInArrow(
            generate_postings, "key bigint, doc_id bigint"
        )
        sorted_df = postings_df.repartitionByRange(
            "key", "doc_id"
        ).sortWithinPartitions("key")
        candidates_df = materialize(
            sorted_df.mapInArrow(_filter_key_collisions, "key bigint, doc_id bigint")
        )
        shared_df = with_group_totals(
            candidates_df, "key", "doc_id", {"size": ("sum", "1")}
        ).filter("size > 1")
        return shared_df.groupBy("doc_id").agg(
            collect_list("key").alias("keys"), F.sum("size").alias("crowd")
        )


def _filter_key_collisions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the rows of key-sorted batches that share a key with an adjacent row.

    The first and last rows of a batch are always kept, since their keys may continue in another batch.
    """
    for batch in batches:
        keys = batch["key"].to_numpy()
        same_key = np.concatenate([[True], keys[1:] == keys[:-1], [True]])
        yield batch.filter(same_key[1:] | same_key[:-1])

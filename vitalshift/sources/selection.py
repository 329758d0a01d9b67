"""Filter scans by subject, page, export or file, using pruning and predicate pushdown to avoid full table scans."""

from collections.abc import Callable, Collection, Iterable
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, broadcast, expr, get, lit, split

from vitalshift.operators.joins import bloom_word_and_mask_sql, lookup_join
from vitalshift.operators.partitioning import keys_fit_broadcast
from vitalshift.operators.reshape import aggregate_by_key, union_all
from vitalshift.session import materialize
from vitalshift.sources.filesystem import FILE_VERSION_EXPR

MAX_PUSHDOWN_IDS = 10_000

# Spark pushes IN lists of up to ten values down to Parquet as equality predicates, allowing exact page skipping.
# Longer lists still skip row groups exactly, but skip pages only by the list's min/max range.
_MAX_IN_LIST_SIZE = 10
_MAX_IN_LISTS = 40
_MAX_EXACT_PUSHDOWN_IDS = _MAX_IN_LIST_SIZE * _MAX_IN_LISTS

# Size limits, in 64-bit words, for the file-pruning Bloom filter, which is embedded in the query plan.
_MIN_FILE_WORDS, MAX_FILE_WORDS = 1 << 8, 1 << 18


def hash_sql(column: str) -> str:
    """Build SQL that hashes an ID. The hash is collision-free for 64-bit integers."""
    return f"xxhash64(bigint({column}))"


def bucket_sql(column: str, num_buckets: int) -> str:
    """Build SQL that assigns an ID to a bucket. Buckets are contiguous, non-overlapping hash ranges."""
    return f"int(shiftright(shiftrightunsigned({hash_sql(column)}, 32) * {num_buckets}, 32))"


def prune_files(
    scan_df: DataFrame, files_df: DataFrame, max_words: int = MAX_FILE_WORDS
) -> DataFrame:
    """Prune a scan of any file format to the ``file_version`` values in ``files_df``, allowing a few false positives.

    Supports any number of files, because only a Bloom filter of at most ``max_words`` words is collected to the
    driver. Spark applies it to the file listing before planning tasks. The false positive rate is under 1 in 1,000
    with at least one word per file, and 1 in 30 at eight files per word.
    """
    bloom_words = [0] * min(max(files_df.count(), _MIN_FILE_WORDS), max_words)
    word_index, mask = bloom_word_and_mask_sql("file_version", len(bloom_words))
    for index, bits in aggregate_by_key(
        files_df.selectExpr("*", f"{word_index} AS _word"), ["_word"], f"bit_or({mask})"
    ).collect():
        bloom_words[index] = bits
    # A single string, which the optimizer folds into an array, parses much faster than one literal per word.
    bloom_filter = split(lit(",".join(map(str, bloom_words))), ",").cast(
        "array<bigint>"
    )
    word_index, mask = map(
        expr, bloom_word_and_mask_sql(FILE_VERSION_EXPR, len(bloom_words))
    )
    return scan_df.filter(
        mask.bitwiseAND(bitwise_not(get(bloom_filter, word_index.cast("int")))) == 0
    )


class IdSet:
    """A lazily evaluated set of the distinct, non-null integer IDs in one column of ``df``.

    Up to ``max_listed`` IDs are pushed down as literals so the scan can skip non-matching data. Larger sets stay
    distributed and are joined. A join is also used when there are so many IDs per bucket that planning the
    predicates would cost more than the I/O it saves. Both strategies return the same rows.
    """

    def __init__(
        self,
        df: DataFrame,
        column: str = "subject_id",
        max_listed: int = MAX_PUSHDOWN_IDS,
    ):
        self.column, self._max_listed = column, max_listed
        self._distinct = (
            df.selectExpr(f"bigint({column}) AS {column}")
            .filter(f"{column} IS NOT NULL")
            .distinct()
        )
        self._buckets: dict[int, set[int]] = {}

    @cached_property
    def _hashes(self) -> dict[int, int] | None:
        """A mapping from ID to hash, or None if there are more than ``max_listed`` IDs."""
        rows = self._distinct.selectExpr(self.column, hash_sql(self.column)).take(
            self._max_listed + 1
        )
        return dict(rows) if len(rows) <= self._max_listed else None

    @cached_property
    def ids(self) -> DataFrame:
        """A DataFrame with one row per ID and no lineage to the source DataFrame."""
        if self._hashes is None:
            return materialize(self._distinct)
        if len(self._hashes) > _MAX_EXACT_PUSHDOWN_IDS:
            return self._distinct.sparkSession.createDataFrame(
                pa.table({self.column: list(self._hashes)})
            )
        id_array_sql = (
            f"CAST(array({_format_long_literals(self._hashes)}) AS array<bigint>)"
        )
        return self._distinct.sparkSession.sql(
            f"SELECT explode({id_array_sql}) AS {self.column}"
        )

    def is_empty(self) -> bool:
        """Return whether the set contains no IDs."""
        return self._hashes == {}

    def from_buckets(
        self,
        scan_buckets: Callable[[set[int]], DataFrame],
        num_buckets: int,
        spread_by: str,
        hash_column: str,
    ) -> DataFrame:
        """Like ``restrict``, but for a bucketed table. ``scan_buckets`` reads a given subset of its buckets.

        Collected IDs are sorted by hash and split into batches, each of which scans only its own buckets. Batches
        are small enough for exact page skipping, unlike a single scan for thousands of IDs. If there are more
        batches than buckets, each bucket containing an ID is read once and semi-joined instead.
        """
        if self._hashes is None:
            if num_buckets not in self._buckets:
                bucket_rows = (
                    self.ids.selectExpr(bucket_sql(self.column, num_buckets))
                    .distinct()
                    .collect()
                )
                self._buckets[num_buckets] = {bucket for (bucket,) in bucket_rows}
            return self.restrict(scan_buckets(self._buckets[num_buckets]), spread_by)

        def scan_for_hashes(hashes: Iterable[int]) -> DataFrame:
            return scan_buckets(
                {(id_hash >> 32 & 0xFFFFFFFF) * num_buckets >> 32 for id_hash in hashes}
            )

        sorted_hashes = sorted(self._hashes.values())
        batches = [
            sorted_hashes[start : start + _MAX_EXACT_PUSHDOWN_IDS]
            for start in range(0, max(len(sorted_hashes), 1), _MAX_EXACT_PUSHDOWN_IDS)
        ]
        if len(batches) > num_buckets:
            return self._join(scan_for_hashes(sorted_hashes), "left_semi", spread_by)
        return union_all(
            scan_for_hashes(batch).filter(_in_predicate_sql(hash_column, batch))
            for batch in batches
        )

    def restrict(
        self,
        df: DataFrame,
        spread_by: str | None = None,
        hash_column: str | None = None,
    ) -> DataFrame:
        """Return the rows of ``df`` whose ID is in the set.

        For skewed IDs, ``spread_by`` names a column that varies within an ID and is used to salt the join.
        ``hash_column`` names a column holding the ID's hash (see ``hash_sql``), if the files are sorted by it.
        """
        if self._hashes is not None and not (
            hash_column and len(self._hashes) > _MAX_EXACT_PUSHDOWN_IDS
        ):
            return df.filter(
                _in_predicate_sql(hash_column, self._hashes.values())
                if hash_column
                else _in_predicate_sql(self.column, self._hashes)
            )
        return self._join(df, "left_semi", spread_by)

    def exclude(self, df: DataFrame, spread_by: str | None = None) -> DataFrame:
        """Return the rows of ``df`` that ``restrict`` would filter out."""
        if self._hashes is not None:
            return df.filter(
                f"({_in_predicate_sql(self.column, self._hashes)}) IS NOT TRUE"
            )
        return self._join(df, "left_anti", spread_by)

    def _join(self, df: DataFrame, how: str, spread_by: str | None) -> DataFrame:
        if self._fits_broadcast:
            return df.join(broadcast(self.ids), self.column, how).select(*df.columns)
        num_salts = None if spread_by else 1
        return lookup_join(
            df, self.ids, [self.column], how, spread_by or self.column, num_salts
        ).select(*df.columns)

    @cached_property
    def _fits_broadcast(self) -> bool:
        return self._hashes is not None or keys_fit_broadcast(self.ids)


def _in_predicate_sql(column: str, values: Collection[int]) -> str:
    sorted_values = sorted(values)
    list_size = max(_MAX_IN_LIST_SIZE, -(-len(values) // _MAX_IN_LISTS))
    in_lists = (
        _format_long_literals(sorted_values[start : start + list_size])
        for start in range(0, len(sorted_values), list_size)
    )
    return " OR ".join(f"{column} IN ({in_list})" for in_list in in_lists) or "false"


def _format_long_literals(values: Iterable[int]) -> str:
    return ", ".join(f"{value}L" for value in values)

"""Synthetic documents and reference implementations of the corpus operators."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from vitalshift.llm.tokens import DocumentEncoder

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two Words",
    "it's  they'RE 'll\t'd!'s ''t x're",
    "naïve ÉCOLE İstanbul, ΟΔΟΣ straße é µ ª",
    "日本語のテキスト。 😀😀 ١٢٣ ½",
    "no break   wide　\u0085 \x1c \x00 end  \r\n",
    "<|endoftext|> <|startoftext|>",
    "a" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row id tie line lines positions version node component kept of prediction draw part ids start
    n_lines n_dropped component_id matches _salt""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, n_words: int, alphabet: str = "etaoinshrdlu") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def lower(text: str) -> str:
    return text.translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(
    encoder: DocumentEncoder, texts: Iterable[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(encoder.definition)
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, encoder.end_id]
        for text in texts
    ]


def unpack_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def shingle_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = words_of(lower(text or ""))
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def near_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int = 80
) -> dict[int, int]:
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    candidate_pairs = (
        (a, b)
        for a in shingles
        for b in shingles
        if a < b and not shingles[a].isdisjoint(shingles[b])
    )
    edges = (
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    )
    return components(shingles, edges)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

import random
import re
from collections import defaultdict

from tests.compare import rows, to_sorted_tuples
from tests.llm.corpus import (
    documents,
    lower,
    get_physical_plan,
    with_conflicting_columns,
)
from vitalshift.llm.line_dedup import dedup_lines, drop_common_lines

COLUMNS = ("doc_id", "n_lines", "n_dropped", "text")


def test_keeps_common_lines_only_in_first_document(spark):
    texts = [
        "Cookie notice\nown line one\nCookie notice\nshort\nÉCOLE NORMALE",
        " \tCOOKIE NOTICE\r\nshort\nown line two\nown line two\ncookie notice\n\néCOLE NORMALE",
        "cookie notice",
        "cookie  notice\n cookie notice\n😀😀😀😀😀😀😀😀😀\n0123456789\n",
        "😀😀😀😀😀😀😀😀😀\n0123456789",
        None,
        "",
    ]
    result = dedup_lines(with_conflicting_columns(documents(spark, texts)))
    assert to_sorted_tuples(result, *COLUMNS) == [
        (0, 5, 0, texts[0]),
        (1, 7, 2, "short\nown line two\nown line two\n\néCOLE NORMALE"),
        (2, 1, 1, ""),
        (3, 5, 0, texts[3]),
        (4, 2, 1, "😀" * 9),
        (5, 1, 0, ""),
        (6, 1, 0, ""),
    ]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_min_documents_counts_distinct_documents_not_rows_or_lines(spark):
    rare_line = "seen in two documents"
    common_line = "seen in three documents"
    full_text = f"{rare_line}\n{rare_line}\n{common_line}"
    docs = documents(
        spark,
        [full_text, full_text, full_text, f"{common_line}\nx", common_line, full_text],
        [1, 2, 2, 2, 3, None],
    )
    deduped_text = f"{rare_line}\n{rare_line}"
    assert to_sorted_tuples(dedup_lines(docs, min_documents=3), *COLUMNS) == [
        (None, 3, 1, deduped_text),
        (1, 3, 0, full_text),
        (2, 2, 1, "x"),
        (2, 3, 1, deduped_text),
        (2, 3, 1, deduped_text),
        (3, 1, 1, ""),
    ]


def test_matches_reference_on_random_texts(spark):
    def normalize_line(line: str) -> str:
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    rng = random.Random(0)
    fragments = [
        "word",
        "WORD",
        "Émile",
        "émile",
        " ",
        "\t",
        "\r",
        "\u00a0",
        "😀",
        "\n",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in text.split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    expected = []
    for doc_id, lines in enumerate(text.split("\n") for text in texts):
        retained_lines = [
            line
            for line in lines
            if len(normalize_line(line)) < 10
            or min(doc_ids_by_line[normalize_line(line)]) == doc_id
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    assert sum(row[2] for row in expected) > 100
    assert to_sorted_tuples(dedup_lines(documents(spark, texts)), *COLUMNS) == expected


def test_handles_large_documents_and_preserves_other_columns(spark):
    lines = [f"line number {number}" for number in range(60_000)]
    docs = with_conflicting_columns(
        documents(
            spark, ["\n".join(lines[::2]), "\n".join(lines), f"{lines[0]}\n ", None]
        )
    )
    cleaned_df = drop_common_lines(docs, keep_blank=False)
    assert cleaned_df.dtypes == docs.dtypes
    assert to_sorted_tuples(cleaned_df, "doc_id", "text", "lines") == [
        (i, "\n".join(lines[i::2]), "extra") for i in (0, 1)
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(dedup_lines(documents(spark, []))) == []

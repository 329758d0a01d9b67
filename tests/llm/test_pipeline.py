from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import group_rows, rows, to_sorted_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    reference_token_ids,
    near_duplicate_groups,
    unpack_ids,
)
from vitalshift.llm.line_dedup import dedup_lines


@pytest.fixture
def write_corpus(tiny_dir, tmp_path):
    def write(docs: pa.Table) -> str:
        pq.write_table(docs, tmp_path / "documents.parquet")
        pq.write_table(
            pq.read_table(f"{tiny_dir}/labels.parquet"), tmp_path / "labels.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_consumes_previous_stage_output(
    spark, tiny_dir, tmp_path, write_corpus, word_encoder
):
    generated, labels = (
        pq.read_table(f"{tiny_dir}/{name}.parquet") for name in ("documents", "labels")
    )
    high_quality_ids = {
        doc_id
        for doc_id, quality in to_sorted_tuples(labels, "doc_id", "quality")
        if quality
    }
    # These variants share no lines, so only near-duplicate detection can remove one.
    line = " ".join(
        max(
            (
                row["text"]
                for row in rows(generated)
                if row["doc_id"] in high_quality_ids
            ),
            key=len,
        ).split()[::-1]
    )
    extra_rows = [
        (1000, line),
        (1000, line),
        (1001, apply_random_edits(line, 1)),
        (None, apply_random_edits(line, 2)),
        *enumerate(EDGE_CASE_TEXTS, 2000),
    ]
    extra_docs = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in extra_rows],
        generated.schema,
    )
    docs = pa.concat_tables([generated, extra_docs])
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.array(["extra"] * len(docs)))

    segments_df = corpus_pipeline.run(
        spark, write_corpus(docs), str(tmp_path / "stages")
    )
    stages = [
        pq.read_table(tmp_path / "stages" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    identified, filtered, cleaned, deduped = (
        dict(to_sorted_tuples(stage, "doc_id", "text")) for stage in stages
    )
    assert all(stage.schema.names == docs.schema.names for stage in stages)
    assert all(
        after.keys() <= before.keys()
        for before, after in pairwise([identified, filtered, cleaned, deduped])
    )
    assert (
        2000 not in identified
        and len(filtered) < len(identified)
        and len(high_quality_ids - filtered.keys()) < 0.1 * len(high_quality_ids)
    )
    line_deduped = dict(
        to_sorted_tuples(
            dedup_lines(spark.createDataFrame(stages[1])), "doc_id", "text"
        )
    )
    assert (
        filtered
        != cleaned
        == {doc_id: text for doc_id, text in line_deduped.items() if text.strip()}
    )
    assert all(
        len(text) == n_chars
        for text, n_chars in to_sorted_tuples(stages[2], "text", "n_chars")
    )
    del cleaned[None]
    assert 1001 in cleaned and 1001 not in deduped and len(stages[3]) == len(deduped)
    assert deduped.keys() == set(near_duplicate_groups(cleaned, 5).values())
    packed = [
        to_sorted_tuples(doc_segments, "start", "ids")
        for _, doc_segments in sorted(group_rows(segments_df, "doc_id").items())
    ]
    assert [
        unpack_ids(b"".join(ids for _, ids in doc_segments)) for doc_segments in packed
    ] == reference_token_ids(word_encoder, deduped.values())
    sequences = to_sorted_tuples(
        pq.read_table(tmp_path / "stages" / "sequences"), "sequence_id", "ids"
    )
    assert b"".join(ids for _, ids in sequences).startswith(
        b"".join(ids for doc_segments in packed for _, ids in doc_segments)
    )


def test_skips_language_check_with_warning_when_corpus_has_no_labels(spark, caplog):
    docs = documents(spark, ["some words", "1 + 1", None]).selectExpr(
        "*", "string(NULL) AS lang"
    )
    assert to_sorted_tuples(
        corpus_pipeline.filter_language(spark, docs, ""), "doc_id"
    ) == [(0,)]
    assert "languages are not checked" in caplog.text


def test_empty_input_returns_no_rows(spark, tiny_dir, write_corpus):
    assert (
        rows(
            corpus_pipeline.run(
                spark, write_corpus(pq.read_table(f"{tiny_dir}/documents.parquet")[:0])
            )
        )
        == []
    )

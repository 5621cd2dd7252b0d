"""Test the reports on sample, empty and null-valued tables, and the pipeline on synthetic cases."""

import os
import zlib
from hashlib import sha1, sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_tables_equal
from tests.llm.samples import by_id, generate_text, with_edge_case_texts
from weirhouse.llm import queries, repeated_lines, sql
from weirhouse.sources.tables import read_table, table_path
from weirhouse.storage import materialize

TABLES = ["documents", "benchmark", "labels", "pages"]
QUERIES_WITH_SQL = [
    "benchmark_contamination",
    "repeated_lines",
    "archived_pages",
    "exact_duplicates",
]
# Expected column values in each report for a row with null text.
EXPECTED_FOR_NULLS = {
    "benchmark_contamination": {"n_words": 0, "items_sha256": sha256().hexdigest()},
    "near_duplicates": {"class_id": 0, "class_size": 3},
    "repeated_lines": {"n_removed": 0, "text": ""},
    "language_model_scores": {"n_tokens": 1, "n_known": 1},
    "repeated_substrings": {"n_bytes": 0, "kept_sha256": sha256().hexdigest()},
    "archived_pages": {"payload_digest": sha1().hexdigest(), "record_type": "response"},
    "packed_pieces": {"length": 1, "ids_crc32": zlib.crc32(b"\2\0\0\0")},
    "token_counts": {"n_tokens": 0, "over_limit": False, "chars_within_limit": 0},
    "exact_duplicates": {"keep_id": 0, "text_sha256": sha256().hexdigest()},
    "toxicity_scores": {"score": 0.0, "predicted": 0},
}


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        empty_table = pq.read_schema(table_path(data_dir, name)).empty_table()
        pq.write_table(empty_table, table_path(output_dir, name))
    return output_dir


@pytest.fixture(scope="module")
def null_dir(data_dir, tmp_path_factory):
    """Create a directory of three-row tables in which every column except the id is null."""
    output_dir = str(tmp_path_factory.mktemp("nulls"))
    for name in TABLES:
        schema = pq.read_schema(table_path(data_dir, name))
        rows = [{schema.names[0]: row_id} for row_id in range(3)]
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(output_dir, name))
    return output_dir


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_report_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for view in TABLES:
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{table_path(data_dir, view)}'"
            )
        expected = connection.sql(getattr(sql, name.upper())).to_arrow_table()
    result = getattr(queries, name)(spark, data_dir)
    assert_tables_equal(
        result.select(result.columns[: expected.num_columns]).toArrow(), expected
    )


@pytest.mark.parametrize("name", EXPECTED_FOR_NULLS)
def test_empty_tables_produce_empty_report(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("name", "expected"), EXPECTED_FOR_NULLS.items(), ids=list(EXPECTED_FOR_NULLS)
)
def test_null_texts_are_reported_as_empty(spark, null_dir, name, expected):
    rows = getattr(queries, name)(spark, null_dir).select(*expected).collect()
    assert [row.asDict() for row in rows] == [expected] * 3


def test_removes_one_and_two_line_duplicates(spark, corpus, root):
    paragraph = generate_text(1, 60)
    line_pair = f"{generate_text(2, 30)}\n{generate_text(3, 30)}"
    original = f"{paragraph}\n{line_pair}\nfooter"
    texts = {
        1: original,
        2: paragraph,
        3: f"above\n{line_pair}\nbelow",
        4: "own\n footer\nown",
    }
    corpus(texts).write.parquet(table_path(root, "documents"))
    result = by_id(queries.repeated_lines(spark, root))
    expected = {1: (original, 0), 2: ("", 1), 3: ("above\nbelow", 2), 4: ("own", 2)}
    assert {
        doc_id: (row.text, row.n_removed) for doc_id, row in result.items()
    } == expected


def test_removes_whole_duplicate_passages_and_shorter_duplicates(spark, corpus, root):
    lines = [generate_text(seed, 8) for seed in range(6)]
    passage = "\n\n".join(lines)
    texts = {
        1: passage,
        2: f"above\n{passage}\nbelow\n{lines[2]}",
        3: "\n".join(lines[::-1]),
    }
    corpus(texts).write.parquet(table_path(root, "documents"))
    result = by_id(queries.repeated_lines(spark, root))
    expected = {1: (0, 0, passage, 0), 2: (12, 2, "above\nbelow", 11), 3: (6, 1, "", 0)}
    assert {doc_id: row[2:] for doc_id, row in result.items()} == expected


def test_line_removal_requires_matching_fingerprints(spark, corpus, root, monkeypatch):
    lines = [generate_text(seed, 60) for seed in range(4)]
    passage = "\n".join([*lines, "footer"])
    texts = {1: passage, 2: passage, 3: "\n".join(lines[:2]), 4: lines[2], 5: "footer"}
    corpus(texts).write.parquet(table_path(root, "documents"))

    def get_removed_counts():
        return [
            row.n_removed
            for row in sorted(queries.repeated_lines(spark, root).collect())
        ]

    assert get_removed_counts() == [0, 5, 2, 1, 1]
    original_extend = repeated_lines._extend
    monkeypatch.setattr(
        repeated_lines,
        "_extend",
        lambda candidates, size: original_extend(candidates.limit(0), size),
    )
    assert get_removed_counts() == [0, 0, 0, 0, 0]


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_dir):
    larger_dir = os.path.join(os.path.dirname(data_dir), "sf0.1")
    scores = queries.toxicity_scores(spark, larger_dir).where("held_out")
    labelled = scores.join(read_table(spark, larger_dir, "labels"), "doc_id").toPandas()
    true_positives = (labelled.predicted * labelled.toxic).sum()
    assert true_positives >= 0.95 * labelled.predicted.sum()
    # Recall is lower because some texts labelled toxic are garbled and contain no abusive words.
    assert true_positives >= 0.88 * labelled.toxic.sum()


def test_each_stage_drops_only_expected_documents(
    spark, table, corpus, root, tokenizer
):
    item_text = generate_text(1, 20)
    # Document 0 has synthetic toxic text and is dropped first, so its near-duplicate must be kept.
    texts = with_edge_case_texts(
        [
            f"{generate_text(2, 200)} you idiot",
            generate_text(2, 200),
            generate_text(2, 200).replace(" ", "\n"),
            f"{generate_text(2, 200)} with a tail",
            f"{generate_text(3, 50)} {item_text}",
            generate_text(4, 50),
        ]
    )
    corpus(texts).write.parquet(table_path(root, "documents"))
    table([(1, item_text)], "item_id bigint, text string").write.parquet(
        table_path(root, "benchmark")
    )
    table([(5, 0)], "doc_id bigint, toxic int").write.parquet(
        table_path(root, "labels")
    )
    docs = read_table(spark, root, "documents")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{0}, {2, -1}, {3}, {4}]
    ):
        filtered_docs = materialize(stage(spark, docs, root))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert (filtered_docs.dtypes, by_id(filtered_docs).keys()) == (
            docs.dtypes,
            texts.keys(),
        )
        assert set(filtered_docs.collect()) <= set(docs.collect())
        docs = filtered_docs
    pieces = corpus_pipeline.pack(spark, docs, root).collect()
    token_ids = {
        doc_id: tokenizer.encode(text).ids + [2] for doc_id, text in texts.items()
    }
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        expected = np.array(
            token_ids[piece.doc_id][piece.start :][: piece.length], "<u4"
        ).tobytes()
        assert (piece.ids, piece.ids_crc32) == (expected, zlib.crc32(expected))


def test_pipeline_runs_on_empty_tables(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []

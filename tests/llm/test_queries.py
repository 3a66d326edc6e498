"""End-to-end tests for the built-in corpus queries and the corpus pipeline."""

import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from jobmill.llm import __main__ as command_line
from jobmill.llm import queries
from jobmill.queries.catalog import get_reference_sql
from jobmill.sources import scratch
from jobmill.sources.tables import load, write_table
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan


def read_column_by_doc_id(directory: str, table: str, column: str) -> dict:
    rows = pq.read_table(Path(directory, f"{table}.parquet")).to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


@pytest.mark.parametrize(
    "query", [queries.nearest_vectors, queries.exact_copies, queries.near_duplicates]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.register(table, pq.read_table(Path(data_dir, f"{table}.parquet")))
    result = query(spark, data_dir)
    expected = connection.sql(get_reference_sql(query))
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def test_base_license_notices_match_exact_phrase_search(spark, data_dir):
    phrases = {
        "mit": "under the mit license".split(),
        "apache-2": "apache license version 2".split(),
        "cc-by-nc": "cc by nc".split(),
    }
    texts = read_column_by_doc_id(data_dir, "documents", "text")
    notices_df = queries.license_notices(spark, data_dir)
    for row in notices_df.collect():
        lowercase_text = texts.pop(row.doc_id).encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        matches = {
            offset: label
            for label, phrase in phrases.items()
            for offset in range(len(words))
            if words[offset : offset + len(phrase)] == phrase
        }
        offset_bounds = min(matches, default=None), max(matches, default=None)
        labels = sorted(set(matches.values()))
        assert row[1:6] == (len(words), len(matches), *offset_bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and (
            row.score == 1 or not matches
        )
    assert not texts


def test_held_out_documents_are_excluded_from_training_and_mostly_classified_correctly(
    spark, data_dir
):
    labels = read_column_by_doc_id(data_dir, "labels", "toxic")
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    training_ids = {
        row.doc_id for row in queries.load_training_labels(spark, data_dir).collect()
    }
    assert training_ids == labels.keys() - held_out_ids

    scored = queries.toxicity_scores(spark, data_dir).collect()
    rows = [row for row in scored if row.doc_id in labels]
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_source_mix_samples_150_percent_of_corpus_word_count(spark, data_dir):
    texts = read_column_by_doc_id(data_dir, "documents", "text")
    rows = queries.source_mix(spark, data_dir).collect()
    word_counts = {doc_id: len(text.encode().split()) for doc_id, text in texts.items()}
    assert {row.doc_id: row.size for row in rows} == word_counts
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(word_counts.values()))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.texts_without_repeated_lines]
)
def test_mixing_and_line_dedup_run_no_python_on_executors(
    spark, small_dir, monkeypatch, query
):
    plans, original_write = [], scratch._write

    def capture_plan_and_write(df, path):
        plans.append(physical_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write", capture_plan_and_write)
    plans.append(physical_plan(query(spark, small_dir)))
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop", "".join(plans)
    )


def is_valid_card_number(number: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in number[::2])
    return number[0] in "23456" and sum(map(int, doubled + number[1::2])) % 10 == 0


def test_replaces_pii_and_leaves_clean_texts_unchanged(spark, data_dir):
    texts = read_column_by_doc_id(data_dir, "documents", "text")
    rows = queries.texts_with_surrogates(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.n_replaced for row in rows)
    for row in rows:
        original_text = texts[row.doc_id]
        pii_values = re.findall(r"\S+@\S+|\d+\.\d+\.\d+\.\d+|555-\d+", original_text)
        assert not any(value in row.text for value in pii_values)
        assert all(
            (n in row.text) != is_valid_card_number(n)
            for n in re.findall(r"\b\d{16}\b", original_text)
        )
        assert row.text == original_text or re.search(r"\d\d|@|token = ", original_text)


def test_each_pipeline_stage_transforms_corpus_with_edge_cases(
    spark, data_dir, tmp_path
):
    base_df = load(spark, data_dir, "documents").select("doc_id", "text", "source")
    edge_cases = [
        (None, None, None),
        (-1, "", "x"),
        *[(None, "no id " * 9000, None)] * 2,
    ]
    docs = with_conflicting_columns(
        base_df.union(documents(spark, edge_cases, "source string")), "kept", "size"
    )
    tables = [docs]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(
            write_table(stage(spark, tables[-1], data_dir), str(tmp_path / name))
        )
    assert all(table.dtypes == docs.dtypes for table in tables[:-1])

    raw, non_toxic, exact_deduped, near_deduped, mixed, packed = (
        [row.text or "" for row in table.select("text").collect()] for table in tables
    )
    assert (
        Counter(raw)
        > Counter(non_toxic)
        > Counter(exact_deduped)
        > Counter(near_deduped)
    )
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) == 2
    assert Counter(" ".join(packed).split()) == Counter(" ".join(mixed).split())


def test_pipeline_drops_near_duplicates_without_broadcast(spark, small_dir):
    text = " ".join(f"word{n}" for n in range(60))
    docs = documents(spark, [(1, text), (2, f"{text} more"), (3, "something else")])
    deduped_df = corpus_pipeline.remove_near_duplicates(spark, docs, small_dir)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]
    assert "Broadcast" not in physical_plan(deduped_df)


def test_pipeline_handles_empty_corpus(spark, small_dir, tmp_path):
    for table in ("documents", "labels"):
        write_table(
            load(spark, small_dir, table).limit(0), str(tmp_path / f"{table}.parquet")
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and "batch_id" in packed_df.columns


def test_cli_writes_query_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _name: spark)
    command_line.main(["token_counts", small_dir, str(tmp_path / "counts.parquet")])
    counts = read_column_by_doc_id(str(tmp_path), "counts", "n_tokens")
    assert counts.keys() == read_column_by_doc_id(
        small_dir, "documents", "text"
    ).keys() and all(counts.values())

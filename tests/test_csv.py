"""Tests for reading and writing CSV. The malformed records are synthetic."""

import csv
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from jobmill.operators.frames import MissingColumnsError
from jobmill.plans.ingest import run_export, run_ingest
from jobmill.schema import JOB_ID
from jobmill.sources import csv_files, csv_types
from jobmill.sources.csv_archive import unpack_archive
from jobmill.sources.tables import load
from tests.support import (
    NAN,
    assert_same_rows,
    postings_to_csv,
    make_df,
    physical_plan,
    posting,
    collect_sorted_rows,
    settings,
    write_rows,
)

RECORD_WITH_EXTRA_FIELDS = '"quoted, with\na break"' + ",x" * 19


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(5)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "é",
        "🚀",
        "a",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(count)]


def test_ingest_casts_types_and_quarantines_only_records_with_extra_fields(
    spark, tmp_path
):
    records = [
        posting(
            "sound", title=' Chef, "Night"\nshift\\ ', minimumyearsexperience="3.0"
        ),
        posting(
            "dirty", title="N/A", average_salary="4,500", minimumyearsexperience="2.5"
        ),
    ]
    text = postings_to_csv(records, "", ",,,,short", RECORD_WITH_EXTRA_FIELDS, "," * 19)
    (tmp_path / "export.csv").write_text("\ufeff" + text, encoding="utf-8")
    result = run_ingest(spark, str(tmp_path / "export.csv"), str(tmp_path / "out"))

    assert_same_rows(
        result.table.select(
            JOB_ID, "title", "minimumyearsexperience", "average_salary"
        ),
        [
            ("sound", ' Chef, "Night"\nshift\\ ', 3, 5000.0),
            ("dirty", None, None, None),
            ("short", None, None, None),
        ],
    )
    quarantine_df = load(spark, str(tmp_path / "out"), "quarantine")
    assert_same_rows(
        quarantine_df,
        [("export.csv", RECORD_WITH_EXTRA_FIELDS), ("export.csv", "," * 19)],
    )
    assert collect_sorted_rows(result.reports["quarantined_records"]) == [
        ("export.csv", 2)
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_resolves_columns_by_name_and_preserves_unknown_columns(
    spark, tmp_path, multiline
):
    content = b"Views.Total,Average_Salary,Title\r\n7,1e3,Chef\r\n1,2,3,4\r\n"
    (tmp_path / "a.csv").write_bytes(content)
    fields_df = csv_files.read_fields(
        spark, str(tmp_path), ["title"], multiline=multiline
    )
    postings_df = csv_files.typed_postings(fields_df)
    assert [row.asDict() for row in postings_df.collect()] == [
        {"title": "Chef", "average_salary": 1000.0, "views.total": "7"}
    ]
    assert postings_df.count() == 1
    assert csv_files.filter_malformed(fields_df).count() == 1


def test_ingest_raises_on_missing_input_or_required_column(spark, tmp_path):
    input_dir = tmp_path / "exports"
    output_dir = tmp_path / "out"
    with pytest.raises(FileNotFoundError):
        run_ingest(spark, str(input_dir), str(output_dir))

    input_dir.mkdir()
    (input_dir / "bad.csv").write_text(
        postings_to_csv([posting()]).replace("title", "heading")
    )
    with pytest.raises(MissingColumnsError, match="title"):
        run_ingest(spark, str(input_dir), str(output_dir))
    assert not output_dir.exists()


@pytest.mark.parametrize("bad_file", ["a.csv", "b.csv"])
def test_ingest_raises_if_any_file_has_invalid_header(spark, tmp_path, bad_file):
    for name in ("a.csv", "b.csv"):
        column_name = "other" if name == bad_file else "title"
        (tmp_path / name).write_text(
            postings_to_csv([posting()]).replace("title", column_name)
        )
    with pytest.raises(Exception, match="(?s)header.*title"):
        run_ingest(spark, str(tmp_path / "*.csv"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_reads_stdlib_csv_output_unchanged(spark, tmp_path):
    texts = make_edge_case_texts(3000)
    rows = list(zip(texts, reversed(texts)))
    with open(tmp_path / "a.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([("a", "b"), *rows])
    assert_same_rows(
        csv_files.read_fields(spark, str(tmp_path), ()).select("a", "b"), rows
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_fields_spanning_input_splits(spark, tmp_path, line_end):
    texts = [*make_edge_case_texts(2000), "a field, longer than a split\n" * 100]
    files = {
        "large.csv": list(zip(texts, reversed(texts))),
        "small.csv": [("x\ny", "z")],
    }
    for name, rows in files.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("a", "B"), *rows, (), "123"]
            )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        fields_df = csv_files.read_fields(spark, str(tmp_path), ())
        assert "FileScan text" in physical_plan(fields_df)
        valid_df = csv_files.filter_well_formed(fields_df).select("a", "b")
        assert_same_rows(valid_df, files["large.csv"] + files["small.csv"])
        assert_same_rows(
            csv_files.filter_malformed(fields_df), [(name, "1,2,3") for name in files]
        )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [('a,b\n1,"2\n3,4\n', "never closed"), ("a,c\n1,2\n3,4\n", "header")],
)
def test_read_raises_on_unclosed_quote_or_header_mismatch(
    spark, tmp_path, content, complaint
):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n3,4\n")
    (tmp_path / "2.csv").write_text(content)
    # Spark wraps the error differently if several stages fail concurrently.
    with pytest.raises((SparkRuntimeException, Py4JJavaError), match=complaint):
        csv_files.read_fields(spark, str(tmp_path), ()).collect()


def test_export_round_trips_through_spark_and_stdlib_csv(spark, tmp_path):
    texts = make_edge_case_texts(3000)
    df = make_df(spark, zip(texts, reversed(texts)), "a string, b string").repartition(
        3
    )
    csv_files.write_csv(df, str(tmp_path))
    assert_same_rows(csv_files.read_written_csv(spark, str(tmp_path), df.schema), df)

    records = []
    for path in tmp_path.glob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == ["\ufeffa", "b"]
        records += rows
    assert_same_rows(records, df)


def test_missing_values_are_exported_as_empty_fields(spark, tmp_path):
    rows = [(None, None), ("", NAN), ("NA", float("inf"))]
    df = make_df(spark, rows, "a string, b double").coalesce(1)
    csv_files.write_csv(df, str(tmp_path), byte_order_mark=False)
    assert next(tmp_path.glob("*.csv")).read_text() == "a,b\n,\n,\nNA,Infinity\n"
    written_df = csv_files.read_written_csv(spark, str(tmp_path), df.schema)
    assert collect_sorted_rows(written_df) == [(None, None), (None, None), rows[2]]


def test_export_is_idempotent_and_does_not_overwrite_unrelated_files(spark, tmp_path):
    source = write_rows(tmp_path / "raw.parquet", [posting()], "postings_raw")
    run_export(spark, source, str(tmp_path / "out"))
    exported_df = run_export(spark, source, str(tmp_path / "out")).table
    assert exported_df.count() == 1
    for existing_path in (str(tmp_path), source):
        with pytest.raises(FileExistsError):
            csv_files.write_csv(exported_df, existing_path)


def test_unpack_archive_writes_ordered_parts_with_headers(spark, tmp_path):
    file_name = "50% a+b=c.csv"
    lines = ["a,b", *[f"{i},x" for i in range(1, 7)], "1,2,3"]
    records = [(i, file_name, i, line) for i, line in enumerate(lines)]
    duplicate_header = (99, file_name, 0, lines[0])
    archive_df = make_df(
        spark, [*reversed(records), duplicate_header], "posting_csv"
    ).repartition(3)
    unpack_archive(archive_df, str(tmp_path), part_size=3)

    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("*/part=*/part-*"))
    ]
    assert parts == [lines[:3], ["a,b", *lines[3:6]], ["a,b", *lines[6:]]]
    fields_df = csv_files.read_fields(spark, str(tmp_path), ())
    assert collect_sorted_rows(csv_files.filter_malformed(fields_df)) == [
        (file_name, "1,2,3")
    ]


def test_audit_infers_types_from_sample_and_counts_later_mismatches(spark):
    sample_rows = [("1", "true", "1", "x", f"name {i}", None) for i in range(5)]
    sample_rows[0] = ("-1", "FALSE", None, "y", "name", None)
    unsampled_rows = [
        ("2.5", "maybe", "2.5", "z", "7", "text"),
        (None, None, "five", None, None, "1"),
    ]
    rows = [
        ("a.csv", i * 10, *fields)
        for i, fields in enumerate(sample_rows + unsampled_rows)
    ]
    columns = ("whole", "flag", "gappy", "label", "name", "unused")
    schema = "file_name string, record_no int, " + ", ".join(
        f"{name} string" for name in columns
    )
    audit_df = csv_types.audit_sampled_types(
        make_df(spark, reversed(rows), schema), sample_size=5
    )
    assert_same_rows(
        audit_df.drop("file_name"),
        [
            ("whole", 5, 2, "int", 1),
            ("flag", 5, 2, "boolean", 1),
            ("gappy", 5, 1, "float", 1),
            ("label", 5, 2, "category", 0),
            ("name", 5, 5, "text", 0),
            ("unused", 5, 0, "float", 1),
        ],
    )


def read_with_sampled_types(spark, input_dir, files: dict[str, str], **options):
    for name, content in files.items():
        (input_dir / name).write_text(content)
    return csv_types.with_sampled_types(
        csv_files.read_fields(spark, str(input_dir), ()), 2, **options
    )


def test_loads_all_rows_with_32_bit_types_inferred_from_sample(spark, tmp_path):
    files = {
        "a.csv": "n,x,flag,categories\n1,1,true,1\n2,2.5,false,2\nNA,3,true,3\n",
        "b.csv": "n,x,flag,categories\n4,0.5,TRUE,4\n",
    }
    loaded_df = read_with_sampled_types(spark, tmp_path, files)
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "int",
        "float",
        "boolean",
        "string",
    ]
    assert_same_rows(
        loaded_df,
        [
            (1, 1.0, True, "1"),
            (2, 2.5, False, "2"),
            (None, 3.0, True, "3"),
            (4, 0.5, True, "4"),
        ],
    )


def test_widens_conflicting_types_across_files(spark, tmp_path):
    files = {
        "a.csv": "a,b,c,d\n1,2,3,4\n",
        "b.csv": "a,b,c,d\n4500.5,hello,3000000000,1234567.89\n",
    }
    loaded_df = read_with_sampled_types(spark, tmp_path, files)
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "float",
        "string",
        "bigint",
        "double",
    ]
    assert_same_rows(
        loaded_df, [(1.0, "2", 3, 4.0), (4500.5, "hello", 3_000_000_000, 1234567.89)]
    )


def test_type_mismatch_after_sample_raises_or_widens_column(spark, tmp_path):
    files = {"late.csv": "n,unused\n1,\n2,\n3000000000,text\n"}
    with pytest.raises(
        SparkRuntimeException, match="n is not of type int: '3000000000' in .*late"
    ):
        read_with_sampled_types(spark, tmp_path, files).collect()
    widened_rows = [(1, None), (2, None), (3_000_000_000, "text")]
    assert_same_rows(
        read_with_sampled_types(spark, tmp_path, files, widen=True), widened_rows
    )
    source = str(tmp_path / "late.csv")
    output_dir = str(tmp_path / "out")
    result = run_ingest(spark, source, output_dir, required=(), sampled_types=True)
    assert_same_rows(result.table, widened_rows)


@pytest.mark.parametrize("split_bytes", ["5", "128m"])
def test_irregular_quoting_parses_without_data_loss_across_split_sizes(
    spark, tmp_path, split_bytes
):
    cases = {
        'a,b\n1,27" monitor\n2,x\n3,5" nail\n4,y\n': [
            '27" monitor',
            "x",
            '5" nail',
            "y",
        ],
        'a,b\n1,one " only': ['one " only'],
        'a,b\r\n1,"x\r\ny"\r\n': ["x\r\ny"],
        '\n\r\n\n\n\n\n\na,b\n1,"\n\n\n\n\n\n\n\n\n\n\n"\n2,z\n': ["\n" * 11, "z"],
        'a,b\n1,"closed"early\n2,"lost its end\n3,"w"\n4,v\n': ["v"],
        "": [],
    }
    for i, content in enumerate(cases):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    output_dir = str(tmp_path / "out")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        valid_df = run_ingest(
            spark, str(tmp_path / "*.csv"), output_dir, required=()
        ).table
    assert_same_rows(
        valid_df.select("b"),
        [(value,) for values in cases.values() for value in values],
    )
    quarantine_df = load(spark, output_dir, "quarantine").select("record_text")
    assert collect_sorted_rows(quarantine_df) == [
        ('1,"closed"early',),
        ('2,"lost its end\n3,"w"',),
    ]


def test_records_are_neither_shuffled_nor_cached(spark, tmp_path):
    (tmp_path / "a.csv").write_text(postings_to_csv([posting(title="two\nlines")]))
    plan = physical_plan(
        csv_files.typed_postings(csv_files.read_fields(spark, str(tmp_path)))
    )
    assert "hashpartitioning" not in plan and "InMemoryTableScan" not in plan
    assert plan.count("from_csv") == 1

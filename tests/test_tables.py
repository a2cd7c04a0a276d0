from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error, upper

from profilemill.operators.spans import Span
from profilemill.schemas import TIMESTAMP, LONG, STRING, build_struct
from profilemill.session import Scratch, materialize, overridden, work_folder
from profilemill.sources.catalog import Namespace
from profilemill.sources.connectors import write_reports
from profilemill.sources.files import Folder
from profilemill.sources.tables import Table, read_rows, write_export
from profilemill.streaming.job import copy_stream
from tests.support.crashes import Crash
from tests.support.data import make_df

SCHEMA = build_struct(id=LONG, word=STRING)


@pytest.fixture
def words(spark):
    """Return a DataFrame factory: ``words(a=1)`` creates one row with id 1 and word "a"."""
    return lambda **ids: make_df(
        spark, [{"id": id_, "word": word} for word, id_ in ids.items()], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, tmp_path / "a folder, with odd='signs'" / "words", SCHEMA, ["id"]
    )


def concat_sorted_words(df):
    return "".join(sorted(row.word for row in df.collect()))


def test_new_table_is_empty(table):
    assert table.is_new()
    assert table.read().collect() == table.read_with_change().collect() == []


def test_write_with_duplicate_label_is_skipped(table, words):
    table.append(words(a=1), "load")
    table.append(words(b=2), "load")
    table.replace(words(c=3), "load")
    assert concat_sorted_words(table.read()) == "a"


def test_label_must_be_valid_file_name(table, words):
    with pytest.raises(ValueError, match="label"):
        table.append(words(a=1), "../elsewhere")


def test_upsert_deletes_only_rows_from_earlier_commits(table, words):
    table.append(words(a=1, b=2, c=3))
    table.upsert(words(d=2, e=4), retire=words(b=2, c=3))
    assert {row.word: row.change for row in table.read_with_change().collect()} == {
        "a": "kept",
        "d": "replaced",
        "e": "inserted",
    }
    table.append(words(f=3))
    assert concat_sorted_words(table.read()) == "adef"


def test_read_skips_join_without_tombstones(table, words):
    table.append(words(a=1))
    table.upsert(words(b=2), retire=words())
    assert "Join" not in table.read()._jdf.queryExecution().executedPlan().toString()


def test_read_with_tombstones_requires_key_columns(spark, table, words):
    table.append(words(a=1))
    table.upsert(words(b=1), retire=words(a=1))
    with pytest.raises(ValueError, match="key"):
        Table(spark, table.folder.path).read()


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table, words):
    table.append(words(a=1))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            words(b=1),
            retire=spark.range(1).select(raise_error("lost").cast("long").alias("id")),
            label="merge",
        )
    assert concat_sorted_words(table.read()) == "a"
    table.upsert(words(b=1), retire=words(a=1), label="merge")
    assert concat_sorted_words(table.read()) == "b"


@pytest.mark.parametrize(("step", "seen"), [("add_empty_file", "a"), ("move_to", "ab")])
def test_stream_reads_interrupted_write_only_if_committed(
    spark, words, tmp_path, monkeypatch, step, seen
):
    def crash(*_):
        raise Crash

    Table(spark, tmp_path / "words", SCHEMA).append(words(a=1))
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Folder, step, crash)
        Table(spark, tmp_path / "words", SCHEMA).append(words(b=2))
    reopened = Table(spark, tmp_path / "words", SCHEMA)
    assert (
        concat_sorted_words(copy_stream(reopened.stream(), str(tmp_path / "copy")))
        == concat_sorted_words(reopened.read())
        == seen
    )


def test_writer_caches_commit_markers_and_reader_detects_new_commits(
    spark, table, monkeypatch
):
    listed_paths, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_paths.append(folder.path) or original_names(folder),
    )
    reader = Table(spark, table.folder.path, SCHEMA)
    df = spark.sql("SELECT 1L AS id, 'a' AS word")
    assert reader.is_new()
    for batch_id in range(200):
        table.append(df, f"batch-{batch_id}")
    assert listed_paths == []
    assert (
        len(reader.commits()) == len(reader.commits()) == 200 and len(listed_paths) == 1
    )


def test_scratch_files_are_deleted_on_context_exit(spark, words):
    with Scratch(spark) as scratch:
        files = [Folder(spark, path) for path in scratch.keep(words(a=1)).inputFiles()]
        assert all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)


def test_replace_accepts_dataframe_read_from_same_table(table, words):
    table.append(words(a=1))
    original_df = table.read()
    table.replace(original_df.withColumn("word", upper("word")))
    assert (concat_sorted_words(original_df), concat_sorted_words(table.read())) == (
        "a",
        "A",
    )


def test_compaction_leaves_one_commit_and_preserves_labels(table, words):
    table.append(words(a=1, b=2), "first")
    table.upsert(words(c=1), retire=words(a=1))
    table.compact()
    table.append(words(a=1, b=2), "first")
    assert (concat_sorted_words(table.read()), len(table.live_commits())) == ("bc", 1)


def test_read_within_prunes_commits_outside_time_range(spark, tmp_path):
    schema = build_struct(SCHEMA, at=TIMESTAMP)
    table = Table(spark, tmp_path / "timed", schema, ["id"], time_column="at")

    def make_timestamped_df(**day_offsets):
        epoch = datetime(1970, 1, 1, tzinfo=UTC)
        rows = [
            {"id": ord(word), "word": word, "at": epoch + timedelta(days=offset)}
            for word, offset in day_offsets.items()
        ]
        return make_df(spark, rows, schema)

    table.append(make_timestamped_df(a=-9, b=-8))
    table.append(make_timestamped_df(c=-7, d=5, e=6, f=9))
    table.upsert(make_timestamped_df(g=0), retire=make_timestamped_df(e=6))
    table.append(make_timestamped_df(h=7))
    table.append(make_timestamped_df())

    recent_df = table.read_within(Span.of(make_timestamped_df(a=5, b=7), "at"))
    scanned_commits = {
        Path(path).parent.name
        for path in recent_df.inputFiles()
        if "_retired" not in path
    }
    assert concat_sorted_words(recent_df) == "dh"
    assert scanned_commits.isdisjoint({"commit_no=1", "commit_no=3"})
    assert (
        concat_sorted_words(
            table.read_within(Span.of(make_timestamped_df(a=-8, b=0), "at"))
        )
        == "bcg"
    )
    assert (
        concat_sorted_words(table.read_within(Span.of(make_timestamped_df(), "at")))
        == ""
    )
    table.compact()
    assert (
        concat_sorted_words(
            table.read_within(Span.of(make_timestamped_df(a=5, b=7), "at"))
        )
        == "dh"
    )


def test_replace_removes_only_old_snapshots_from_same_run(spark, table, words):
    Table(spark, table.folder.path, SCHEMA).replace(words(a=1))
    for word in "bcde":
        table.replace(words(**{word: 1}))
    assert sorted(
        path.name[-1] for path in Path(table.folder.path).glob("commit_no=*")
    ) == ["1", "4", "5"]
    assert concat_sorted_words(table.read()) == "e"


def test_catalog_reflects_append_upsert_and_replace(spark, table, words, tmp_path):
    def register_and_query():
        Namespace(spark, "dictionary", str(tmp_path)).register("words", table)
        return concat_sorted_words(spark.sql("SELECT word FROM dictionary.words"))

    assert register_and_query() == ""
    table.append(words(a=1, b=2))
    assert register_and_query() == "ab"
    table.upsert(words(c=1), retire=words(a=1))
    assert register_and_query() == "bc"
    previous_df = table.read()
    table.replace(words(d=1))
    assert (register_and_query(), concat_sorted_words(previous_df)) == ("d", "bc")


def test_write_reports_overwrites_only_given_reports(spark, words, tmp_path):
    write_reports({"left": words(a=1), "right": words(b=1)}, str(tmp_path))
    write_reports({"left": words(c=1)}, str(tmp_path))
    assert [
        concat_sorted_words(Table(spark, tmp_path / name).read())
        for name in ("left", "right")
    ] == ["c", "b"]


def test_export_writes_plain_parquet_and_fails_if_path_exists(spark, words, tmp_path):
    export_path = str(tmp_path / "export")
    write_export(words(a=1), export_path)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_export(words(b=1), export_path)
    assert concat_sorted_words(read_rows(spark, export_path, SCHEMA)) == "a"


def test_materialize_writes_to_shared_work_directory(spark, words):
    shared_dir = work_folder(spark, "probe").rpartition("/")[0]
    materialized_df = materialize(words(a=1))
    assert concat_sorted_words(materialized_df) == "a"
    assert all(
        shared_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_overridden_settings_are_restored(spark):
    with overridden(
        spark, {"spark.sql.shuffle.partitions": "3", "profilemill.probe": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("profilemill.probe", None),
    ) == ("8", None)

"""Tests for table storage, the crop seed and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fieldsky.schema import CROP_SEED
from fieldsky.session import CHECKPOINT_SETTING, get_shared_dir
from fieldsky.sources.seeds import read_crop_seed, write_crop_seed
from fieldsky.sources.table import MicroBatch, ConcurrentWriteError, Manifest, Table
from tests.builders import table, values

SCHEMA = "id int, note string, year int"


@pytest.fixture
def rows(spark):
    return lambda *tuples: table(
        spark, SCHEMA, (dict(zip(("id", "note", "year"), row)) for row in tuples)
    )


@pytest.fixture
def stored(spark, tmp_path, rows):
    partitioned_table = Table(
        spark, str(tmp_path / "table"), SCHEMA, partition_by="year", required=("id",)
    )
    partitioned_table.overwrite(
        rows((1, "old", 2020), (2, "old", 2020), (3, "old", 2021), (4, "old", 2022))
    )
    return partitioned_table


def test_table_with_schema_is_empty_before_first_write(spark, tmp_path):
    new_table = Table(spark, str(tmp_path / "table"), SCHEMA)
    assert not new_table.exists()
    assert (new_table.read().count(), new_table.read().columns) == (
        0,
        ["id", "note", "year"],
    )
    with pytest.raises(FileNotFoundError):
        Table(spark, new_table.path).read()


def test_overwrite_replaces_all_rows_and_retains_files_for_active_readers(stored, rows):
    snapshot_df = stored.read()
    stored.overwrite(rows((9, "new", 2030)))
    assert (values(stored.read(), "id"), stored.partitions()) == ([9], ["2030"])
    assert values(snapshot_df, "id") == [1, 2, 3, 4]
    assert sorted(Path(folder).name for folder in stored.unused_folders()) == [
        "year=2020",
        "year=2021",
        "year=2022",
    ]


@pytest.mark.parametrize("broken", [(None, "no id", 2020), (5, "no year", None)])
def test_failed_write_preserves_existing_rows(stored, rows, broken):
    with pytest.raises((PySparkException, Py4JJavaError), match="must not be null"):
        stored.overwrite(rows((9, "new", 2020), broken))
    assert values(stored.read(), "id") == [1, 2, 3, 4]


def test_replace_matching_rewrites_only_partitions_with_matching_keys(stored, rows):
    unaffected_files = set(stored.read([2022]).inputFiles())
    keys_df = rows((1, None, None), (3, None, None), (None, None, None)).select("id")
    for _ in range(2):
        stored.replace_matching(rows((1, "new", 2023)), keys_df)
        assert values(stored.read(), "id", "note", "year") == [
            (1, "new", 2023),
            (2, "old", 2020),
            (4, "old", 2022),
        ]
    assert stored.partitions() == ["2020", "2022", "2023"]
    assert unaffected_files <= set(stored.read().inputFiles())


def test_micro_batch_append_is_idempotent_per_query(stored, rows):
    for batch in [
        MicroBatch("a", 0),
        MicroBatch("a", 0),
        MicroBatch("a", 1),
        MicroBatch("b", 0),
        MicroBatch("a", 1),
    ]:
        stored.append(rows((5, "new", 2020)), batch)
    assert stored.read().filter("note = 'new'").count() == 3


def test_compaction_merges_appended_files_and_preserves_batch_ids(stored, rows):
    stored.append(rows((5, "new", 2020)), MicroBatch("a", 0))
    rows_before = values(stored.read(), "id", "year")
    unaffected_files = stored.read([2021]).inputFiles()
    stored.compact()
    assert (values(stored.read(), "id", "year"), stored.read([2021]).inputFiles()) == (
        rows_before,
        unaffected_files,
    )
    assert len(stored.read([2020]).inputFiles()) == 1
    assert stored.has_batch(MicroBatch("a", 0))


def test_auto_compaction_limits_file_count_and_write_amplification(
    spark, tmp_path, rows
):
    log_table = Table(spark, str(tmp_path / "log"), SCHEMA, merge_after=3)
    for batch_id in range(14):
        log_table.append(rows((batch_id, "new", 2020)), MicroBatch("a", batch_id))
        assert len(log_table.read().inputFiles()) <= 4
    assert values(log_table.read(), "id") == list(range(14)) and log_table.has_batch(
        MicroBatch("a", 13)
    )
    assert spark.read.parquet(log_table.path).count() == 14 + 12 + 9


def test_latest_manifest_loads_without_directory_listing(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    with mock.patch(
        "fieldsky.sources.table._Files.names", side_effect=AssertionError("listed")
    ):
        for version in range(70):
            assert (snapshot := manifest.load())["version"] == version
            manifest.update(snapshot)


def test_stale_manifest_update_raises_concurrent_write_error(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    base_snapshot = manifest.load()
    manifest.update(base_snapshot, winner="first")
    with pytest.raises(ConcurrentWriteError):
        manifest.update(base_snapshot, winner="second")
    assert manifest.load()["winner"] == "first"


def test_crop_seed_round_trips_through_csv(spark, tmp_path):
    notes = [
        'a, "b"',
        "A\\B\\",
        "two\nlines",
        "cr\r\nlf",
        " padded ",
        "revisão",
        "NULL",
        "#1",
        None,
        "",
    ]
    rows = (
        {"crop": f" crop {n}", "base_temp_c": n / 3, "notes": text}
        for n, text in enumerate(notes)
    )
    crops_df = table(spark, CROP_SEED, rows)
    write_crop_seed(crops_df, str(tmp_path / "seed"))
    loaded_rows = values(
        read_crop_seed(spark, str(tmp_path / "seed")), "crop", "base_temp_c", "notes"
    )
    assert loaded_rows == [
        (f" crop {n}", n / 3, text or None) for n, text in enumerate(notes)
    ]


def test_crop_seed_with_mismatched_columns_is_rejected(spark, tmp_path):
    (tmp_path / "seed.csv").write_text("crop,notes,base_temp_c\noat,,5\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_crop_seed(spark, str(tmp_path / "seed.csv")).collect()


def make_fake_cluster_session(conf):
    """Return a stub SparkSession with a YARN master and the given config."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_dir_must_be_configured_on_cluster():
    assert (
        get_shared_dir(
            make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_fake_cluster_session({}))

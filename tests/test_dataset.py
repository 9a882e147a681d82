import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error
from pyspark.sql.types import LongType

from tablewarden import COMPANY, Dataset, Field, Schema, Table
from tablewarden.company import EMPLOYEES, SALARIES
from tablewarden.operators.deletes import DeleteEffect
from tablewarden.runtime.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from tablewarden.runtime.threads import run_concurrently
from tests.support import to_multiset, collect_rows


def test_failed_commit_leaves_no_visible_writes(spark, dataset):
    dataset = dataset.change().replace("numbers", spark.range(3)).commit()
    failing_df = spark.range(1).select(
        raise_error("made-up failure").cast("int").alias("x")
    )
    with pytest.raises(Exception, match="made-up failure"):
        dataset.change().append("numbers", spark.range(5)).replace(
            "other", failing_df
        ).commit()
    reopened = Dataset.open(spark, dataset.root)
    assert list(reopened) == ["numbers"] and reopened["numbers"].count() == 3


def test_reader_has_snapshot_isolation(spark, dataset):
    snapshot = dataset.change().replace("numbers", spark.range(3)).commit()
    snapshot.change().replace("numbers", spark.range(1)).commit()
    assert (snapshot["numbers"].count(), snapshot.newest()["numbers"].count()) == (3, 1)


def test_commit_from_stale_version_is_rejected(dataset):
    dataset.with_note("winner", "first").change().commit()
    with pytest.raises(FileExistsError):
        dataset.with_note("winner", "second").change().commit()
    assert dataset.newest().notes == {"winner": "first"}


def without(dataset, keys_df, defer=False):
    return dataset.change().delete("numbers", DeleteEffect(removed=[keys_df]), defer)


def test_deferred_deletes_preserve_data_files_and_later_appends(spark, tmp_path):
    dataset = Dataset.open(spark, str(tmp_path / "a root with 100% é+"))
    before = dataset.change().replace("numbers", spark.range(0, 40, 1, 4)).commit()
    change = without(before, spark.range(0, 40, 5), defer=True)
    after = change.append("numbers", spark.range(5, 6)).commit()
    after = after.change().append("numbers", spark.range(35, 45, 5)).commit()
    after = without(after, spark.range(39, 41), True).commit()
    assert to_multiset(after["numbers"]) == to_multiset(
        (n,) for n in range(39) if n % 5 or n in (5, 35)
    )
    assert set(before["numbers"].inputFiles()) < set(after["numbers"].inputFiles())


def test_deferred_deletes_are_compacted_above_threshold(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    change = Dataset.open(session, str(tmp_path)).change()
    initial = change.replace("numbers", session.range(10_000)).commit()
    deferred = without(initial, session.range(2000), True).commit()
    assert deferred.obsolete_folders() == []
    compacted = without(deferred, session.range(2000, 4000), True).commit()
    assert len(compacted.paths("numbers")) == 1 and compacted["numbers"].count() == 6000
    assert set(compacted.obsolete_folders()) == set(deferred.paths("numbers"))


def test_deferred_delete_skips_previously_nulled_foreign_key(spark, dataset):
    change = dataset.change().replace("numbers", spark.range(2)).commit().change()
    detached = change.delete(
        "numbers", DeleteEffect(detached=[spark.range(1)]), defer=True
    ).commit()
    assert to_multiset(
        without(detached, spark.range(1), True).commit()["numbers"]
    ) == to_multiset([(None,), (1,)])


def test_linked_table_source_is_never_modified_or_removed(spark, dataset, tmp_path):
    source_path = str(tmp_path / "source")
    df = spark.range(0, 4, 1, 1)
    df.write.parquet(source_path)
    dataset = without(
        dataset.change().link("numbers", source_path, df.schema).commit(), df
    )
    assert (
        collect_rows(dataset.supersede()["numbers"]) == []
        and spark.read.parquet(source_path).count() == 4
    )


@pytest.mark.parametrize("defer", [False, True])
def test_delete_preserves_linked_table_partition_values(
    spark, dataset, tmp_path, defer
):
    source_path = str(tmp_path / "source")
    df = spark.range(4).selectExpr("id", "id % 2 AS side")
    df.write.parquet(source_path, partitionBy="side")
    linked = dataset.change().link("numbers", source_path, df.schema).commit()
    remaining_df = without(linked, spark.range(1), defer).commit()["numbers"]
    assert to_multiset(remaining_df) == to_multiset([(1, 1), (2, 0), (3, 1)])


def test_supersede_logs_but_retains_output_from_other_writers(spark, dataset, caplog):
    previous = dataset.change().replace("numbers", spark.range(3)).commit()
    replaced = previous.change().replace("numbers", spark.range(1)).supersede()
    assert previous["numbers"].count() == 3
    assert replaced.obsolete_folders() == previous.paths("numbers")
    assert previous.paths("numbers")[0] in caplog.text


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    def exists(folder):
        return Path(urlparse(folder).path).exists()

    unscoped_folder = create_scratch_folder(spark)
    with scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark),
            *run_concurrently(spark, [lambda: create_scratch_folder(spark)]),
        ]
        assert all(map(exists, scoped_folders))
    assert exists(unscoped_folder) and not any(map(exists, scoped_folders))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
    )
    assert get_scratch_root(configured_session) == "/shared"


def test_schema_round_trips_through_json():
    assert Schema.from_json(json.loads(json.dumps(COMPANY.to_json()))) == COMPANY


def test_invalid_schema_definitions_are_rejected():
    with pytest.raises(ValueError, match="declared before"):
        Schema((SALARIES, EMPLOYEES))
    with pytest.raises(ValueError, match="unknown columns"):
        Table("t", (Field("a", LongType()),), unique=(("b",),))
    with pytest.raises(ValueError, match="must be required"):
        Table("t", (Field("a", LongType()),), primary_key=("a",))

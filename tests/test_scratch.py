from unittest.mock import Mock

import pytest

from adstrata.sources import files
from adstrata.sources.scratch import (
    materialize,
    create_scratch_folder,
    get_shared_folder,
)


def make_session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_dir = create_scratch_folder(spark)
    second_dir = create_scratch_folder(spark)
    assert first_dir != second_dir
    assert first_dir.startswith(get_shared_folder(spark)) and files.exists(
        spark, first_dir
    )


def test_materialize_uses_reliable_checkpoint(spark):
    materialize(spark.range(1))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    entries_before = set(files.list_names(spark, checkpoint_dir))
    assert materialize(spark.range(5)).count() == 5
    assert set(files.list_names(spark, checkpoint_dir)) - entries_before


def test_only_local_session_falls_back_to_temp_folder():
    local_session = make_session_without_shared_folder("local[2]")
    get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_without_shared_folder("yarn"))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    file_path = str(tmp_path / "notes" / "note")
    files.create_text(spark, file_path, "früh")
    with pytest.raises(FileExistsError):
        files.create_text(spark, file_path, "spät")
    assert files.read_text(spark, file_path) == "früh"

"""Session and source helpers."""

from rowhouse.session import job_dir, shared_dir
from rowhouse.sources.tables import stream_glob


def test_job_dirs_are_new_folders_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = job_dir(spark, "x"), job_dir(spark, "x")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_stream_glob_names_exactly_one_file(tmp_path):
    target = tmp_path / "landing_records.parquet"
    target.write_text("x")
    (tmp_path / "landing_records.parquet.bak").write_text("y")
    pattern = stream_glob(str(target))
    assert pattern.endswith("parque[t]")
    import glob

    assert glob.glob(pattern) == [str(target)]

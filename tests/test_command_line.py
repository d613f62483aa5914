"""Test the CLI and shared directory resolution."""

from types import SimpleNamespace

import pytest

from starsift.__main__ import build_parser, main
from starsift.workspace import resolve_output_dir, shared_dir


def test_runs_job_with_arguments_and_writes_result(
    spark, odd_shop, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("starsift.__main__.build_session", lambda: spark)
    search_args = [
        "--keyword",
        "^TWIN .*stand$",
        "--regex",
        "--columns",
        "title",
        "features",
    ]
    main(
        [
            "keyword_search",
            "--data-dir",
            odd_shop,
            *search_args,
            "--result-dir",
            str(tmp_path),
        ]
    )
    result = spark.read.parquet(str(tmp_path / "keyword_search_result"))
    assert (
        result.columns == ["parent_asin", "title", "in_title", "in_features"]
        and result.count() == 2
    )
    assert "Twin headphone stand" in capsys.readouterr().out


def test_options_are_typed_and_inputs_are_required():
    args = build_parser().parse_args(
        ["product_dbscan_sweep", "--data-dir", "x", "--radii", "0.5", "1"]
    )
    assert (args.radii, args.min_points) == ([0.5, 1.0], 10)
    with pytest.raises(SystemExit):
        build_parser().parse_args(["rebuild_all_tables", "--review-dump", "x"])


def mock_cluster_session(conf):
    """Return a mock SparkSession for a YARN cluster."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_dir_is_resolved_from_session_config():
    assert resolve_output_dir(
        mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    ).startswith("hdfs:///shared/starsift-")


def test_cluster_session_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(mock_cluster_session({}))

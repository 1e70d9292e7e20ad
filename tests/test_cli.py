import pytest

from downfield.catalog import JOBS
from downfield.cli import main
from downfield.plans.datasets import training_dataset
from downfield.runtime.session import get_session
from tests.support.compare import assert_same_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])

    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_job(spark, league_dir, tmp_path, capsys):
    options = "--seasons 2021 2022 --position TE --min-games 2 --with-opportunity --show 1".split()

    main(["training_dataset", league_dir, *options, "--save", str(tmp_path)])

    expected = training_dataset(
        spark,
        league_dir,
        seasons=[2021, 2022],
        position="TE",
        min_games=2,
        with_opportunity=True,
    )
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)
    assert "expected_yards" in capsys.readouterr().out


def test_study_config_fields_are_exposed_as_options(spark, league_dir, tmp_path):
    options = "--train-seasons 2014 2015 --validation-seasons 2019 --test-seasons 2026".split()

    main(
        [
            "model_frame",
            league_dir,
            *options,
            "--no-with-opportunity",
            "--save",
            str(tmp_path),
        ]
    )

    result = spark.read.parquet(str(tmp_path))
    assert "opp_id" not in result.columns
    splits = dict(result.select("season", "split").distinct().collect())
    assert splits == {2014: "train", 2015: "train", 2019: "validation", 2026: "test"}


def test_explicit_spark_config_overrides_recommended_defaults(configure):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")

    assert (
        get_session().conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
    )

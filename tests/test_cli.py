import pandas as pd
import pytest

from foldspar import cli


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert {"churn_score_job", "score_air_readings", "stream_rain_accuracy"} <= set(
        cli.discover_plans()
    )
    assert all(name in help_text for name in cli.discover_plans())


@pytest.mark.parametrize("plan", ["air_column_profile", "air_feature_table"])
def test_result_is_saved(spark, small_dir, tmp_path, plan):
    cli.main([plan, small_dir, str(tmp_path)])
    [result_path] = tmp_path.glob("result-*")
    assert (
        len(pd.read_parquet(result_path))
        == cli.discover_plans()[plan](spark, small_dir).count()
    )


def test_table_saved_by_plan_is_not_written_again(spark, small_dir, tmp_path):
    cli.main(["audio_standardize", small_dir, str(tmp_path)])
    assert [path.name for path in tmp_path.iterdir()] == ["recordings"]

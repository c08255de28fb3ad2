"""Test the CLI, its configuration files, and the job list in the README."""

import inspect
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from recordlens import Study
from recordlens.cli import find_jobs, main
from recordlens.sources.outputs import Outputs
from tests.support import assert_same_rows, run_sql_definition


def run_job_and_read_result(spark, job_name, input_dir, output_dir, *options):
    main([job_name, input_dir, str(output_dir), *map(str, options)])
    return pq.read_table(Outputs(spark, output_dir).current_path(f"results/{job_name}"))


def test_loads_study_config_and_writes_result(spark, small_sample, tmp_path):
    study_path = tmp_path / "study.json"
    study_path.write_text('{"directory_title": "Town Book"}', encoding="utf-8")
    result = run_job_and_read_result(
        spark, "town_listings", small_sample, tmp_path, "--study", study_path
    )
    assert result.num_rows == run_sql_definition("town_listings", small_sample).num_rows
    assert "Town Book" in result["source_name"].to_pylist()


def test_loads_palette_config(spark, small_sample, tmp_path):
    palette_path = tmp_path / "palette.json"
    colors = {"towns": {"Milliner": "teal"}, "other_towns": "grey", "markers": {}}
    palette_path.write_text(json.dumps(colors), encoding="utf-8")
    result = run_job_and_read_result(
        spark, "title_choropleth", small_sample, tmp_path, "--palette", palette_path
    )
    assert set(result["color"].to_pylist()) == {"teal", "grey"}


def test_streaming_job_accepts_files_per_batch(spark, small_sample, tmp_path):
    result = run_job_and_read_result(
        spark, "stream_ads_per_town", small_sample, tmp_path, "--files-per-batch", 1
    )
    assert_same_rows(result, run_sql_definition("stream_ads_per_town", small_sample))


def test_rejects_option_not_supported_by_job(capsys):
    with pytest.raises(SystemExit):
        main(["lifespans", "in", "out", "--study", "study.json"])
    assert "--study" in capsys.readouterr().err


@pytest.mark.parametrize(
    "settings", [{"keep_share": 2}, {"excluded_from_state_map": "Aton"}]
)
def test_study_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Study(**settings)


def test_every_job_has_help_and_readme_entry(capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, job in find_jobs().items():
        with pytest.raises(SystemExit):
            main([name, "--help"])
        assert "Returns:" in capsys.readouterr().out
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "`")
        assert f"| `{name}` | {summary} |" in readme

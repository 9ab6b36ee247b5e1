"""Tests for the CLI and the README usage example."""

import re
from pathlib import Path

import pandas as pd
import pytest

from cohortsmith.cli import get_jobs, main


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_applies_settings_and_saves_result(spark, small_dir, tmp_path):
    settings = ["--set", "column=gender", "--set", 'values=["M"]']
    main(
        ["run", "filter_values", small_dir, *settings, "--save", f"{tmp_path}/men"],
        spark,
    )
    assert set(pd.read_parquet(tmp_path / "men").gender) == {"M"}


@pytest.mark.parametrize(
    ("command", "report"), [("sites", "audits"), ("catalog", "summary")]
)
def test_writes_one_release_per_input_file(spark, tmp_path, command, report):
    (tmp_path / "in").mkdir()
    for name, header in (("north", "AGE,RACE"), ("south", "AGE,MARITAL")):
        lines = (f"{n},{'ab'[n % 2]}\n" for n in range(30))
        (tmp_path / "in" / f"{name}.csv").write_text(f"{header}\n{''.join(lines)}")
    main([command, "--input", f"{tmp_path}/in", "--output", f"{tmp_path}/out"], spark)
    headers = {
        part.read_text().split()[0].lower() for part in tmp_path.glob("out/**/*.csv")
    }
    assert headers == {"age,race", "age,marital"}
    assert (
        list(pd.read_parquet(tmp_path / "out" / "reports" / report).quality > 0)
        == [True] * 2
    )


@pytest.mark.exhaustive
def test_readme_example_runs(spark, tmp_path):
    people_df = spark.range(600).selectExpr(
        "id",
        "id % 80 AS age",
        "id * 7.5D AS income",
        "hex(10 + id % 3) region",
        "id > 250 insured",
    )
    people_df.toArrow().to_pandas().to_csv(tmp_path / "people.csv", index=False)
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    example = readme.split("```python")[1].split("```")[0]
    exec(re.sub('"(people.csv|out/)', rf'"{tmp_path}/\1', example), {})
    assert spark.read.csv(f"{tmp_path}/out/release", header=True).count() == 5000

"""End-to-end CLI tests, from raw text files to written predictions."""

import csv
import functools
import json
from pathlib import Path

import pytest

from starcast.cli import main
from starcast.plans import catalog, features
from tests import odd_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tiny_model import TINY_CLI_OPTIONS

OUTPUT_COLUMNS = ["user_id", "business_id", "prediction"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return odd_tables.write_text(tmp_path_factory.mktemp("text"))


@pytest.fixture
def report_of(capsys):
    def run(*argv):
        main(argv)
        return json.loads(capsys.readouterr().out)

    return run


def read_output_rows(output_dir):
    rows = []
    for path in sorted(max(Path(output_dir).glob("run-*")).glob("part-*")):
        with open(path, encoding="utf-8", newline="") as file:
            rows += [
                (user, business, float(p))
                for user, business, p in list(csv.reader(file))[1:]
            ]
    return rows


def test_labelled_requests_are_evaluated(folder, tmp_path, report_of):
    holdout_path = f"{folder}/holdout.csv"
    report = report_of(
        "tree-model", folder, holdout_path, str(tmp_path), *TINY_CLI_OPTIONS
    )
    assert report["n_scored"] == sum(report[f"n_{bucket}"] for bucket in range(5)) > 0
    assert report_of("evaluate", str(tmp_path), holdout_path) == pytest.approx(report)


@pytest.fixture(scope="module")
def predict(folder, tmp_path_factory):
    """Return a cached function that runs `hybrid` with a tiny model and returns its predictions."""

    def run(*options):
        output_dir = str(tmp_path_factory.mktemp("predictions"))
        main(
            [
                "hybrid",
                folder,
                f"{folder}/requests.csv",
                output_dir,
                *TINY_CLI_OPTIONS,
                *options,
            ]
        )
        return [prediction for *_, prediction in read_output_rows(output_dir)]

    return functools.cache(run)


@pytest.mark.parametrize(
    "option", ["--cf-weight=0.5", "--preset=base", "--weighting=all-ratings", "--exact"]
)
def test_each_option_changes_predictions(predict, option):
    assert predict(option) != pytest.approx(predict())


def test_renamed_fields_log_warning_unless_mapped(folder, predict, tmp_path, caplog):
    users_json = (
        Path(folder, "user.json")
        .read_text("utf-8")
        .replace('"member_since"', '"joined"')
    )
    (tmp_path / "user.json").write_text(users_json, "utf-8")
    table_override = f"--table=user_profiles={tmp_path}/user.json"
    mapped_predictions = predict(
        table_override, "--field=user_profiles.member_since=joined"
    )
    assert mapped_predictions == pytest.approx(predict())
    assert "account_age" not in caplog.text
    predict(table_override)
    assert "feature account_age is missing in all" in caplog.text
    with pytest.raises(ValueError, match="has no fields"):
        predict("--field=user_profiles.joined=member_since")


def test_runs_job_by_name(spark, folder, odd_data, tmp_path):
    main(
        ["run", "business_engagement_features", folder, "--result", f"{tmp_path}/rows"]
    )
    result = spark.read.parquet(f"{tmp_path}/rows")
    assert_matches_sql(result, "business_engagement_features", odd_data)


def test_reads_reviews_from_json_lines(spark, folder, odd_data):
    json_df, parquet_df = (
        features.review_length_features(spark, d) for d in (folder, odd_data)
    )
    assert_same_rows(json_df.drop("line_no"), parquet_df.drop("line_no"))


def test_rejects_output_option_for_job_without_output(folder, tmp_path):
    with pytest.raises(SystemExit, match="--result"):
        main(["run", "clean_ratings", folder, "--output", str(tmp_path)])


def test_rejects_invalid_output_folder_before_reading_inputs(folder):
    with pytest.raises(FileExistsError):
        main(["item-cf", "/nowhere.csv", "/nowhere.csv", folder])


def test_lists_all_jobs(capsys):
    main(["jobs"])
    assert capsys.readouterr().out.splitlines()[::2] == list(catalog.discover_jobs())

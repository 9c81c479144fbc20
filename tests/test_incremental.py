"""Upserts and streams reach the same final state regardless of batching, replays or restarts."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starcast import settings
from starcast.plans import ingestion, maintenance, ratings
from starcast.plans.inputs import DataFolder
from starcast.sources import outputs
from tests.comparison import assert_matches_sql, assert_same_rows


class IncrementalDataFolder:
    """A data folder in which one table arrives in incremental batches."""

    def __init__(self, data, table_name, tmp_path):
        self.folder = tmp_path / f"{table_name}.parquet"
        self.folder.mkdir()
        self.data = DataFolder(data, {table_name: str(self.folder)})
        self.output = str(tmp_path / "output")
        table = pq.read_table(f"{data}/{table_name}.parquet")
        self.pieces = [
            table.take(list(range(start, len(table), 3))) for start in range(3)
        ]

    def deliver(self, batch=None):
        path = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(self.pieces.pop() if batch is None else batch, path)


@pytest.mark.parametrize(
    "job, tables",
    [
        (ingestion.ingest_ratings_csv, ["accepted", "rejected"]),
        (ratings.recode_ratings, ["dictionary", "ratings"]),
    ],
)
def test_rerun_completes_output_tables_after_crash(
    spark, odd_data, monkeypatch, tmp_path, job, tables
):
    def rename_and_crash(*args):
        monkeypatch.undo()
        outputs.rename(*args)
        raise OSError("made-up crash")

    monkeypatch.setattr(outputs, "rename", rename_and_crash)
    with pytest.raises(OSError, match="made-up crash"):
        job(spark, odd_data, f"{tmp_path}/crashed")
    for run in ("crashed", "smooth"):
        assert_matches_sql(
            job(spark, odd_data, f"{tmp_path}/{run}"), job.__name__, odd_data
        )
    for table in tables:
        assert_same_rows(
            *(spark.read.parquet(str(path)) for path in tmp_path.glob(f"*/{table}"))
        )


@pytest.mark.parametrize(
    "job",
    [
        maintenance.merge_rating_updates,
        maintenance.upsert_business_profiles,
        maintenance.refresh_user_features,
        maintenance.refresh_item_similarity,
    ],
)
def test_reprocessing_same_batch_is_idempotent(spark, odd_data, tmp_path, job):
    first_result = job(spark, odd_data, str(tmp_path)).collect()
    files = set(tmp_path.rglob("*"))
    assert_same_rows(job(spark, odd_data, str(tmp_path)), first_result)
    assert set(tmp_path.rglob("*")) == files


def test_similarity_refresh_handles_out_of_order_batches(spark, odd_data, tmp_path):
    landing = IncrementalDataFolder(odd_data, "rating_updates", tmp_path)
    while landing.pieces:
        landing.deliver()
        similarity = maintenance.refresh_item_similarity(
            spark, landing.data, landing.output
        )
    assert_matches_sql(similarity, "refresh_item_similarity", odd_data)

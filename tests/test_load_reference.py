"""The load jobs against independently written DuckDB statements of their per-symbol outcome."""

import pytest

from barsmith.operators import loading
from barsmith.plans import load_jobs

from helpers import assert_same_rows, duck_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (load_jobs.incremental_run, loading.INCREMENTAL_RUN_SQL),
        (load_jobs.initial_backfill, loading.INITIAL_BACKFILL_SQL),
        (load_jobs.replay_run, loading.REPLAY_RUN_SQL),
        (load_jobs.merge_curated, loading.MERGE_CURATED_SQL),
    ],
    ids=["incremental_run", "initial_backfill", "replay_run", "merge_curated"],
)
def test_load_outcomes(spark, data_dir, folder, job, sql):
    base = str(data_dir / folder)
    assert_same_rows(job(spark, base), duck_result(base, sql), 0)


def test_restart_outcome_matches_uninterrupted(spark, data_dir):
    base = str(data_dir / "sf0.01")
    got = load_jobs.resume_stopped_run(spark, base).select("provider", "provider_symbol", "status", "error_stage")
    want = duck_result(base, f"SELECT provider, provider_symbol, status, error_stage FROM ({loading.INCREMENTAL_RUN_SQL})")
    assert_same_rows(got, want, 0)

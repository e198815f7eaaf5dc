"""Test that processing one event reads and rewrites only a small fraction of the stored rows."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tellerlake.schemas import BRONZE_EVENTS
from tellerlake.sources.literals import create_local_df
from tellerlake.sources.queue import read_parquet_stream
from tellerlake.sources.scratch import scratch_folder
from tellerlake.sources.table import Part
from tellerlake.sources.warehouse import Warehouse
from tests.building import at, make_payload
from tests.comparing import run_concurrently
from tests.test_streams import JOBS

# Excluded because this job's only table is small, with one row per hour.
BOUNDED_JOBS = {"stream_lateness_monitor"}


def make_record(index: int, amount: int) -> dict:
    """Build a synthetic row for any stream. Six consecutive rows share an account and minute; sixty share a day."""
    event_ts = at("2025-05-01 12:00") + timedelta(days=index // 60, seconds=index % 60)
    account_id = index // 6
    return {
        **dict.fromkeys(
            ["event_ts", "ingest_ts", "publish_ts", "updated_at"], event_ts
        ),
        **dict.fromkeys(["account_id", "customer_id"], account_id),
        "event_id": f"e{index}",
        "transaction_id": str(index),
        "amount": str(Decimal(amount)),
        "status": "SUCCESS",
        "kyc_status": str(amount),
        "message_id": index - amount,
        "payload": make_payload(
            event_id=f'"e{index}"', event_ts=f'"{event_ts.isoformat()}"'
        ),
    }


def count_parquet_rows(paths: set[str]) -> int:
    files = {
        file
        for path in map(Path, paths)
        for file in ([path] if path.is_file() else path.rglob("*.parquet"))
    }
    return sum(pq.read_metadata(file).num_rows for file in files)


@pytest.fixture(scope="module")
def costs(request, spark):
    """Measure each job's I/O for one additional event: rows already stored, rows in opened files and rows written."""
    opened_paths = []
    original_located = Part.located.func

    def measure_job_io(name):
        make_job, *specs = JOBS[name]
        warehouse = Warehouse(spark, scratch_folder(spark))
        inboxes = [scratch_folder(spark) for _ in specs]
        warehouse.table(BRONZE_EVENTS).create()
        job = make_job(
            warehouse,
            *(
                read_parquet_stream(spark, inbox, spec)
                for spec, inbox in zip(specs, inboxes)
            ),
        )
        for batch in (
            [make_record(n, 200_000) for n in range(1800)],
            [make_record(5, 300_000)],
            [make_record(905, 300_000)],
        ):
            rows_stored, start = count_parquet_rows({warehouse.root}), len(opened_paths)
            for spec, inbox in zip(specs, inboxes):
                batch_df = create_local_df(
                    spark,
                    batch,
                    {**spec.columns, "transaction_id": "string", "amount": "string"},
                )
                warehouse.table(spec).conform(batch_df).write.mode("append").parquet(
                    inbox
                )
            job.drain()
        rows_read = count_parquet_rows(
            {path for path in opened_paths[start:] if path.startswith(warehouse.root)}
        )
        return (
            rows_stored,
            rows_read,
            count_parquet_rows({warehouse.root}) - rows_stored,
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Part,
            "located",
            property(
                lambda part: opened_paths.extend(part.paths) or original_located(part)
            ),
        )
        yield from run_concurrently(request, measure_job_io)


@pytest.mark.parametrize("name", sorted(set(JOBS) - BOUNDED_JOBS))
def test_single_event_reads_and_writes_small_fraction_of_stored_rows(name, costs):
    rows_stored, rows_read, rows_written = costs[name].result()

    assert 0 < rows_read < rows_stored / 8
    assert 0 < rows_written < rows_stored / 20

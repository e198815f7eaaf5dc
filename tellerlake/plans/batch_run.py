"""End-to-end warehouse run: capture, Bronze, Silver and Gold, in sequence.

Completed layers are recorded in ``run_log``, keyed by the run's start time. To resume an
interrupted run, restart it with the same timestamp.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql.functions import col

from tellerlake.functions.clock import run_date, format_run_id
from tellerlake.operators.scd2 import IMMEDIATE, MergePolicy
from tellerlake.plans.audit import raise_on_failure
from tellerlake.plans.bootstrap import create_missing_tables
from tellerlake.plans.bronze import (
    BronzeLoader,
    Load,
    QualityCheck,
    get_configured_loads,
)
from tellerlake.plans.capture import ChangeCapture
from tellerlake.plans.gold import run_gold
from tellerlake.plans.silver import run_silver
from tellerlake.schemas import RUN_LOG
from tellerlake.sources.literals import create_local_df
from tellerlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYERS = ("capture", "bronze", "silver", "gold")


@dataclass(frozen=True)
class BatchRun:
    """A single run of the warehouse pipeline.

    If ``capture`` is omitted, the run starts from the existing landing files. ``loads`` defaults to
    those in ``table_ingestion_config``. ``screen``, ``allow_empty`` and ``listed_keys`` are passed
    to ``BronzeLoader``.
    """

    warehouse: Warehouse
    run_ts: datetime
    capture: ChangeCapture | None = None
    loads: list[Load] | None = None
    screen: QualityCheck | None = None
    policy: MergePolicy = IMMEDIATE
    allow_empty: bool = False
    listed_keys: bool = False

    def run(self, through: str = "gold") -> list[str]:
        """Run the pending layers up to and including ``through``, and return their names."""
        create_missing_tables(self.warehouse)
        steps = {
            "capture": self._capture,
            "bronze": self._bronze,
            "silver": lambda: run_silver(self.warehouse, self.run_ts, self.policy),
            "gold": lambda: run_gold(self.warehouse, run_date(self.run_ts)),
        }
        finished = self.finished_layers()
        pending = [
            layer
            for layer in LAYERS[: LAYERS.index(through) + 1]
            if layer not in finished
        ]
        for layer in pending:
            steps[layer]()
            self._record(layer)
        return pending

    def finished_layers(self) -> set[str]:
        """Return the layers this run has completed, in this process or an earlier one."""
        run_log_df = self.warehouse.read(RUN_LOG).filter(
            col("run_id") == format_run_id(self.run_ts)
        )
        return {entry.layer for entry in run_log_df.collect()}

    def _capture(self) -> None:
        if self.capture:
            self.capture.run(self.run_ts)

    def _bronze(self) -> None:
        loads = (
            get_configured_loads(self.warehouse) if self.loads is None else self.loads
        )
        loader = BronzeLoader(
            self.warehouse, self.run_ts, self.screen, self.allow_empty, self.listed_keys
        )
        raise_on_failure(
            loader.load_all(loader.unfinished(loads, format_run_id(self.run_ts)))
        )

    def _record(self, layer: str) -> None:
        entry = {
            "run_id": format_run_id(self.run_ts),
            "layer": layer,
            "finished_ts": datetime.now(UTC),
        }
        self.warehouse.log(
            RUN_LOG, create_local_df(self.warehouse.spark, [entry], RUN_LOG.columns)
        )
        log.info("run %s has finished %s", entry["run_id"], layer)

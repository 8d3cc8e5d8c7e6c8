"""Rebuild Silver and Gold from Bronze alone after the cleansing rules change."""

from collections.abc import Mapping

from farelake.bronze.ingest import get_bronze_table, read_bronze
from farelake.gold.maintained import refresh_marts
from farelake.plans.daily import BRONZE_VERSION
from farelake.silver.entities import Entity
from farelake.silver.tables import load_silver
from farelake.sources.lake import Lake
from farelake.sources.scratch import scratch_scope
from farelake.sources.table import commits_of_run


def replay_bronze(lake: Lake, run_id: str, entities: Mapping[str, Entity]) -> None:
    """Reprocess all Bronze rows with the given cleansing rules and refresh the marts.

    The source is not read, and Bronze and the watermarks are unchanged. Silver and Gold get new
    versions, so earlier versions remain readable and the replay can be rolled back like any run.
    """
    bronze = {name: get_bronze_table(lake, name) for name in entities}
    checkpoints = {
        n: {BRONZE_VERSION: t.version().number} for n, t in bronze.items() if t.exists()
    }
    history = {name: read_bronze(lake, name) for name in entities}
    with commits_of_run(run_id), scratch_scope(lake.spark):
        load_silver(
            lake,
            history,
            run_id,
            full_refresh=True,
            entities=entities,
            marks=checkpoints,
        )
        refresh_marts(lake, run_id)

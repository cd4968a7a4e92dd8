"""End-to-end pipeline: rebuild the lake, run quality gates, then train and release reorder models and recommenders."""

import logging
from datetime import datetime
from functools import partial

from basketlake.functions.times import run_id
from basketlake.gold import jobs as gold
from basketlake.gold.reorder_rows import ReorderRows
from basketlake.monitoring.jobs import HISTOGRAMS, write_histograms
from basketlake.plans.rebuild import Inputs, build_lake_stages
from basketlake.plans.runs import RunTracker, Stages
from basketlake.quality.gates import failed_checks, run_gates
from basketlake.recommend import jobs as recommend
from basketlake.reorder import jobs as reorder
from basketlake.reorder.splits import ML_SPLITS, Splits, write_splits
from basketlake.session import map_concurrently, run_concurrently
from basketlake.silver.zone import Silver
from basketlake.sources.bronze import BronzeZone
from basketlake.sources.lake import EXPORTS, GOLD, MODELS, Lake
from basketlake.sources.releases import Releases

log = logging.getLogger(__name__)

SERVED = "served"

# Each run writes these tables to a run-scoped lake. The served copies come from the current release.
_RELEASED_TABLES = [
    *(
        (MODELS, name)
        for name in (HISTOGRAMS, recommend.USER_FACTORS, recommend.PRODUCT_FACTORS)
    ),
    *(
        (GOLD, name)
        for name in (recommend.NEIGHBOURS, recommend.ALS_LISTS, recommend.CONTENT_LISTS)
    ),
    (GOLD, recommend.HYBRID_LISTS),
]


class QualityGateError(RuntimeError):
    """Raised when the data fails a quality gate that blocks training."""


def retrain(
    lake: Lake,
    inputs: Inputs,
    run_time: datetime,
    seed: int,
    n_trials: int = 0,
    stop_after: str | None = None,
) -> RunTracker:
    """Run all stages with ``n_trials`` tuning trials. Reusing a ``run_time`` resumes an interrupted run.

    Only the last step changes what is served, so an earlier failure leaves the current release in place.
    """
    tracker = RunTracker(lake, f"retrain-{run_id(run_time)}")
    tracker.execute(_build_stages(lake, inputs, run_time, seed, n_trials), stop_after)
    return tracker


def roll_back(lake: Lake) -> dict:
    """Restore and return the previous release: its model, recommendations, neighbours, factors and drift baseline."""
    release = Releases(lake, SERVED).roll_back()
    reorder.champions(lake).publish(release["reorder_model"])
    _publish_tables(lake, release)
    return release


def _publish_tables(lake: Lake, release: dict) -> None:
    run_lake = Lake(lake.spark, release["tables"])
    map_concurrently(
        lambda table: lake.replace(*table, run_lake.read(*table)), _RELEASED_TABLES
    )


def _build_stages(
    lake: Lake, inputs: Inputs, run_time: datetime, seed: int, n_trials: int
) -> Stages:
    silver = Silver.of_lake(lake)
    export_dir = f"recommendations_by_run/run={run_id(run_time)}"
    run_lake = Lake(lake.spark, lake.path(MODELS, "tables_by_run", run_id(run_time)))

    def write_feature_tables() -> None:
        builder = ReorderRows(silver)
        train_df, test_df = run_concurrently(
            partial(gold.write_training_features, lake, builder),
            partial(gold.write_reorder_features, lake, builder),
        )
        run_concurrently(
            partial(write_splits, lake, train_df, test_df, seed),
            partial(write_histograms, run_lake, train_df),
        )

    def train_reorder_models() -> None:
        trainer = reorder.Trainer(
            lake, Splits.of(lake.read(GOLD, ML_SPLITS)), seed, run_time
        )
        reorder.hold_contest(lake, trainer.challengers(n_trials), trainer.splits.test)

    def train_recommenders() -> None:
        neighbours = recommend.write_neighbours(
            run_lake, lake.read(GOLD, gold.PRODUCT_VECTORS)
        )
        recs = recommend.write_recommendations(
            run_lake,
            lake.read(GOLD, gold.INTERACTION_MATRIX),
            neighbours,
            silver.orders,
            seed,
        )
        recommend.export_recommendations(lake, recs.hybrid, export_dir)

    def publish_release() -> None:
        reorder.crown_winners(lake)
        champion = reorder.champions(lake).current()
        manifest = {
            "reorder_model": champion,
            "recommendations": lake.path(EXPORTS, export_dir),
            "tables": run_lake.root,
        }
        _publish_tables(lake, manifest)
        Releases(lake, SERVED).publish(manifest)

    stages = dict(build_lake_stages(lake, inputs, run_time))
    gold_steps = stages.pop(GOLD)
    return {
        **stages,
        "gates": {"quality_gates": partial(_enforce_gates, lake, silver, run_time)},
        GOLD: {**gold_steps, "reorder_features": write_feature_tables},
        "train": {
            "reorder_models": train_reorder_models,
            "recommenders": train_recommenders,
        },
        "release": {"release": publish_release},
    }


def _enforce_gates(lake: Lake, silver: Silver, run_time: datetime) -> None:
    """Raise on schema drift or join fan-out. High null rates only log a warning, since silver handles nulls."""
    failures = failed_checks(
        run_gates(
            lake, BronzeZone(lake), run_time, lambda table: silver.table(table.name)
        )
    )
    for subject, check in failures:
        log.warning("%s fails %s", subject, check)
    if blocking := [
        failure for failure in failures if not failure[1].startswith("null_rate:")
    ]:
        raise QualityGateError(f"quality gates failed: {blocking}")

"""Test every CLI command in runbook order, from real CSV files to recommendations."""

from collections import defaultdict
from pathlib import Path

import pytest

from basketlake.cli import main
from basketlake.commands import COMMANDS
from basketlake.session import map_concurrently
from basketlake.sources.bronze import RawExports
from basketlake.sources.lake import Lake
from basketlake.statements import load_statement
from tests.helpers import select

# Commands within a step depend only on earlier steps, so they can run concurrently.
RUNBOOK = [
    [
        "import-snapshots --exports {exports}",
        "land-clicks --clicks {clicks}",
        "stream-clicks --clicks {clicks}",
        "close-visits --clicks {clicks}",
        "load-orders --deliveries {deliveries}",
        "load-catalog --deliveries {deliveries}",
        "profile-files --deliveries {deliveries}/1",
        "sample-files --deliveries {deliveries}",
        "query --name analytics.orders_per_user --exports {exports}",
    ],
    [
        "silver-orders",
        "silver-lines",
        "silver-products",
        "silver-clicks",
        "upsert-orders",
    ],
    [
        "gold-features",
        "gold-matrix --live",
        "gold-vectors",
        "mine-baskets",
        "audit",
        "export-pages",
        "sample-orders",
    ],
    [
        "split",
        "neighbours",
        "baseline",
        "als",
        "list-products --department-id 0",
        "enrich-catalog",
    ],
    [
        "train --model baseline --trees 1",
        "ablate --trees 1",
        "compare-models --trees 1 --trials 2",
        "recommend --als-weight 0.5",
        "compare-recommenders",
        "compare-suggesters",
        "recommend-reorders --trees 1",
        "tune-thresholds --trees 1",
        "stream-upsell --clicks {clicks}",
        "answer --requests {exports}/api_requests.parquet",
    ],
    [
        "explain",
        "predict",
        "tune --trees 1 --trials 2",
        "answer-users --users {exports}/basket_orders.parquet --k 12",
    ],
    ["register --prefix runbook_"],
]


@pytest.fixture(scope="module")
def run(spark, small, tmp_path_factory):
    deliveries_dir = tmp_path_factory.mktemp("deliveries")
    file_contents = defaultdict(str)
    for line in select(small, "FROM csv_lines ORDER BY line_no"):
        file_contents[
            deliveries_dir / str(line["drop_id"]) / line["file_name"]
        ] += f"{line['content']}\n"
    for path, text in file_contents.items():
        path.parent.mkdir(exist_ok=True)
        path.write_text(text, encoding="utf-8")
    input_paths = {
        "exports": small,
        "deliveries": deliveries_dir,
        "clicks": RawExports(spark, small).click_files(),
    }
    return lambda lake, command: main(
        [*(arg.format(**input_paths) for arg in command.split()), "--lake", lake.root],
        spark,
    )


@pytest.fixture(scope="module")
def built(spark, run, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    for step in RUNBOOK:
        assert map_concurrently(lambda command: run(lake, command), step) == [0] * len(
            step
        )
    return lake


def test_checks_report_result_via_exit_code(run, built, lake, small):
    assert run(lake, "audit") == 1
    assert run(lake, "check-files --deliveries {deliveries}") == 1
    assert run(built, "gates") == (
        not all(
            row["passed"] for row in select(small, load_statement("quality_gate_run"))
        )
    )
    assert run(built, "drift") == any(
        row["drifted"] for row in select(small, load_statement("feature_drift"))
    )


def test_extracts_partition_snapshots_by_utc_date(run, built, lake, small):
    assert (
        run(
            lake,
            f"extract --store {built.path('source')} --run-time 2026-01-20T23:30:00-05:00",
        )
        == 0
    )
    incomplete = any(
        row["status"] != "complete"
        for row in select(small, load_statement("extract_completeness"))
    )
    assert (
        run(lake, "extract-catalog --responses {exports}/catalog_responses.parquet")
        == incomplete
    )
    assert Path(lake.path("bronze/orders/run_date=2026-01-21")).is_dir()
    assert list(Path(lake.path("bronze/products")).glob("run_date=*"))


def test_pipelines_can_stop_after_given_step(run, lake):
    for command in ("rebuild", "retrain"):
        assert (
            run(
                lake,
                command
                + " --deliveries {deliveries} --clicks {clicks} --stop-after load",
            )
            == 0
        )
    assert lake.last_report("load_orders")["orders"]["inserted"] == 0
    for command in ("roll-back", "roll-back-model"):
        with pytest.raises(LookupError, match="no earlier release"):
            run(lake, command)


def test_every_command_has_help(capsys):
    for name, handler in COMMANDS.items():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert handler.__doc__ in " ".join(capsys.readouterr().out.split())

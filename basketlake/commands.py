"""CLI commands that resolve inputs and run jobs against a lake. A command that returns True exits with status 1."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame

from basketlake.analytics.profiles import column_profile
from basketlake.gold import jobs as gold
from basketlake.gold.history import TEST
from basketlake.gold.reorder_rows import ReorderRows
from basketlake.ingest import catalog_pages, enrichment, loaders, samples, snapshots
from basketlake.monitoring import jobs as monitoring
from basketlake.operators.frames import union_with_label
from basketlake.plans import rebuild as rebuilding
from basketlake.plans import retrain as retraining
from basketlake.quality.audits import audit_paths
from basketlake.quality.deliveries import check_file_schemas
from basketlake.quality.gates import failed_checks, run_gates
from basketlake.recommend import baskets, repeats
from basketlake.recommend import jobs as recommending
from basketlake.reorder import jobs as reorder
from basketlake.reorder.splits import ML_SPLITS, Splits, write_splits
from basketlake.reorder.tuning import TRIALS
from basketlake.serving import answers, catalog
from basketlake.silver import jobs as cleaning
from basketlake.silver.incremental import CurrentOrders
from basketlake.silver.products import get_raw_labels
from basketlake.silver.zone import Silver
from basketlake.sources.bronze import BronzeZone, RawExports
from basketlake.sources.catalog_service import CatalogService
from basketlake.sources.csv_folder import read_csv, read_deliveries
from basketlake.sources.jdbc import JdbcStore
from basketlake.sources.keyed import KeyedStore, ParquetStore
from basketlake.sources.lake import BRONZE, EXPORTS, GOLD, REPORTS, SILVER, SOURCE, Lake
from basketlake.sources.metastore import register_lake
from basketlake.streaming import consumers, records
from basketlake.streaming.events import EventStream
from basketlake.streaming.visit_feed import VisitFeed
from basketlake.tables import (
    ALL_TABLES,
    CATALOG_TABLES,
    ORDER_TABLES,
    ORDERS,
    SILVER_TABLES,
)

COMMANDS: dict[str, Callable[..., bool | None]] = {}
TABLE_GROUPS = {"orders": ORDER_TABLES, "catalog": CATALOG_TABLES, "all": ALL_TABLES}


def command(action: Callable[..., bool | None]) -> Callable[..., bool | None]:
    """Register a function as a CLI subcommand, replacing underscores in its name with hyphens."""
    COMMANDS[action.__name__.replace("_", "-")] = action
    return action


def _open_store(lake: Lake, store: str | None, database: str | None) -> KeyedStore:
    if database:
        return JdbcStore(lake.spark, lake.files.read_json(database))
    return ParquetStore(lake.spark, store or lake.path(SOURCE))


def _responses(
    lake: Lake,
    service: str | None,
    responses: str | None,
    run_time: datetime,
    page_size: int = answers.MAX_PAGE_SIZE,
) -> DataFrame:
    if bool(service) == bool(responses):
        raise ValueError("give either --service or --responses")
    if service:
        return CatalogService(service, page_size).extract(lake.spark, run_time)
    return lake.spark.read.parquet(responses)


def _build_trainer(
    lake: Lake, seed: int, trees: int, run_time: datetime
) -> reorder.Trainer:
    return reorder.Trainer(
        lake, Splits.of(lake.read(GOLD, ML_SPLITS)), seed, run_time, trees
    )


def _show(df: DataFrame, n_rows: int = 50) -> None:
    df.show(n_rows, truncate=False)


# Source tables and bronze


@command
def profile_files(lake: Lake, deliveries: str) -> None:
    """Show row and missing-value counts for each column of the CSV files in a directory."""
    paths = {table: f"{deliveries}/{table.file_name}" for table in ALL_TABLES}
    table_dfs = {
        table: read_csv(lake.spark, path, table)
        for table, path in paths.items()
        if lake.files.exists(path)
    }
    if not table_dfs:
        raise FileNotFoundError(f"{deliveries} holds none of the source files")
    _show(
        union_with_label(
            {table.file_name: column_profile(df) for table, df in table_dfs.items()},
            "file_name",
        )
    )


@command
def check_files(lake: Lake, deliveries: str) -> bool:
    """Validate source file schemas; fail if a column is missing or has the wrong type."""
    statuses = lake.replace(
        REPORTS,
        "delivery_columns",
        check_file_schemas(read_deliveries(lake.spark, deliveries)),
    )
    schema_errors = statuses.filter("status IN ('missing', 'mistyped')")
    _show(schema_errors)
    return not schema_errors.isEmpty()


@command
def load_orders(
    lake: Lake,
    deliveries: str,
    store: str,
    database: str,
    run_time: datetime,
    strict: bool,
) -> None:
    """Load the order and order-line files into the source tables."""
    loaders.load_orders(
        lake,
        read_deliveries(lake.spark, deliveries),
        _open_store(lake, store, database),
        run_time,
        strict,
    )


@command
def load_catalog(
    lake: Lake,
    deliveries: str,
    store: str,
    database: str,
    run_time: datetime,
    strict: bool,
) -> None:
    """Load the department, aisle and product files into the source tables."""
    loaders.load_catalog(
        lake,
        read_deliveries(lake.spark, deliveries),
        _open_store(lake, store, database),
        run_time,
        strict,
    )


@command
def extract(
    lake: Lake, tables: str, store: str, database: str, run_time: datetime
) -> None:
    """Extract source tables into the bronze snapshot for the run date."""
    snapshots.extract_tables(
        lake, _open_store(lake, store, database), run_time, TABLE_GROUPS[tables]
    )


@command
def extract_catalog(
    lake: Lake,
    service: str,
    responses: str,
    run_time: datetime,
    page_size: int = answers.MAX_PAGE_SIZE,
) -> bool:
    """Ingest the catalog into bronze from the live API or recorded responses; fail if an extract is incomplete."""
    return bool(
        catalog_pages.land_extracts(
            lake, _responses(lake, service, responses, run_time, page_size)
        )
    )


@command
def import_snapshots(lake: Lake, exports: str) -> None:
    """Backfill bronze from exported snapshots."""
    snapshots.import_snapshots(lake, RawExports(lake.spark, exports))


# Streaming


@command
def land_clicks(lake: Lake, clicks: str, progress: str, every: str) -> None:
    """Append new click records to bronze."""
    records.start_landing(
        lake, records.read_records(lake.spark, clicks), progress, every
    ).awaitTermination()


@command
def stream_clicks(lake: Lake, clicks: str, every: str) -> None:
    """Incrementally update the live events, visits, click features and daily drift metrics."""
    consumer_classes = [
        consumers.SilverEvents,
        consumers.Visits,
        consumers.ClickFeatures,
        consumers.DailyEventMix,
    ]
    stream = EventStream(
        lake, [consumer_cls(lake) for consumer_cls in consumer_classes]
    )
    stream.start(records.read_records(lake.spark, clicks), every).awaitTermination()


@command
def stream_upsell(lake: Lake, clicks: str, every: str) -> None:
    """Incrementally update each session's upsell suggestions using the stored nearest-neighbour table."""
    stream = EventStream(
        lake,
        [consumers.SessionUpsell(lake, lake.read(GOLD, recommending.NEIGHBOURS))],
        "upsell",
    )
    stream.start(records.read_records(lake.spark, clicks), every).awaitTermination()


@command
def close_visits(
    lake: Lake, clicks: str, progress: str, lateness_minutes: float, every: str
) -> None:
    """Append completed visits and write corrections for late-arriving events."""
    feed = VisitFeed(lake, timedelta(minutes=lateness_minutes), progress)
    feed.start(records.read_records(lake.spark, clicks), every).awaitTermination()


# Silver


@command
def silver_orders(lake: Lake, run_time: datetime) -> None:
    """Rebuild the silver orders table."""
    cleaning.write_order_table(lake, BronzeZone(lake), ORDERS, run_time)


@command
def silver_lines(lake: Lake, run_time: datetime) -> None:
    """Rebuild both silver order-line tables."""
    cleaning.write_order_lines(lake, BronzeZone(lake), run_time)


@command
def silver_products(lake: Lake, run_time: datetime) -> None:
    """Rebuild the silver product catalog."""
    cleaning.write_products(lake, BronzeZone(lake), run_time)


@command
def silver_clicks(lake: Lake, run_time: datetime) -> None:
    """Rebuild the silver click event and session tables."""
    cleaning.write_sessions(
        lake, cleaning.write_events(lake, BronzeZone(lake), run_time)
    )


@command
def upsert_orders(lake: Lake) -> None:
    """Upsert unprocessed order snapshots into the live orders table."""
    bronze = BronzeZone(lake)
    lake.report(
        "upsert_orders",
        {
            "merged": CurrentOrders(lake).catch_up(
                bronze.read(ORDERS), bronze.dates(ORDERS)
            )
        },
    )


# Data quality checks


@command
def gates(lake: Lake, run_time: datetime) -> bool:
    """Run all data quality gates; fail if any check fails."""
    report = run_gates(lake, BronzeZone(lake), run_time)
    _show(report)
    return bool(failed_checks(report))


@command
def audit(lake: Lake) -> bool:
    """Count rows in the bronze and silver tables; fail if any table is empty or unreadable."""
    zones = {BRONZE: ALL_TABLES, SILVER: SILVER_TABLES}
    paths = {
        f"{zone}/{table.name}": lake.path(zone, table.name)
        for zone in zones
        for table in zones[zone]
    }
    report = audit_paths(lake.spark, paths)
    _show(report)
    return not report.filter("status != 'OK'").isEmpty()


@command
def register(lake: Lake, prefix: str) -> None:
    """Register the bronze, silver and gold tables in the Spark session catalog."""
    lake.report(
        "register",
        [
            table.identifier
            for table in register_lake(lake, prefix, (BRONZE, SILVER, GOLD))
        ],
    )


# Gold


@command
def gold_features(lake: Lake, live: bool) -> None:
    """Rebuild the reorder feature tables for training and testing."""
    builder = ReorderRows(Silver.of_lake(lake, live))
    gold.write_training_features(lake, builder)
    gold.write_reorder_features(lake, builder)


@command
def gold_matrix(lake: Lake, live: bool) -> None:
    """Rebuild the user-product interaction matrix of purchase counts."""
    gold.write_interaction_matrix(lake, Silver.of_lake(lake, live))


@command
def gold_vectors(lake: Lake) -> None:
    """Rebuild the product content vectors."""
    gold.write_product_vectors(lake, Silver.of_lake(lake))


@command
def enrich_catalog(lake: Lake, store: str, database: str) -> None:
    """Fill in missing silver catalog data from the loaded CSV catalog."""
    enrichment.write_enriched_catalog(
        lake, Silver.of_lake(lake).products, _open_store(lake, store, database)
    )


# Reorder prediction


@command
def split(lake: Lake, seed: int) -> None:
    """Split the feature rows into train, validation and test sets."""
    write_splits(
        lake,
        lake.read(GOLD, gold.TRAINING_FEATURES),
        lake.read(GOLD, gold.REORDER_FEATURES),
        seed,
    )


@command
def train(lake: Lake, model: str, seed: int, trees: int, run_time: datetime) -> None:
    """Train and save a reorder model, then evaluate it on the test set."""
    _build_trainer(lake, seed, trees, run_time).train_and_test(model)


@command
def tune(
    lake: Lake, trials: int = TRIALS, *, seed: int, trees: int, run_time: datetime
) -> None:
    """Tune the primary model's hyperparameters and save the best model."""
    _show(_build_trainer(lake, seed, trees, run_time).tune(trials)[1])


@command
def compare_models(
    lake: Lake, trials: int = TRIALS, *, seed: int, trees: int, run_time: datetime
) -> None:
    """Train the baseline, primary and tuned models, and promote the best if it outperforms the current champion."""
    trainer = _build_trainer(lake, seed, trees, run_time)
    _show(
        reorder.promote_champion(lake, trainer.challengers(trials), trainer.splits.test)
    )


@command
def ablate(lake: Lake, seed: int, trees: int, run_time: datetime) -> None:
    """Run an ablation study on the catalog and click features."""
    _show(_build_trainer(lake, seed, trees, run_time).ablate())


@command
def tune_thresholds(lake: Lake, seed: int, trees: int, run_time: datetime) -> None:
    """Tune each scorer's decision threshold on the validation set and evaluate it on the test set."""
    _show(_build_trainer(lake, seed, trees, run_time).test_at_tuned_thresholds())


@command
def explain(lake: Lake) -> None:
    """Rank the champion model's features by their Shapley values."""
    _show(
        reorder.explain(
            lake, reorder.load_champion(lake), lake.read(GOLD, gold.REORDER_FEATURES)
        )
    )


@command
def predict(lake: Lake) -> None:
    """Predict baskets for the unlabelled test orders using the champion model."""
    champion = reorder.load_champion(lake)
    builder = ReorderRows(Silver.of_lake(lake))
    validation = reorder.in_codes_of(
        champion, lake, Splits.of(lake.read(GOLD, ML_SPLITS)).validation
    )
    unlabelled = reorder.in_codes_of(
        champion, lake, builder.for_scoring(TEST), builder.category_codes()
    )
    reorder.predict_baskets(lake, champion.model, validation, unlabelled)


@command
def baseline(lake: Lake) -> None:
    """Save the training feature distributions as the baseline for drift monitoring."""
    monitoring.write_statistics(lake, lake.read(GOLD, gold.TRAINING_FEATURES))
    monitoring.write_histograms(lake, lake.read(GOLD, gold.TRAINING_FEATURES))


@command
def drift(lake: Lake) -> bool:
    """Compare current feature distributions with the baseline; fail if any feature has drifted."""
    report = monitoring.check_feature_drift(
        lake, lake.read(GOLD, gold.REORDER_FEATURES)
    )
    _show(report)
    return not report.filter("drifted").isEmpty()


# Recommendation


@command
def neighbours(lake: Lake, approximate: bool) -> None:
    """Compute each product's nearest neighbours by content similarity."""
    recommending.write_neighbours(
        lake, lake.read(GOLD, gold.PRODUCT_VECTORS), exact=not approximate
    )


@command
def als(lake: Lake, seed: int) -> None:
    """Train an ALS model and write the top 20 recommendations for each user."""
    recommending.write_als_recommendations(
        lake, lake.read(GOLD, gold.INTERACTION_MATRIX), seed
    )


@command
def recommend(lake: Lake, als_weight: float, seed: int) -> None:
    """Build ALS, content-based and hybrid recommendations, and export the hybrid results as JSON."""
    matrix = lake.read(GOLD, gold.INTERACTION_MATRIX)
    similarities = lake.read(GOLD, recommending.NEIGHBOURS)
    recs = recommending.write_recommendations(
        lake, matrix, similarities, Silver.of_lake(lake).orders, seed, als_weight
    )
    recommending.export_recommendations(lake, recs.hybrid)


@command
def recommend_reorders(lake: Lake, seed: int, trees: int, run_time: datetime) -> None:
    """Train the primary model, then generate, export and evaluate each user's top 10 reorder recommendations."""
    silver = Silver.of_lake(lake)
    saved_model = _build_trainer(lake, seed, trees, run_time).train("primary")
    builder = ReorderRows(silver)
    candidates = reorder.in_codes_of(
        saved_model, lake, builder.for_everyone(), builder.category_codes()
    )
    repeats.write_reorder_recommendations(
        lake, saved_model.model.score(candidates), silver, builder.purchase_counts()
    )


@command
def answer_users(lake: Lake, users: str, lists: str, k: int) -> None:
    """Export the top k products for each requested user from stored recommendations and popular products."""
    matrix = lake.read(GOLD, gold.INTERACTION_MATRIX)
    recommending.answer_users(
        lake, lake.read(GOLD, lists), matrix, lake.spark.read.parquet(users), k
    )


@command
def compare_suggesters(lake: Lake) -> None:
    """Evaluate three suggestion strategies by replaying sessions."""
    table_names = (
        recommending.NEIGHBOURS,
        recommending.BOUGHT_TOGETHER_TABLE,
        gold.INTERACTION_MATRIX,
    )
    tables = [lake.read(GOLD, name) for name in table_names]
    _show(recommending.compare_suggesters(lake, Silver.of_lake(lake).events, *tables))


@command
def compare_recommenders(lake: Lake, seed: int) -> None:
    """Evaluate the four recommenders on each user's last order."""
    _show(
        recommending.compare_recommenders(
            lake, Silver.of_lake(lake), lake.read(GOLD, recommending.NEIGHBOURS), seed
        )
    )


@command
def mine_baskets(lake: Lake) -> None:
    """Mine frequently co-purchased products and frequent itemsets."""
    lines = Silver.of_lake(lake).prior_lines
    lake.replace(
        GOLD, recommending.BOUGHT_TOGETHER_TABLE, baskets.bought_together(lines)
    )
    lake.replace(GOLD, "frequent_product_sets", baskets.find_frequent_itemsets(lines))


# Catalog serving and exports


@command
def list_products(
    lake: Lake, department_id: int, aisle_id: int, page: int, page_size: int
) -> None:
    """Show one page of the catalog."""
    listing = catalog.filter_products(
        Silver.of_lake(lake).products, department_id, aisle_id
    )
    _show(catalog.get_page(listing, page, page_size), page_size)


@command
def answer(lake: Lake, requests: str) -> None:
    """Export responses for a batch of product detail, listing and similar-product requests."""
    requests_df = lake.spark.read.parquet(requests)
    products = Silver.of_lake(lake).products
    lake.replace(
        EXPORTS,
        "answers/detail",
        answers.get_product_details(
            requests_df, products, **get_raw_labels(BronzeZone(lake))
        ),
    )
    lake.replace(
        EXPORTS, "answers/listing", answers.get_listing_pages(requests_df, products)
    )
    lake.replace(
        EXPORTS,
        "answers/similar",
        answers.similar_products(requests_df, lake.read(GOLD, recommending.NEIGHBOURS)),
    )


@command
def export_pages(lake: Lake, page_size: int) -> None:
    """Export the full catalog as paginated JSON."""
    catalog.export_pages(lake, Silver.of_lake(lake).products, [page_size])


@command
def sample_files(lake: Lake, deliveries: str) -> None:
    """Write the first 1,000 lines of each source file."""
    samples.export_file_samples(lake, read_deliveries(lake.spark, deliveries))


@command
def sample_orders(lake: Lake, seed: int) -> None:
    """Write a random sample of orders with all their order lines."""
    samples.sample_orders(lake, Silver.of_lake(lake), seed)


# End-to-end pipelines


@command
def rebuild(
    lake: Lake, deliveries: str, clicks: str, run_time: datetime, stop_after: str
) -> None:
    """Rebuild the lake from source files and click records through to the gold layer."""
    inputs = rebuilding.Inputs(partial(read_deliveries, lake.spark, deliveries), clicks)
    rebuilding.rebuild(lake, inputs, run_time, stop_after)


@command
def retrain(
    lake: Lake,
    deliveries: str,
    clicks: str,
    service: str,
    responses: str,
    run_time: datetime,
    seed: int,
    stop_after: str,
    trials: int = 0,
) -> None:
    """Rebuild the lake, run quality gates, train the reorder and recommendation models, and publish a release."""
    response_loader = (
        partial(_responses, lake, service, responses, run_time)
        if service or responses
        else None
    )
    inputs = rebuilding.Inputs(
        partial(read_deliveries, lake.spark, deliveries), clicks, response_loader
    )
    retraining.retrain(lake, inputs, run_time, seed, trials, stop_after)


@command
def roll_back(lake: Lake) -> None:
    """Roll back the served model and recommendations to the previous release."""
    lake.report("roll_back", retraining.roll_back(lake))


@command
def roll_back_model(lake: Lake) -> None:
    """Roll back to the previous champion model."""
    lake.report("roll_back_model", reorder.champions(lake).roll_back())


@command
def query(lake: Lake, name: str, exports: str) -> None:
    """Run a named query on a directory of exports, save the result under reports, and show it."""
    package, _, function_name = name.partition(".")
    result = getattr(import_module(f"basketlake.{package}.queries"), function_name)(
        lake.spark, exports
    )
    _show(lake.replace(REPORTS, f"queries/{function_name}", result))

"""Publish models whose inputs pass the data quality gate, and export payment statements."""

import itertools
import logging
import uuid

from pyspark.sql import DataFrame

from earnmark.datasets import DEALS, FEEDS
from earnmark.operators.calendar import Calendar
from earnmark.operators.cleanse import list_invalid_values
from earnmark.operators.deals import DEFAULT_SOURCE
from earnmark.operators.frames import aggregate, union_by_name, with_columns
from earnmark.plans.models import OPERATOR_TABLES, SOURCE_TABLES, ancestors
from earnmark.plans.refresh import QUALITY_ISSUE_FILTERS, refresh
from earnmark.session import run_concurrently
from earnmark.sources.filesystem import Folder
from earnmark.sources.store import Store
from earnmark.sources.tables import partition_of

logger = logging.getLogger(__name__)

GATED_MODELS = SOURCE_TABLES + OPERATOR_TABLES
VERDICTS_TABLE = "publish_verdicts"
BLOCKERS_TABLE = "publish_blockers"

# Escape quotes by doubling and preserve whitespace. Nulls are empty fields; empty strings are quoted.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def publish_validated_tables(store: Store, calendar: Calendar) -> DataFrame:
    """Rebuild only the commission tables whose inputs contain no malformed values.

    A blocked model keeps its previous table, and ``publish_blockers`` lists the files and columns
    to correct; a missing default deal is listed under ``marketing_source``. Returns the quality
    gate result for each model.
    """
    with store.exclusive():
        refresh(store, ["current_files", *QUALITY_ISSUE_FILTERS])
        jobs = {
            VERDICTS_TABLE: lambda: store.stage(
                VERDICTS_TABLE, _evaluate_quality_gate(store)
            ),
            BLOCKERS_TABLE: lambda: store.stage(BLOCKERS_TABLE, _find_blockers(store)),
        }
        store.commit(run_concurrently(store.spark, jobs))
        gate_results = store.read(VERDICTS_TABLE)
        passed_models = [
            row.model for row in gate_results.filter("published").collect()
        ]
        refresh(store, passed_models, calendar)
    for model in GATED_MODELS:
        if model not in passed_models:
            logger.warning(
                "%s is not published; see tables %s and %s",
                model,
                VERDICTS_TABLE,
                BLOCKERS_TABLE,
            )
    return gate_results


def export_statements(statements: DataFrame, output_path: str) -> dict[str, str]:
    """Export statements as CSV files partitioned by month, overwriting the previous export.

    File names are deterministic, so a rerun overwrites files and never deletes them. Leftover files
    are truncated to their header. Returns the output folder of each month that has rows.
    """
    output_dir = Folder(statements.sparkSession, output_path)
    staging_dir = f"_draft-{uuid.uuid4().hex}"
    partitioned = with_columns(statements, period="string(month)").hint(
        "rebalance", "period"
    )
    try:
        partitioned.write.partitionBy("period").csv(
            f"{output_dir.path}/{staging_dir}", **_CSV_OPTIONS
        )
        months = output_dir.folder_names(staging_dir)
        existing_months = [
            name for name in output_dir.folder_names() if name.startswith("period=")
        ]
        for month in {*months, *existing_months}:
            part_files = list(output_dir.data_files(f"{staging_dir}/{month}"))
            for index in itertools.count():
                name = f"{month}/statements-{index:05}.csv"
                if index < len(part_files):
                    output_dir.put(part_files[index], name)
                elif output_dir.exists(name):
                    output_dir.write_text(name, ",".join(statements.columns) + "\n")
                else:
                    break
    finally:
        output_dir.remove(staging_dir)
    return {partition_of(month): f"{output_dir.path}/{month}" for month in months}


def _evaluate_quality_gate(store: Store) -> DataFrame:
    rejected_dfs = [
        store.read(f.rejected_table).selectExpr(f"'{f.name}' AS kind") for f in FEEDS
    ]
    deals = store.read("current_deals").selectExpr(
        f"""CASE WHEN NOT usable THEN 'bad_deals'
            WHEN marketing_source = '{DEFAULT_SOURCE}' THEN 'default_deals' END AS kind"""
    )
    kinds = [*(feed.name for feed in FEEDS), "bad_deals", "default_deals"]
    counts = union_by_name([*rejected_dfs, deals]).selectExpr(
        *(f"count_if(kind = '{k}') {k}" for k in kinds)
    )
    gate_results = counts.selectExpr(
        f"inline(array({', '.join(map(_quality_gate_expr, GATED_MODELS))}))"
    )
    return with_columns(
        gate_results, published="rejected_rows + bad_deals = 0 AND NOT default_missing"
    )


def _quality_gate_expr(model: str) -> str:
    dependencies = ancestors(model)
    uses_deals = DEALS.table in dependencies
    return f"""named_struct(
        'model', '{model}',
        'rejected_rows', {" + ".join(feed.name for feed in FEEDS if feed.table in dependencies)},
        'bad_deals', if({uses_deals}, bad_deals, 0),
        'default_missing', {uses_deals} AND default_deals = 0)"""


def _find_blockers(store: Store) -> DataFrame:
    blocker_dfs = [
        list_invalid_values(store.read(feed.rejected_table), feed) for feed in FEEDS
    ]
    files = store.read("current_files").selectExpr(
        "id AS file_id", "dataset", "file_name"
    )
    deals = store.read("current_deals")
    invalid_deals = deals.filter("NOT usable").join(files, "file_id")
    blocker_dfs.append(
        invalid_deals.selectExpr("dataset", "file_name", "'comments' AS column_name")
    )
    if deals.filter(f"usable AND marketing_source = '{DEFAULT_SOURCE}'").isEmpty():
        latest_file_expr = (
            f"coalesce(max_by(file_name, file_id), '{DEALS.name}.csv') AS file_name"
        )
        missing_default_exprs = [
            f"'{DEALS.name}' AS dataset",
            latest_file_expr,
            "'marketing_source' AS column_name",
        ]
        blocker_dfs.append(
            files.filter(f"dataset = '{DEALS.name}'").selectExpr(*missing_default_exprs)
        )
    return aggregate(
        union_by_name(blocker_dfs),
        ["dataset", "file_name", "column_name"],
        bad_values="count(*)",
    )

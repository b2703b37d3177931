"""Refresh, test and publish in one run, so reports never read a model that fails a quality rule."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.channels import DEFAULT_SITES, SiteLists
from footfall.functions.dates import DayRange
from footfall.plans.build import open_model
from footfall.plans.publish import publish_model
from footfall.plans.refresh import refresh_window
from footfall.quality.rules import quality_report
from footfall.sources.warehouse import Warehouse


def release(
    export: DataFrame,
    warehouse: Warehouse,
    output_dir: str,
    days: DayRange | None,
    today: date,
    waived_tests: Collection[str] = (),
    sites: SiteLists = DEFAULT_SITES,
) -> list[str]:
    """Refresh ``days``, if given, run the quality tests, and publish the model if it passes.

    Returns the names of the tests that blocked publication. If there are any, ``output_dir`` is
    left unchanged. Warnings and ``waived_tests`` never block. Every run's results, including
    waived failures, are appended to the warehouse's ``test_results`` table.
    """
    if days:
        model = refresh_window(export, warehouse, days, sites, today)
    else:
        model = open_model(export, warehouse)
    results_table = warehouse["test_results"]
    run_number = 1 + max(map(int, results_table.partitions()), default=0)
    audit_columns = {
        "run": F.lit(run_number),
        "waived": F.col("test").isin(list(waived_tests)),
    }
    results_table.append(
        quality_report(model, export, today).withColumns(audit_columns)
    )

    results = results_table.read_partitions([run_number]).collect()
    if unknown_tests := set(waived_tests).difference(result.test for result in results):
        raise ValueError(
            f"there is no test to waive named {', '.join(sorted(unknown_tests))}"
        )
    blocking_tests = sorted(
        row.test for row in results if row.status == "FAIL" and not row.waived
    )
    if not blocking_tests:
        publish_model(model, output_dir)
    return blocking_tests

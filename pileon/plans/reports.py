"""Reports are written as tables, since they can be as large as the data. Only their row counts are logged."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from pileon.functions.sql import observe_metrics
from pileon.operators.checks import raise_on_violations
from pileon.sources.store import Store

logger = logging.getLogger(__name__)


def write_report(
    store: Store, name: str, df: DataFrame, description: str, *, stop: bool = False
) -> DataFrame:
    """Write `df` to the table `name` and log its row count. With `stop`, a non-empty report fails the job."""
    df, metrics = observe_metrics(df, n="count(*)")
    report = store.replace(name, df)
    summary = f"{metrics.get['n']} {description}"
    if stop:
        raise_on_violations(report, summary)
    logger.info("%s; see the table %s.", summary, name)
    return report

"""Filter and quarantine lines that fail to parse.

The parsers in this package keep every line and add a ``reason`` column, null for valid lines.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.plans.scratch import materialize, observe
from tallyweave.sources.tables import get_overwrite_writer

logger = logging.getLogger(__name__)

_LINEAGE_COLUMNS = ("matrix_name", "file_name", "line_id")


def filter_valid(parsed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid lines. With ``strict``, the first invalid line fails the job."""
    return (_fail_on_reject(parsed_df) if strict else parsed_df).filter(
        F.isnull("reason")
    )


def quarantine(parsed_df: DataFrame, folder: str) -> int:
    """Write the rejected lines with their lineage columns and reason, and return their count."""
    lineage_cols = [name for name in _LINEAGE_COLUMNS if name in parsed_df.columns]
    rejected_df = parsed_df.filter(F.isnotnull("reason")).select(
        *lineage_cols, "line_text", "reason"
    )
    rejected_df, observation = observe(rejected_df, n_lines=F.count("*"))
    get_overwrite_writer(rejected_df, folder).parquet(folder)
    n_rejected = observation.get["n_lines"]
    if n_rejected:
        logger.info("set %d rejected lines aside in %s", n_rejected, folder)
    return n_rejected


def quarantine_rejects(
    parsed_df: DataFrame,
    rejects_folder: str | None,
    strict: bool = False,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the valid lines, and quarantine the rest in ``rejects_folder`` if it is set.

    The rows are materialized, using ``store`` if given, so the text is parsed only once. Only
    rejected rows keep their raw text. With ``strict``, the first invalid line fails the job instead.
    """
    if strict:
        parsed_df = _fail_on_reject(parsed_df)
    if store:
        materialized_df = store(nullify_on_valid_rows(parsed_df, "line_text"))
    else:
        materialized_df = materialize(
            nullify_on_valid_rows(parsed_df, "line_text", "file_name")
        )
    if rejects_folder:
        quarantine(materialized_df, rejects_folder)
    return filter_valid(materialized_df)


def nullify_on_valid_rows(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Set ``columns`` to null on valid rows to reduce storage cost."""
    existing_cols = [name for name in columns if name in parsed_df.columns]
    return parsed_df.withColumns(
        {c: F.when(F.isnotnull("reason"), F.col(c)) for c in existing_cols}
    )


def _fail_on_reject(parsed_df: DataFrame) -> DataFrame:
    # Spark treats input_file_name as nondeterministic, so no filter is pushed down past this check.
    message = F.format_string(
        "rejected line (%s) in %s: %.200s", "reason", F.input_file_name(), "line_text"
    )
    return parsed_df.filter(F.isnull(F.assert_true(F.isnull("reason"), message)))

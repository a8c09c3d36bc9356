"""Load the corpus tables and materialize intermediate results between job steps."""

import os
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession

from tallyweave import folders
from tallyweave.llm.texts import SMALL_BATCH_CONF
from tallyweave.plans.scratch import Saved, owned_by, save
from tallyweave.session import overriding

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality long, toxic long"

_STEP_SPARK_CONF = {
    # Otherwise shuffle files remain until garbage collection and accumulate on disk across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A retried task may receive its rows in a different order and pack them differently. If so,
    # rerun all tasks that consume its output.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
    **SMALL_BATCH_CONF,
}


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<data_dir>/documents.parquet``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        folders.join(data_dir, "documents.parquet")
    )


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<data_dir>/labels.parquet``."""
    return spark.read.schema(LABELS_SCHEMA).parquet(
        folders.join(data_dir, "labels.parquet")
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def save_step(rows: DataFrame, **metrics: Column) -> Saved:
    """Save ``rows`` as a scratch table and have Spark clean up its shuffle files immediately."""
    with overriding(rows.sparkSession, _STEP_SPARK_CONF):
        return save(rows, **metrics)


def save_stage(stage: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Save the result of ``stage(*args)`` and delete its intermediate scratch tables."""
    with ExitStack() as cleanup:
        with owned_by(cleanup):
            result = stage(*args)
        return save_step(result).rows

"""Job stages whose output can be reused after a restart."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyweave import folders

logger = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"


def compute_fingerprint(spark: SparkSession, input_path: str, *options: object) -> str:
    """Hash the input files' paths, sizes and modification times together with the job options."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_path)
    )
    listing_hash = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(repr((listing_hash, options)).encode()).hexdigest()[:24]


def is_finished(spark: SparkSession, folder: str, fingerprint: str) -> bool:
    """Return whether ``folder`` has a completion marker for this input fingerprint."""
    return folders.exists(spark, _marker_path(folder, fingerprint))


def run_stage(
    spark: SparkSession, folder: str, fingerprint: str, write: Callable[[str], object]
) -> None:
    """Call ``write(folder)`` unless the stage has already finished with the same fingerprint.

    The completion marker is written last, so a stage is rerun if it was interrupted or if its
    inputs have changed.
    """
    if is_finished(spark, folder, fingerprint):
        logger.info("reusing the finished stage in %s", folder)
        return
    write(folder)
    folders.touch(spark, _marker_path(folder, fingerprint))


def _marker_path(folder: str, fingerprint: str) -> str:
    return folders.join(folder, f"{FINISHED_MARKER}-{fingerprint}")

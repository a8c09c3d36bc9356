"""Streaming jobs for matrices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.operators.matrices.cells import filter_valid_writes
from tallyweave.streaming.job import AggregateJob


class MatrixSumJob(AggregateJob):
    """Maintains the sum of two matrices from cell writes that may arrive out of order."""

    schema = "i long, j long, v double, last_write_id long"
    key = ("i", "j")

    def __init__(self, spark: SparkSession, folder: str, left: str, right: str) -> None:
        super().__init__(spark, folder)
        self.left = left
        self.right = right

    def changes(self, stream_df: DataFrame) -> DataFrame:
        def get_latest_value(matrix_name: str) -> Column:
            matrix_write_id = F.when(
                F.col("matrix_name") == matrix_name, F.col("write_id")
            )
            return F.zeroifnull(F.max_by("v", matrix_write_id))

        return (
            filter_valid_writes(
                stream_df.filter(F.col("matrix_name").isin(self.left, self.right))
            )
            .groupBy("i", "j")
            .agg(
                (get_latest_value(self.left) + get_latest_value(self.right)).alias("v"),
                F.max("write_id").alias("last_write_id"),
            )
        )

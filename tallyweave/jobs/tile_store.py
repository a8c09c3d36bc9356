"""A persistent block matrix that supports cell-level upserts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave import folders
from tallyweave.functions.tiles import DEFAULT_TILE_SHAPE, TILE_KEY, TileShape, densify
from tallyweave.operators.matrices.cells import (
    add_block_coordinates,
    select_matrix,
    filter_valid_writes,
)
from tallyweave.operators.matrices.tiles import to_sparse_tiles, get_valid_tiles
from tallyweave.plans.batches import split_new_batches_by_id_range
from tallyweave.plans.ordering import get_latest_per_key
from tallyweave.sources.keyed_table import INITIAL_BATCH, KeyedTable
from tallyweave.sources.tables import TILE_SCHEMA, TILE_TABLE_OPTIONS, read_table


class TileStore:
    """Table of dense tiles in which a batch of writes rewrites only the affected tiles.

    Each tile stores the ``write_id`` of every written cell, and the highest id wins, so writes are
    idempotent and may arrive out of order. Batches are committed atomically.
    """

    def __init__(
        self, spark: SparkSession, folder: str, shape: TileShape = DEFAULT_TILE_SHAPE
    ) -> None:
        self.shape = shape
        schema = f"{TILE_SCHEMA}, write_ids array<long>"
        self.table = KeyedTable(
            spark, folder, schema, TILE_KEY, write_options=TILE_TABLE_OPTIONS
        )

    def initialize(self, tiles: DataFrame) -> None:
        """Load the initial tiles, unless the store is already initialized."""
        null_write_ids = F.lit(None).cast("array<long>")
        self.table.upsert(INITIAL_BATCH, tiles.withColumn("write_ids", null_write_ids))

    def apply(self, batch_name: str, writes: DataFrame) -> None:
        """Upsert ``(write_id, i, j, v)`` rows. Missing tiles are initialized to zeros."""
        writes = filter_valid_writes(writes).select("i", "j", "v", "write_id")
        latest_writes = get_latest_per_key(writes, ["i", "j"], ["write_id"])
        updates = to_sparse_tiles(
            latest_writes, self.shape, "write_id", keep_order=True
        ).select(
            *TILE_KEY,
            densify(F.col("entries"), self.shape.size).alias("new_values"),
            densify(F.col("entries"), self.shape.size, None, "write_id").alias(
                "new_ids"
            ),
        )
        affected_keys = (
            add_block_coordinates(writes, self.shape).select(*TILE_KEY).distinct()
        )
        existing_tiles = self.table.read_keys(affected_keys).hint("merge")
        merged = (
            updates.hint("merge")
            .join(existing_tiles, TILE_KEY, "left")
            .select(
                *TILE_KEY,
                F.transform("new_ids", _latest_value).alias("tile_values"),
                F.transform("new_ids", _latest_write_id).alias("write_ids"),
            )
        )
        self.table.upsert(batch_name, merged)

    def catch_up(self, writes: DataFrame, n_batches: int = 3) -> DataFrame:
        """Apply unprocessed writes from a log in evenly split batches, and return the tiles."""
        for batch in split_new_batches_by_id_range(
            writes, "write_id", self.table.batches(), n_batches
        ):
            self.apply(*batch)
        return self.read()

    def read(self) -> DataFrame:
        """Return the current tiles."""
        return self.table.read().drop("write_ids")


def run_writes(
    spark: SparkSession,
    tiles_path: str,
    writes_path: str,
    name: str,
    store_folder: str,
    shape: TileShape = DEFAULT_TILE_SHAPE,
) -> DataFrame:
    """Merge a log of cell writes into a stored block matrix initialized from the given tiles."""
    folders.require_disjoint_paths(spark, tiles_path, writes_path, store_folder)
    store = TileStore(spark, store_folder, shape)
    tiles = select_matrix(read_table(spark, tiles_path, "matrix_tiles"), name)
    store.initialize(get_valid_tiles(tiles, shape))
    return store.catch_up(
        select_matrix(read_table(spark, writes_path, "matrix_cells"), name)
    )


def _latest_write_id(new_id: Column, pos: Column) -> Column:
    return F.greatest(new_id, F.get("write_ids", pos))


def _latest_value(new_id: Column, pos: Column) -> Column:
    new_value = F.when(
        new_id == _latest_write_id(new_id, pos), F.get("new_values", pos)
    )
    return F.coalesce(new_value, F.get("tile_values", pos), F.lit(0.0))

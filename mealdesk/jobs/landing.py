"""Land the raw sources partitioned by day, so that runs can use partition pruning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod

from mealdesk.operators.joins import union_all
from mealdesk.sources.day_table import DayPartitionedTable
from mealdesk.sources.days import REPORTING_PERIOD, DayRange
from mealdesk.sources.files import SharedPath
from mealdesk.sources.schemas import SOURCE_SCHEMAS
from mealdesk.sources.tables import Sources, table_path
from mealdesk.sources.workspace import new_scratch_path

_COUNTED_SOURCES = ["chat_history", "order_history", "bot_events", "order_tags"]

# Each write task sorts its rows by day. Writing a subset of days per pass keeps the sort in memory.
_UNSHUFFLED_PASSES = 3


def land_sources(sources: Sources, output_dir: str, rebalance: bool = True) -> None:
    """Write the sources unchanged to a new ``output_dir`` that ``Sources.read`` can load.

    Sources with a ``dt`` column are partitioned by it. With ``rebalance=False`` there is no shuffle,
    and each day partition gets one file per task that reads its rows.
    """
    num_passes = 1 if rebalance else _UNSHUFFLED_PASSES
    spark = sources.chat_history.sparkSession
    if SharedPath(spark, output_dir).children():
        raise FileExistsError(f"{output_dir} isn't empty")
    for name, df in vars(sources).items():
        path = table_path(output_dir, name)
        if "dt" in df.columns:
            table = DayPartitionedTable(spark, path, SOURCE_SCHEMAS[name], rebalance)
            for pass_index in range(num_passes):
                table.write(
                    df.filter(pmod(F.hash("dt"), lit(num_passes)) == pass_index)
                )
        else:
            df.write.parquet(path)


def _get_row_partitions(sources: Sources, in_run: bool) -> DataFrame:
    """Return the ``source`` and ``dt`` of every row, tagged with ``in_run``."""
    source_dfs = (
        getattr(sources, name).withColumn("source", lit(name))
        for name in _COUNTED_SOURCES
    )
    return union_all(source_dfs).select("source", "dt", lit(in_run).alias("in_run"))


def land_source_partitions(
    spark: SparkSession,
    data_dir: str,
    run_date: str = REPORTING_PERIOD.end,
    num_days: int = 2,
) -> DataFrame:
    """Land the sources, then count the rows stored and the rows a run reads, per source and day."""
    landing_dir = new_scratch_path(spark, "landing")
    land_sources(Sources.read(spark, data_dir), landing_dir)
    stored_sources = Sources.read(spark, landing_dir)
    run_sources = stored_sources.for_run(DayRange.ending(run_date, num_days))
    return (
        union_all(
            [
                _get_row_partitions(stored_sources, in_run=False),
                _get_row_partitions(run_sources, in_run=True),
            ]
        )
        .groupBy("source", "dt")
        .agg(
            count_if(~col("in_run")).alias("stored_rows"),
            count_if("in_run").alias("run_rows"),
        )
    )

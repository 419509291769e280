"""Table maintenance jobs: small-file compaction and CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit

from feedweir.cluster import materialize, write_aside
from feedweir.files import FileSystem
from feedweir.operators.records import union_labelled
from feedweir.plans import feeds, tables
from feedweir.plans.feeds import MESSAGE_ID
from feedweir.sources import landed
from feedweir.sources.csv_files import read_csv, write_csv
from feedweir.streaming.ingest import start_ingest
from feedweir.streaming.runner import StreamSettings
from feedweir.workspace import Workspace


def compact_sales_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest sales in several micro-batches, then compact the table's files by offset range.

    Each micro-batch adds files, which slows down reads over time. The result contains the table's
    file count, row count and content checksum ``before`` and ``after`` compaction.
    """
    workspace = Workspace(spark, output_dir)
    store = workspace.store
    table_name = tables.SALES.name
    topic = workspace.replay(data_dir, feeds.SALES)
    settings = StreamSettings(workspace.checkpoints)
    start_ingest(feeds.SALES, topic, store, settings).awaitTermination()

    def get_table_stats() -> DataFrame:
        return store.read(table_name).selectExpr(
            "count(DISTINCT _metadata.file_path) AS files",
            "count(*) AS stored_rows",
            "bit_xor(xxhash64(*)) AS checksum",
        )

    if not store.exists(table_name):
        # Querying file metadata requires at least one file, even an empty one.
        store.replace(table_name, store.read(table_name))
    before_df = materialize(get_table_stats())
    store.compact(table_name, *MESSAGE_ID)
    return union_labelled("state", {"before": before_df, "after": get_table_stats()})


def export_yearly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export sales messages as CSV with a header, partitioned by sale year, and read them back.

    The files use the sales publisher's input format, so they can seed another topic. That format
    does not support line breaks in values. Rows containing one are written to the
    ``unexported_sales`` table instead and returned with ``exported`` set to false.
    """
    workspace = Workspace(spark, output_dir)
    fields = feeds.SALES.field_names
    sales_df = write_aside(
        landed.messages(spark, data_dir, feeds.SALES).select(*fields)
    )
    has_line_break = concat_ws("", *fields).rlike("[\r\n]")
    export_dir = f"{workspace.root}/yearly_sales"
    year = coalesce(F.year("sale_date").cast("string"), lit("unknown"))
    write_csv(
        sales_df.filter(~has_line_break).withColumn("year", year), export_dir, "year"
    )

    unexported_df = workspace.save(
        "unexported_sales", sales_df.filter(has_line_break)
    ).withColumn("exported", lit(False))
    if not any(
        name.startswith("year=")
        for name in FileSystem(spark, export_dir).names(export_dir)
    ):
        return unexported_df
    return unexported_df.union(
        read_csv(spark, [export_dir], feeds.SALES).select(*fields, lit(True))
    )

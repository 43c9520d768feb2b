"""Running totals per seller, with sales deduplicated regardless of how late duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import sellers
from tillstream.operators.versions import get_initial_state
from tillstream.sources.sinks import SEED_BATCH, MergeOnReadTable, KeyedTable
from tillstream.streaming.job import TableJob


class _SalesJob(TableJob):
    """Base class for jobs that deduplicate sales against a ``ledger`` of processed sales.

    A duplicate has the same ``batch_id`` as its original, so a micro-batch reads only the matching
    source batches of the ledger. Streaming deduplication would keep every sale id in executor state
    indefinitely. The totals are merged on read, so no batch has to scan all sellers.
    """

    source = "seller_sales"
    layout = 2
    totals: MergeOnReadTable

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = KeyedTable(
            spark,
            f"{folder}/ledger",
            "sale_id bigint, batch_id bigint, seller string, total_price decimal(18,2)",
            keys=["sale_id"],
            period="batch_id",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("sale_id", "batch_id", "seller", "total_price")

    def result(self) -> DataFrame:
        return self.totals.rows()

    def _new_sales(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        self.ledger.insert_new(batch_no, sellers.deduplicate_sales(batch_df))
        return self.ledger.read(since=batch_no)


class SellerTotals(_SalesJob):
    """Maintain each seller's sales total and sale count in ``totals``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = MergeOnReadTable(
            spark,
            f"{folder}/totals",
            "seller string, total_price decimal(28,2), sale_count bigint",
            keys=["seller"],
            measures={"total_price": F.sum, "sale_count": F.sum},
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self.totals.write(
            batch_no, sellers.seller_totals(self._new_sales(batch_df, batch_no))
        )


class ResumedSellerTotals(_SalesJob):
    """Resume from the seller totals in the versioned store ``writes``, replaying the feed.

    A sale is skipped if its seller's initial total already includes its source batch. The check
    always uses the initial state, so sales may arrive out of order.
    """

    def __init__(self, spark: SparkSession, folder: str, writes: DataFrame):
        super().__init__(spark, folder)
        self.totals = MergeOnReadTable(
            spark,
            f"{folder}/totals",
            "seller string, total_price decimal(28,2), applied_sales bigint, "
            "skipped_sales bigint, last_batch_id bigint",
            keys=["seller"],
            measures={
                "total_price": F.sum,
                "applied_sales": F.sum,
                "skipped_sales": F.sum,
                "last_batch_id": F.max,
            },
        )
        self.writes = writes

    def _seed(self) -> None:
        initial_totals_df = get_initial_state(
            self.writes, sellers.SELLER_TOTAL, "seller"
        ).select(
            "seller",
            F.col("amount").alias("total_price"),
            F.lit(0).alias("applied_sales"),
            F.lit(0).alias("skipped_sales"),
            F.col("batch_id").alias("last_batch_id"),
        )
        self.totals.write(
            SEED_BATCH, initial_totals_df.sortWithinPartitions("last_batch_id")
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        sales_df = self._new_sales(batch_df, batch_no)
        # Only initial totals that overlap this batch can cause a sale to be skipped. Once the feed
        # has moved past them, the filter matches no rows.
        min_batch_id = F.lit(sales_df.agg(F.min("batch_id")).first()[0])
        initial_totals_df = self.totals.read(before=0).filter(
            F.col("last_batch_id") >= min_batch_id
        )
        self.totals.write(
            batch_no, sellers.compute_incremental_totals(sales_df, initial_totals_df)
        )

"""Reports on write amplification and corruption in backlogs stored as packed lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, size, try_divide

from sluice.functions import packing
from sluice.functions.payloads import byte_size


def write_amplification(changelog: DataFrame) -> DataFrame:
    """Compare bytes written by full-list rewrites with peak list size, per shard and account."""
    packed = col("packed")
    write_sizes = changelog.select(
        "shard",
        "seq",
        "account",
        packed.isNull().alias("deleted"),
        byte_size(packed).alias("size"),
    )
    return (
        write_sizes.distinct()
        .groupBy("shard", "account")
        .agg(
            count_if(~col("deleted")).alias("writes"),
            count_if("deleted").alias("deletes"),
            F.sum("size").alias("written_bytes"),
            F.max("size").alias("peak_bytes"),
            max_by("size", "seq").alias("live_bytes"),
        )
        .withColumn("amplification", try_divide("written_bytes", "peak_bytes"))
    )


def find_packing_corruption(dumps: DataFrame) -> DataFrame:
    """Find the lists that are altered by a pack/unpack round trip."""
    before, after = col("before"), col("after")
    return (
        dumps.withColumn("before", packing.non_null_items(col("payloads")))
        .withColumn("packed", packing.pack(before))
        .withColumn("after", packing.unpack(col("packed")))
        .where(before != after)
        .select(
            "entry_id",
            "account",
            size(before).cast("bigint").alias("items_before"),
            size(after).cast("bigint").alias("items_after"),
            packing.first_mismatch_position(before, after).alias("first_changed"),
        )
    )

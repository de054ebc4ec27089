"""Pipeline of validation, resend deduplication and gating; each stage reads the previous output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sluice.jobs.logs import suppress_resends, validate_log
from sluice.operators.control import GATE_KEY
from sluice.operators.gate import status
from sluice.sources.logs import read_transactions
from sluice.sources.tables import load
from sluice.streaming.gate import GateJob
from sluice.streaming.job import Locations


def screen_and_relay(
    spark: SparkSession,
    input: str,
    control: str,
    output: str,
    state: str,
    flag_key: str = GATE_KEY,
    max_rows: int = 1_000_000_000,
    min_batches: int = 1,
) -> DataFrame:
    """Quarantine invalid records, remove resends and run the gate on the rest.

    Writes the ``quarantine``, ``clean``, ``resends``, ``cleaned`` and ``released`` tables to the
    output folder and returns each record's outcome in the ``fate`` column. The gate processes the
    cleaned log in at least ``min_batches`` batches of up to roughly ``max_rows`` rows each. The
    job is idempotent for the same input.
    """
    validate_log(spark, input, output)
    resends = suppress_resends(spark, f"{output}/clean", output)
    cleaned_path = f"{output}/cleaned"
    locations = Locations(
        input=cleaned_path, control=control, output=f"{output}/released", state=state
    )
    rows_per_batch = -(-read_transactions(spark, cleaned_path).count() // min_batches)
    gate = GateJob(spark, locations, flag_key=flag_key).catch_up(
        max_rows=min(max_rows, rows_per_batch)
    )

    record_cols = ["shard", "seq", "account"]
    outcomes = [
        load(spark, f"{output}/quarantine").select(
            *record_cols, lit("quarantined").alias("fate")
        ),
        resends.select(*record_cols, lit("resend").alias("fate")),
        gate.backlog.read().select(*record_cols, lit("pending").alias("fate")),
        gate.output.read().select(*record_cols, status().alias("fate"), "release_seq"),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), outcomes
    )

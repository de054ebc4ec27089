"""The backlog of buffered records and the incremental gate that maintains it across batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, max_by, min_by, pmod
from pyspark.sql.types import StructType

from sluice.operators.gate import ReleasePolicy, assign_releases, order_drains
from sluice.plans.joins import broadcast_if_small, join_matching
from sluice.sources.files import Folder
from sluice.sources.tables import StagedWrite, Table
from sluice.state.folder import StateFolder

# Names of the backlog's two tables.
RECORDS = "records"
INDEX = "index"

_NUM_BUCKETS = 1024

_DECISION_SCHEMA = "closed boolean, is_trigger boolean, is_alone boolean, release_seq bigint, release_ts timestamp"

# Encode and decode the decision flags as a partition value, keeping them out of the data files.
_PARTITION_EXPR = """CASE WHEN is_alone THEN 'alone' WHEN is_trigger THEN 'trigger'
    WHEN closed THEN 'closed' ELSE 'open' END"""
_PARTITION_FLAG_EXPRS = (
    "part = 'alone' AS is_alone",
    "part IN ('alone', 'trigger') AS is_trigger",
    "part = 'closed' AS closed",
)


class Backlog:
    """A record buffer with no size limit or TTL, drained per ``scope``.

    Each record is written once, in the batch that buffers it, sorted by its scope's hash
    ``bucket``. An index tracks the active batches for each scope: buffering appends a +1 entry and
    draining appends a -1 retraction. A batch therefore writes only its changes and reads only what
    it releases, regardless of how long an outage lasts.
    """

    def __init__(self, state: StateFolder, schema: str, scope: Sequence[str]):
        self._scope = list(scope)
        self._entry = [*scope, "held_in"]
        self._records = state.table(RECORDS, f"{schema}, bucket int")
        scope_schema = StructType([self._records.schema[name] for name in scope])
        self._index = state.table(
            INDEX, scope_schema.add("held_in", "long").add("sign", "long")
        )

    def read(self) -> DataFrame:
        """Return all currently buffered records."""
        return self._listed_in(self._standing(self._index.read()))

    def turn_over(self, held_df: DataFrame, drains: DataFrame, batch: int) -> DataFrame:
        """Drain the scopes in ``drains`` (one row per scope), then buffer ``held_df``.

        Returns the released records, joined with their matching row in ``drains``.
        """
        bucketed_df = held_df.withColumn("bucket", self._bucket()).sortWithinPartitions(
            "bucket"
        )
        scopes = (
            self._records.append(bucketed_df, batch).select(*self._scope).distinct()
        )
        new_entries = scopes.withColumns({"held_in": lit(batch), "sign": lit(1)})
        index = self._index.read(before=batch)
        if not self._index.live_batches(before=batch):
            self._index.replace(new_entries, batch)
            return join_matching(self._stored([]), drains, self._scope, "inner").drop(
                "held_in"
            )

        drains = broadcast_if_small(drains)
        drained_entries = broadcast_if_small(
            self._standing(join_matching(index, drains, self._scope, "semi"))
        )
        changes = new_entries.unionByName(drained_entries.withColumn("sign", lit(-1)))
        if self._index.is_worth_rewriting(changes, batch):
            referenced_ids = get_referenced_batches(self._standing(index))
            self._index.replace(self._standing(index.unionByName(changes)), batch)
            self._records.discard_own(keep=[*referenced_ids, batch])
        else:
            self._index.append(changes, batch)
        return join_matching(
            self._listed_in(drained_entries), drains, self._scope, "inner"
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(*self._scope), lit(_NUM_BUCKETS))

    def _standing(self, entries: DataFrame) -> DataFrame:
        return (
            entries.groupBy(*self._entry)
            .agg(F.sum("sign").alias("sign"))
            .where("sign > 0")
        )

    def _listed_in(self, entries: DataFrame) -> DataFrame:
        locations = entries.agg(
            collect_set("held_in"), collect_set(self._bucket())
        ).first()
        keys_df = broadcast_if_small(entries.select(*self._entry))
        return join_matching(
            self._stored(*locations), keys_df, self._entry, "semi"
        ).drop("held_in")

    def _stored(self, batch_ids: list[int], buckets: Sequence[int] = ()) -> DataFrame:
        df = self._records.read_batches(batch_ids).withColumnRenamed("batch", "held_in")
        if 0 < len(buckets) < _NUM_BUCKETS // 2:
            df = df.where(f"bucket IN ({', '.join(map(str, buckets))})")
        return df.drop("bucket")


def get_referenced_batches(entries: DataFrame) -> list[int]:
    """Return the distinct batch IDs referenced by the given backlog index entries."""
    return [row.held_in for row in entries.select("held_in").distinct().collect()]


class IncrementalGate:
    """A gate that processes records incrementally, with results independent of batch boundaries.

    ``schema`` is the record schema and must include ``shard``, ``seq``, ``ts`` and ``account``.
    """

    def __init__(self, state: StateFolder, schema: str, policy: ReleasePolicy):
        # State is tied to one policy, since another would misread the backlog and never drain it.
        state_dir = Folder(state.spark, state.path)
        policy_subdir = f"policy={policy.name}"
        if state_dir.glob("policy=*") and not (state_dir / policy_subdir).exists():
            raise ValueError(
                f"the state in {state.path} is not that of the {policy.name} policy"
            )
        state = state / policy_subdir
        self.policy = policy
        self._columns = StructType.fromDDL(schema).names
        self.backlog = Backlog(state / "backlog", schema, policy.scope)
        self._decisions = state.work_table("decisions", f"{schema}, {_DECISION_SCHEMA}")
        self._tails = state.table(
            "tails", "shard bigint, last_seq bigint, last_closed boolean"
        )

    def tails(self, batch: int) -> DataFrame:
        """Return each shard's last ``seq`` and closed flag before the batch (edge policies only)."""
        return self._tails.read(before=batch)

    def decisions(self, batch: int) -> DataFrame:
        """Return the current batch's records, with ``release_seq`` set on those it released."""
        return self._decisions.read_batches([batch]).drop(
            "batch", "closed", "is_trigger"
        )

    def advance(
        self, records: DataFrame, batch: int, source: DataFrame | None = None
    ) -> DataFrame:
        """Process each shard's next records and return all released records with their trigger."""
        decisions = self._decisions.append(self._assign(records, batch, source), batch)
        drained_df = self._turn_over(decisions, batch)
        released_df = self.decisions(batch).where("release_seq IS NOT NULL")
        return released_df.unionByName(drained_df.withColumn("is_alone", lit(False)))

    def relay(
        self,
        records: DataFrame,
        batch: int,
        source: DataFrame,
        output: Table,
        out_ts: Column,
    ) -> None:
        """Like ``advance``, but append the results to ``output`` with ``emit_pos`` and ``out_ts``.

        Most records pass straight through and are written only once, in their final form.
        """
        if output.has(batch):
            return
        columns = [*self._columns, "release_seq", "release_ts"]
        assigned_df = self._assign(records, batch, source).select(
            *columns,
            lit(1).cast("bigint").alias("emit_pos"),
            out_ts.alias("out_ts"),
            expr(_PARTITION_EXPR).alias("part"),
        )
        with StagedWrite(assigned_df, output.path) as staged:
            decisions = staged.read().selectExpr("*", *_PARTITION_FLAG_EXPRS)
            drained_df = self._turn_over(decisions, batch)
            released_df = decisions.where(
                "NOT is_alone AND release_seq IS NOT NULL"
            ).select(*columns)
            ordered_df = order_drains(released_df.unionByName(drained_df), self.policy)
            staged.add("alone", ordered_df.withColumn("out_ts", out_ts))
            output.adopt(staged.folder("alone"), batch)

    def _assign(
        self, records: DataFrame, batch: int, source: DataFrame | None
    ) -> DataFrame:
        if not self._tails.live_batches(before=batch):
            return assign_releases(records, self.policy, source)
        joined_df = records.join(broadcast_if_small(self.tails(batch)), "shard", "left")
        return assign_releases(joined_df, self.policy, source, col("last_closed"))

    def _turn_over(self, decisions: DataFrame, batch: int) -> DataFrame:
        """Persist the batch's state and return the records it releases from earlier batches."""
        if self.policy.edges_only:
            tails = self.tails(batch).union(decisions.select("shard", "seq", "closed"))
            agg_exprs = F.max("last_seq"), max_by("last_closed", "last_seq")
            self._tails.replace(
                tails.groupBy("shard").agg(*agg_exprs).toDF(*tails.columns), batch
            )
        first_triggers = (
            decisions.where("is_trigger")
            .groupBy(*self.policy.scope)
            .agg(
                F.min("seq").alias("release_seq"),
                min_by("ts", "seq").alias("release_ts"),
            )
        )
        held_df = decisions.where("NOT is_alone AND release_seq IS NULL")
        return self.backlog.turn_over(held_df, first_triggers, batch)

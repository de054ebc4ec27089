"""Hold and release records according to a release policy.

The gate behaves like a state machine but can be computed without sequential state: each record is
released by the next *trigger* in its scope, and the policy defines which records are triggers.
This reduces to a look-ahead in arrival order followed by a ranking within each release, both of
which can be parallelized across any number of tasks.

These functions expect ``shard``, ``seq``, ``ts``, ``account`` and ``closed`` columns and pass other
columns through. ``source`` is the stored log the records come from; see ``order_within_groups``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from sluice.functions.flags import MatchRule, contains
from sluice.operators.control import Control
from sluice.operators.joins import keyed_asof_join
from sluice.operators.records import parse_envelopes
from sluice.operators.sequencing import end_positions, filter_unread
from sluice.plans.ordered import Ordered, order_within_groups
from sluice.plans.scans import Scan, following, position, previous, upcoming
from sluice.plans.scratch import materialize


@dataclass(frozen=True)
class ReleasePolicy:
    """The trigger condition, scope and output order of a release."""

    name: str
    scope: tuple[str, ...] = ("shard",)
    edges_only: bool = False
    trigger_waits: bool = False
    trigger_last: bool = False

    def is_trigger(self) -> Column:
        """Return a predicate matching open records, or only falling edges if ``edges_only``."""
        return is_falling_edge() if self.edges_only else ~col("closed")

    def from_trigger(self, value: Column) -> Scan:
        """Build a scan that looks up ``value`` on the trigger that releases each record."""
        look_ahead = following if self.trigger_waits else upcoming
        return look_ahead(when(self.is_trigger(), value))


LEVEL = ReleasePolicy("level", trigger_last=True)
APPEND_ALL = ReleasePolicy("append_all")
PER_KEY = ReleasePolicy("per_key", scope=("shard", "account"))
EDGE_PASS = ReleasePolicy("edge_pass", edges_only=True, trigger_last=True)
EDGE_HOLD = ReleasePolicy("edge_hold", edges_only=True, trigger_waits=True)

POLICIES = {
    policy.name: policy for policy in (LEVEL, APPEND_ALL, PER_KEY, EDGE_PASS, EDGE_HOLD)
}


def is_falling_edge() -> Column:
    """Check whether a record is open and either starts its shard or follows a closed record."""
    return ~col("closed") & coalesce("was_closed", lit(True))


def status(release_seq_col: str = "release_seq") -> Column:
    """Classify a record as ``direct`` (self-released), ``replayed`` or ``pending`` (still held)."""
    return (
        when(col(release_seq_col).isNull(), "pending")
        .when(col(release_seq_col) == col("seq"), "direct")
        .otherwise("replayed")
    )


def order_by_arrival(
    records: DataFrame, source: DataFrame | None, scope: tuple[str, ...] = ("shard",)
) -> Ordered:
    """Deduplicate records and order them by ``seq`` within each scope."""
    return order_within_groups(records, scope, ["seq"], source).distinct()


def assign_releases(
    records: DataFrame,
    policy: ReleasePolicy = LEVEL,
    source: DataFrame | None = None,
    initially_closed: Column | None = None,
) -> DataFrame:
    """Add the trigger's ``release_seq`` and ``release_ts``, plus ``is_trigger`` and ``is_alone``.

    Records are deduplicated. When continuing from an earlier batch, ``initially_closed``
    indicates whether the shard's last record before this batch was closed.
    """
    ordered = order_by_arrival(records, source, policy.scope)
    if policy.edges_only:
        ordered = ordered.scan(
            was_closed=previous(col("closed"), default=initially_closed)
        )
    is_trigger = policy.is_trigger()
    ordered = ordered.scan(
        release_seq=policy.from_trigger(col("seq")),
        release_ts=policy.from_trigger(col("ts")),
        was_trigger=previous(is_trigger, default=lit(False)),
    )
    is_singleton = is_trigger & col("was_trigger") & lit(not policy.trigger_waits)
    assigned = ordered.rows.withColumns(
        {"is_trigger": is_trigger, "is_alone": is_singleton}
    )
    return assigned.drop("was_closed", "was_trigger")


def order_releases(assigned: DataFrame, policy: ReleasePolicy = LEVEL) -> DataFrame:
    """Add ``emit_pos``, the rank within a release by account (byte order), then by arrival.

    Most records form single-record releases and skip the shuffle. ``assigned`` is read several
    times, so it should be materialized.
    """
    is_released = col("release_seq").isNotNull()
    needs_ranking = is_released & ~col("is_alone")
    passthrough = assigned.where(~needs_ranking).withColumn(
        "emit_pos", when(is_released, 1)
    )
    return order_drains(assigned.where(needs_ranking), policy, assigned).unionByName(
        passthrough
    )


def order_drains(
    released: DataFrame, policy: ReleasePolicy, source: DataFrame | None = None
) -> DataFrame:
    """Add ``emit_pos`` to ``released``, which must contain complete releases."""
    sorts_last = lit(policy.trigger_last) & (col("seq") == col("release_seq"))
    ordered = order_within_groups(
        released.withColumn("_goes_last", sorts_last),
        by=["shard", "release_seq"],
        on=["_goes_last", "account", "seq"],
        source=source,
    )
    return ordered.scan(emit_pos=position()).rows.drop("_goes_last")


def hold_and_release(
    records: DataFrame, policy: ReleasePolicy = LEVEL, source: DataFrame | None = None
) -> DataFrame:
    """Run the gate and return distinct records with their ``status``, trigger and ``emit_pos``."""
    ranked = order_releases(
        materialize(assign_releases(records, policy, source)), policy
    )
    return ranked.withColumn("status", status()).drop("is_trigger", "is_alone")


def get_pending_records(records: DataFrame) -> DataFrame:
    """Return records still held by the level policy: those after their shard's last open record."""
    released_positions = end_positions(records.where(~col("closed")))
    pending = filter_unread(records, released_positions).select(
        "shard", "seq", "ts", "account", "payload"
    )
    return pending.distinct()


def gate_envelopes(
    log: DataFrame, policy: ReleasePolicy = LEVEL, rule: MatchRule = contains
) -> DataFrame:
    """Run the gate using the flag in each record's ``flag::payload`` envelope."""
    records = parse_envelopes(log).withColumn("closed", rule(col("flag")))
    return hold_and_release(records, policy, log)


def gate_by_account(
    transactions: DataFrame, control: Control, account_flags: DataFrame
) -> DataFrame:
    """Hold records while the global or account-level flag is closed, and release them per account.

    Adds ``closed_by`` (``gate``, ``account``, ``both`` or null) to the usual release columns.
    """
    account_updates = account_flags.where(col("account").isNotNull()).select(
        "shard",
        "account",
        "ts",
        "seq",
        control.rule(col("flag")).alias("account_closed"),
    )
    records = control.admit(transactions).select(
        "shard", "seq", "ts", "account", "closed"
    )
    gate_closed = col("closed")
    account_closed = coalesce("account_closed", lit(False))
    closed_by = (
        when(gate_closed & account_closed, "both")
        .when(gate_closed, "gate")
        .when(account_closed, "account")
    )
    flagged = keyed_asof_join(
        records, account_updates, PER_KEY.scope, source=transactions
    ).withColumns({"closed_by": closed_by, "closed": gate_closed | account_closed})
    return assign_releases(flagged.drop("account_closed"), PER_KEY, transactions)

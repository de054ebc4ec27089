"""Derive current flags, point-in-time flags and outage intervals from control logs."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from sluice.functions import flags
from sluice.operators.joins import asof_join, compact
from sluice.operators.records import drop_null_payloads
from sluice.plans.joins import salted_join
from sluice.plans.ordered import order_within_groups
from sluice.plans.scans import following, previous, running_max

GATE_KEY = "gate"


@dataclass(frozen=True)
class Control:
    """The global flag, defined by one key's updates in a control log and a match rule."""

    log: DataFrame
    key: str = GATE_KEY
    rule: flags.MatchRule = flags.contains

    @property
    def updates(self) -> DataFrame:
        return self.log.where(col("flag_key") == self.key)

    def current_flag(self) -> str | None:
        """Return the last published flag regardless of ``ts``, or None if unset or deleted."""
        return self.updates.agg(max_by("flag", "seq")).first()[0]

    def ends_closed(self) -> bool:
        """Return whether the gate is closed after the last update in event-time order."""
        last_flag = max_by("flag", struct("ts", "seq"))
        return self.updates.agg(self.rule(last_flag)).first()[0]

    def attach(
        self, records: DataFrame, at: str = "ts", source: DataFrame | None = None
    ) -> DataFrame:
        """Add ``flag``, ``flag_seq``, ``flag_ts`` and ``closed`` as of the ``at`` column."""
        updates = self.updates.select(
            "ts",
            "seq",
            "flag",
            col("seq").alias("flag_seq"),
            col("ts").alias("flag_ts"),
        )
        flagged = asof_join(records, updates, at=at, source=source)
        return flagged.withColumn("closed", self.rule(col("flag")))

    def admit(self, transactions: DataFrame) -> DataFrame:
        """Drop null payloads from a stored log and add ``flag`` and ``closed`` as of ``ts``."""
        updates = self.updates.select("ts", "seq", "flag")
        flagged = asof_join(
            drop_null_payloads(transactions), updates, source=transactions
        )
        return flagged.withColumn("closed", self.rule(col("flag")))

    def admit_now(self, transactions: DataFrame) -> DataFrame:
        """Like ``admit``, but apply the last published flag to all records."""
        flag = lit(self.current_flag()).cast("string")
        return drop_null_payloads(transactions).withColumns(
            {"flag": flag, "closed": self.rule(flag)}
        )

    def switches(self) -> DataFrame:
        """Return the gate's state transitions, each with its ``ts`` and new ``closed`` state.

        The gate is initially open. ``until`` is the time of the next transition. When updates share
        a ``ts``, only the one with the highest ``seq`` applies.
        """
        ts, closed = col("ts"), col("closed")
        states = self.updates.groupBy("flag_key", "ts").agg(
            max_by(self.rule(col("flag")), "seq").alias("closed")
        )
        timeline = order_within_groups(states, ["flag_key"], ["ts"], self.log).scan(
            was_closed=previous(closed),
            next_open=following(when(~closed, ts)),
            next_closed=following(when(closed, ts)),
        )
        until = when(closed, col("next_open")).otherwise(col("next_closed"))
        transitions = timeline.rows.where(closed != coalesce("was_closed", lit(False)))
        return transitions.select("ts", "closed", until.alias("until"))

    def outages(self) -> DataFrame:
        """Return each continuous gate closure. ``outage_end`` is exclusive, or null if ongoing."""
        return (
            self.switches()
            .where("closed")
            .select(col("ts").alias("outage_start"), col("until").alias("outage_end"))
        )

    def as_received(self) -> "Control":
        """Return a copy in which late updates take effect on arrival, as for a live consumer."""
        return replace(self, log=self._clocked(self.log).withColumn("ts", col("clock")))

    def without_late_updates(self) -> "Control":
        """Return a copy that excludes updates published after one with a later ``ts``."""
        return replace(
            self, log=self._clocked(self.updates).where(col("ts") == col("clock"))
        )

    def _clocked(self, df: DataFrame) -> DataFrame:
        return (
            order_within_groups(df, [], ["seq"], self.log)
            .scan(clock=running_max(col("ts")))
            .rows
        )


def with_outage(records: DataFrame, outages: DataFrame, source: DataFrame) -> DataFrame:
    """Add the bounds of the outage containing each record's ``ts``, or nulls if there is none."""
    starts = outages.withColumns({"ts": col("outage_start"), "seq": lit(0)})
    in_outage = col("outage_end").isNull() | (col("ts") < col("outage_end"))
    bounds = {name: when(in_outage, col(name)) for name in outages.columns}
    return asof_join(records, starts, source=source).withColumns(bounds)


def with_current_flags(
    transactions: DataFrame, control: Control, account_flags: DataFrame
) -> DataFrame:
    """Drop records with null payloads and add the current ``gate_flag`` and ``account_flag``."""
    keys = ["shard", "account"]
    current = compact(account_flags, keys, "flag").select(
        *keys, col("flag").alias("account_flag")
    )
    gate_flag = lit(control.current_flag()).cast("string")
    records = drop_null_payloads(transactions).withColumn("gate_flag", gate_flag)
    return salted_join(records, current, keys, "left", transactions)


def flag_periods(account_flags: DataFrame) -> DataFrame:
    """Convert account flag updates to validity intervals, from ``ts`` to the key's next update."""
    flag = flags.coalesce_inactive(col("flag"))
    updates = account_flags.where(col("account").isNotNull())
    timeline = (
        order_within_groups(updates, ["shard", "account"], ["ts", "seq"], account_flags)
        .distinct()
        .scan(flag_before=previous(flag), valid_to=following(col("ts")))
    )
    return timeline.rows.select(
        "shard",
        "seq",
        "account",
        flag.alias("flag"),
        flags.coalesce_inactive(col("flag_before")).alias("previous_flag"),
        col("ts").alias("valid_from"),
        "valid_to",
    )

"""Small random logs covering the edge cases their schemas allow. All data is synthetic.

The data is skewed: a third of the rows share one shard and account, many share one payload, and
one record is heavily duplicated. Timestamps include ties, late arrivals and microseconds; ``seq``
can be negative, sparse or very large.
"""

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

from sluice.queries.inputs import FIRST_CUTOFF, LOG_SCHEMAS, SECOND_CUTOFF
from tests.support import write_log

FIRST_SEQS = {0: 0, 1: -300_000, 7: 2**40 - 100_000, 2**33: 5}
ACCOUNTS = [
    "account-2",
    "account-10",
    "account-3",
    "ACCOUNT-2",
    " account-2",
    "",
    None,
    "😀",
    "ｚ",
]
EDGE_CASE_FLAGS = [None, "", "active", "inactive", "NOT_INACTIVE", "A::B", "actıve"]
FLAGS = ["ACTIVE", "INACTIVE"] * 5 + EDGE_CASE_FLAGS
EDGE_CASE_AMOUNTS = ['{"amount":"1.5"}', '{"amount":"0.00"}']
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "a;;b",
    ";",
    "x;",
    "a::b",
    "straße",
    *EDGE_CASE_AMOUNTS,
]
INVALID_UTF8 = [b"\xff\xfe", b"a\xe2\x82", b"\xed\xa0\x80", b"\xc0\xaf"]
EDGE_CASE_BYTES = [None, b"", b"\xef\xbb\xbfa", b"\x00", *INVALID_UTF8]


def write_dataset(logs: dict[str, list[dict]], data_dir: Path) -> str:
    """Write the logs to a data directory; any log not provided is written empty."""
    for name, schema in LOG_SCHEMAS.items():
        write_log(logs.get(name, []), schema, data_dir / f"{name}.parquet")
    return str(data_dir)


class EdgeCaseGenerator:
    """Generate logs deterministically from a seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def logs(self, size: int) -> dict[str, list[dict]]:
        """Generate every log in a dataset; the longest has about ``size`` records."""
        choice = self._random.choice
        transactions = self.transactions(size)
        return {
            "txn_log": transactions,
            "flag_log": self.control(size // 10),
            "account_flags": self.account_flags(size // 3),
            "sink_log": self.deliveries(transactions),
            "buffer_log": self.transactions(size // 5),
            "wire_records": self.wire_records(size // 5),
            "envelope_log": self._log(size // 3, envelope=self._envelope),
            "store_changelog": self._changelog(size // 4),
            "backlog_dumps": [
                self._store_key()
                | {"entry_id": 3 * n, "payloads": choice([None, *[self._items()] * 5])}
                for n in range(size // 5)
            ],
            "payment_rows": [
                {
                    "payment_id": 7 * n - 100,
                    "account_no": choice([None, 707, n]),
                    "amount": choice([None, 0, -5, 12, 12, 2**40]),
                    "ts": self._time(n / size),
                }
                for n in range(size // 2)
            ],
            "saved_positions": [
                {
                    **record,
                    "commit_id": n,
                    "reader": choice(["relay", "relay", "audit", "Relay"]),
                    "next_seq": choice([None, 2**50, *[record["seq"]] * 4]),
                }
                for n, record in enumerate(self._random.sample(transactions, 20))
            ],
        }

    def transactions(self, size: int) -> list[dict]:
        return self._log(size, payload=self._payload)

    def account_flags(self, size: int) -> list[dict]:
        return self._log(size, flag=lambda: self._random.choice(FLAGS))

    def control(self, size: int) -> list[dict]:
        choice = self._random.choice
        keys = ["gate"] * 12 + ["Gate", "gate ", None]
        updates = [
            {
                "seq": 2 * n,
                "ts": self._time(n / size),
                "flag_key": choice(keys),
                "flag": choice(FLAGS),
            }
            for n in range(1, size)
        ]
        return self._with_copies(updates)

    def deliveries(self, transactions: list[dict]) -> list[dict]:
        """Simulate a faulty relay that drops, duplicates, delays and corrupts records."""
        choice, delivered = self._random.choice, []
        for record in {
            (row["shard"], row["seq"]): row for row in transactions
        }.values():
            for _ in range(choice([0, 1, 1, 1, 2])):
                ts = record["ts"] + timedelta(
                    seconds=choice([-1, 0, 1, 2, 300, 300.000001, 900])
                )
                payload = choice([record["payload"]] * 15 + ["foreign"])
                delivered.append(
                    {**record, "seq": len(delivered), "ts": ts, "payload": payload}
                )
        return self._with_copies(delivered)

    def wire_records(self, size: int) -> list[dict]:
        def make_topic_records(
            name: str, num_rows: int, keys: list, values: list
        ) -> list[dict]:
            def make_sampler(texts: list) -> Callable[[], bytes | None]:
                encoded = [text.encode() for text in texts if text]
                return lambda: self._random.choice(
                    self._random.choice([encoded] * 4 + [EDGE_CASE_BYTES])
                )

            log = self._log(
                num_rows,
                topic=lambda: name,
                key_bytes=make_sampler(keys),
                value_bytes=make_sampler(values),
            )
            return [row for row in log if name != "control" or row["shard"] == 0]

        return [
            *make_topic_records("input", size, ACCOUNTS, EDGE_CASE_PAYLOADS),
            *make_topic_records("control", size // 2, ["gate"], FLAGS),
            *make_topic_records("Input", 5, ACCOUNTS, FLAGS),
        ]

    def _log(self, size: int, **column_factories: Callable[[], object]) -> list[dict]:
        choice = self._random.choice
        seqs = dict(FIRST_SEQS)
        rows = []
        for n in range(size):
            shard, account = choice(
                [(0, "account-707"), *[(choice([*seqs]), choice(ACCOUNTS))] * 2]
            )
            seqs[shard] += choice([1, 1, 2, 500, 500, 70_000])
            position = {"shard": shard, "seq": seqs[shard], "ts": self._time(n / size)}
            rows.append(
                {
                    **position,
                    "account": account,
                    **{k: factory() for k, factory in column_factories.items()},
                }
            )
        return self._with_copies(rows)

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.choices(rows, k=len(rows) // 10)
        rows += [rows[len(rows) // 3]] * (len(rows) // 8)
        self._random.shuffle(rows)
        return rows

    def _time(self, progress: float) -> datetime:
        """Return a time in the 30 minutes around a cutoff, in 5-second steps with occasional jitter."""
        cutoff = FIRST_CUTOFF if progress < 0.5 else SECOND_CUTOFF
        jitter = self._random.choice(
            [0] * 14 + [-30, -30.000001, -45, -400, -90_000, 0.0005, 20]
        )
        return cutoff + timedelta(seconds=5 * int(progress % 0.5 * 720) - 900 + jitter)

    def _payload(self) -> str | None:
        choice = self._random.choice
        units = choice([self._random.randrange(20, 90)] * 60 + [-3, 10**11])
        typical_payload = f'{{"amount":"{units}.{self._random.randrange(100):02}"}}'
        return choice(
            [typical_payload] * 3
            + ['{"amount":"12.00"}'] * 2
            + [choice(EDGE_CASE_PAYLOADS)]
        )

    def _envelope(self) -> str | None:
        flag = self._random.choice(FLAGS) or ""
        payload = self._payload() or ""
        malformed = [None, payload, f"{payload}:::{flag}"]
        return self._random.choice([f"{flag}::{payload}"] * 6 + malformed)

    def _items(self) -> list[str | None]:
        return [self._payload() for _ in range(self._random.randrange(5))]

    def _store_key(self) -> dict:
        choice = self._random.choice
        return {
            "shard": choice([*FIRST_SEQS]),
            "account": choice(ACCOUNTS) or "account-707",
        }

    def _changelog(self, size: int) -> list[dict]:
        versions = [None, "", *";; a a;; a;;b a;;b;;c a;;;;b a;;;b ;;é;;; ab".split()]
        log = self._log(size, packed=lambda: self._random.choice(versions))
        return [row for row in log if row["account"] is not None]

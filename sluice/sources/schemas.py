"""Schemas of the logs and tables that the library reads.

In every log, ``shard`` is the record's source partition, ``seq`` is its arrival order within that
shard and ``ts`` is the producer timestamp, which may be out of order relative to ``seq``. Records
may be redelivered: rows with the same ``shard`` and ``seq`` are duplicates.
"""

TRANSACTIONS = "shard bigint, seq bigint, ts timestamp, account string, payload string"
CONTROL = "seq bigint, ts timestamp, flag_key string, flag string"
ACCOUNT_FLAGS = "shard bigint, seq bigint, ts timestamp, account string, flag string"
ENVELOPES = "shard bigint, seq bigint, ts timestamp, account string, envelope string"
STORE_CHANGES = "shard bigint, seq bigint, ts timestamp, account string, packed string"
WIRE_RECORDS = "topic string, shard bigint, seq bigint, ts timestamp, key_bytes binary, value_bytes binary"
HEADERS = "array<struct<key: string, value: binary>>"
MESSAGES = (
    "topic string, partition bigint, offset bigint, timestamp timestamp, key binary, value binary, "
    f"headers {HEADERS}"
)
BACKLOG_DUMPS = "entry_id bigint, shard bigint, account string, payloads array<string>"
PAYMENTS = "payment_id bigint, account_no bigint, amount bigint, ts timestamp"
STAMPED = "shard bigint, seq bigint, ts timestamp, account string, out_value string"
ENCODED = "shard bigint, seq bigint, ts timestamp, key_bytes binary, value_bytes binary"
POSITIONS = "shard bigint, next_seq bigint"
SAVED_POSITIONS = (
    "commit_id bigint, reader string, shard bigint, next_seq bigint, ts timestamp"
)

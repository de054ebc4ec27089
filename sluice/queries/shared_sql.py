"""SQL expressions and CTEs shared by multiple queries."""

AMOUNT = r"""try_cast(
    regexp_extract(payload, '^\{"amount":"(-?[0-9]{1,12}\.[0-9]{2})"', 1) AS DECIMAL(14, 2))"""

STATUS = """CASE WHEN release_seq IS NULL THEN 'pending'
    WHEN release_seq = seq THEN 'direct' ELSE 'replayed' END"""

# DuckDB's upper() maps characters one-to-one, so first expand those that uppercase to two letters.
STAMP_TEXT = (
    "upper(replace(replace(payload, 'ß', 'ss'), 'ﬁ', 'fi')) || ' | processed at '"
)
STAMPED = f"{STAMP_TEXT} || (epoch_us(ts) // 1000)"

CURRENT_FLAG = (
    "(SELECT flag FROM flag_log WHERE flag_key = 'gate' ORDER BY seq DESC LIMIT 1)"
)

INPUT_RECORDS = "taken AS (SELECT DISTINCT * FROM txn_log WHERE payload IS NOT NULL)"

DELIVERED = "delivered AS (SELECT DISTINCT * FROM sink_log WHERE payload IS NOT NULL)"

GATE = """gate AS (
    SELECT ts, seq, flag, coalesce(NOT contains(flag, 'INACTIVE'), false) AS closed
    FROM flag_log WHERE flag_key = 'gate'
    QUALIFY row_number() OVER (PARTITION BY ts ORDER BY seq DESC) = 1
)"""

FLAGGED_RECORDS = f"""{INPUT_RECORDS}, {GATE},
judged AS (
    SELECT t.*, g.flag, coalesce(g.closed, false) AS closed
    FROM taken t ASOF LEFT JOIN gate g ON t.ts >= g.ts
)"""

LEVEL_RELEASES = """triggered AS (
    SELECT *, min(seq) FILTER (NOT closed) OVER onwards AS release_seq,
        arg_min(ts, seq) FILTER (NOT closed) OVER onwards AS release_ts
    FROM judged WINDOW onwards AS (PARTITION BY shard ORDER BY seq DESC)
),
gated AS (
    SELECT *, CASE WHEN release_seq IS NOT NULL THEN row_number() OVER (
        PARTITION BY shard, release_seq ORDER BY NOT closed, account NULLS FIRST, seq
    ) END AS emit_pos
    FROM triggered
)"""

GATED = f"{FLAGGED_RECORDS}, {LEVEL_RELEASES}"

EDGES = f"""{FLAGGED_RECORDS},
edges AS (
    SELECT *, NOT closed AND lag(closed, 1, true) OVER (PARTITION BY shard ORDER BY seq) AS edge
    FROM judged
)"""

OUTAGES = f"""{INPUT_RECORDS}, {GATE},
switches AS (FROM gate QUALIFY closed <> lag(closed, 1, false) OVER (ORDER BY ts)),
periods AS (
    SELECT closed, ts AS outage_start, lead(ts) OVER (ORDER BY ts) AS outage_end FROM switches
),
outages AS (SELECT outage_start, outage_end FROM periods WHERE closed),
placed AS (
    FROM taken LEFT JOIN outages
    ON ts >= outage_start AND ts < coalesce(outage_end, 'infinity')
)"""

# Strip trailing empty items from the `parts` list.
TRIMMED_PARTS = (
    "parts[:list_max([i FOR i IN range(len(parts) + 1) IF i = 0 OR parts[i] <> ''])]"
)

STORE_VERSIONS = f"""versions AS (
    SELECT *, coalesce({TRIMMED_PARTS}, []) AS items
    FROM (SELECT DISTINCT *, string_split(packed, ';;') AS parts FROM store_changelog)
)"""

STORED_ITEMS = f"""{STORE_VERSIONS},
stored AS (
    SELECT shard, account, generate_subscripts(items, 1) AS item_pos, unnest(items) AS payload
    FROM (FROM versions QUALIFY seq = max(seq) OVER (PARTITION BY shard, account))
)"""

RELAY_POSITIONS = """positions AS (
    SELECT shard, arg_max_null(next_seq, commit_id) AS next_seq
    FROM saved_positions WHERE reader = 'relay' GROUP BY shard
)"""

PAIRS = """pairs AS (
    SELECT DISTINCT t.shard, t.seq, f.seq AS flag_seq, t.account, t.payload, f.flag,
        greatest(t.ts, f.ts) AS pair_ts, least(t.ts, f.ts) AS earlier_ts
    FROM txn_log t JOIN account_flags f USING (shard, account)
    WHERE abs(epoch_us(t.ts) - epoch_us(f.ts)) <= 30000000
        AND t.payload IS NOT NULL AND f.flag IS NOT NULL
)"""

"""Reference SQL (DuckDB) for decoding the ride messages."""

# ``v`` is the value when it is valid JSON, else null, so the JSON functions never see bad text.
_VALID = "(SELECT msg_offset, CASE WHEN json_valid(value) THEN value END AS v FROM ride_messages)"
_TD_TYPE = "json_type(v, '$.test_data')"
_TS_TYPE = "json_type(v, '$.event_timestamp')"
_PARSED = "coalesce(json_type(v) = 'OBJECT', false)"
_TD_OK = (f"coalesce({_TD_TYPE} IN ('BIGINT', 'UBIGINT') AND "
          "TRY_CAST(json_extract_string(v, '$.test_data') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)")
_TS_MS = (f"CASE WHEN {_PARSED} AND {_TS_TYPE} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN "
          "CAST(trunc(TRY_CAST(json_extract_string(v, '$.event_timestamp') AS DECIMAL(38,6))) AS BIGINT) END")

_DECODED = f"""
SELECT msg_offset, {_PARSED} AS parsed,
       CASE WHEN {_PARSED} AND {_TD_OK} THEN CAST(json_extract_string(v, '$.test_data') AS INTEGER) END
         AS test_data,
       {_TS_MS} AS event_timestamp_ms,
       CASE WHEN {_PARSED} THEN {_TD_TYPE} END AS td_type, {_TD_OK} AS td_ok
FROM {_VALID} m
"""

DECODE_RIDE_MESSAGES_SQL = f"SELECT msg_offset, parsed, test_data, event_timestamp_ms FROM ({_DECODED}) d"

STREAM_EVENTS_TO_TABLE_SQL = f"""
SELECT test_data, make_timestamp(event_timestamp_ms * 1000) AS event_timestamp
FROM ({_DECODED}) x
WHERE parsed AND event_timestamp_ms IS NOT NULL
  AND NOT (td_type IS NOT NULL AND td_type <> 'NULL' AND NOT td_ok)
"""

QUARANTINED_RIDE_MESSAGES_SQL = f"""
SELECT m.* FROM ride_messages m JOIN ({_DECODED}) x USING (msg_offset)
WHERE m.value IS NOT NULL
  AND NOT (parsed AND event_timestamp_ms IS NOT NULL
           AND NOT (td_type IS NOT NULL AND td_type <> 'NULL' AND NOT td_ok))
"""

PUBLISH_RIDE_EVENTS_SQL = f"""
SELECT CAST(NULL AS BLOB) AS key,
       '{{' || coalesce('"test_data":' || test_data || ',', '') || '"event_timestamp":' || epoch_ms(event_timestamp) || '}}'
         AS value,
       test_data, epoch_ms(event_timestamp) AS event_timestamp_ms
FROM ({STREAM_EVENTS_TO_TABLE_SQL}) e
"""

# Good messages of the busy topic with their event time.
_BUSY_EVENTS = f"""
SELECT m.msg_partition, m.msg_offset, m.value, x.test_data, make_timestamp(x.event_timestamp_ms * 1000) AS event_timestamp
FROM busy_messages m JOIN ({_DECODED.replace("ride_messages", "busy_messages")}) x USING (msg_offset)
WHERE parsed AND event_timestamp_ms IS NOT NULL AND NOT (td_type IS NOT NULL AND td_type <> 'NULL' AND NOT td_ok)
"""

STREAM_EVENTS_WATERMARKED_COUNTS_SQL = f"""
SELECT date_trunc('minute', event_timestamp) AS event_minute, count(*) AS event_count
FROM (SELECT *, max(event_timestamp) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM ({_BUSY_EVENTS}) e) w
WHERE latest IS NULL OR date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE > latest - INTERVAL 5 SECOND
GROUP BY 1
"""

STORE_EVENTS_ONCE_SQL = f"""
SELECT msg_partition, min(msg_offset) AS first_offset, min(test_data) AS test_data, min(event_timestamp) AS event_timestamp
FROM ({_BUSY_EVENTS}) e GROUP BY msg_partition, value
"""

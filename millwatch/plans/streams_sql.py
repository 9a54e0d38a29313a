"""DuckDB SQL equivalents of the jobs in :mod:`millwatch.plans.streams`.

Jobs that parse JSON have no SQL equivalent, because their parser and DuckDB's differ in the input they accept.
"""

STREAM_DELIVERY_LAG = """
WITH lags AS (
    SELECT topic, arrived_at, epoch_us(arrived_at) - epoch_us(sent_at) AS micros
    FROM (SELECT 'plc' AS topic, * FROM plc_messages UNION ALL SELECT 'pi', * FROM pi_messages)
)
SELECT topic, date_trunc('hour', arrived_at) AS hour_start, count(*) AS n_messages,
    count(*) - count(micros) AS n_unstamped, count(*) FILTER (micros < 0) AS n_ahead,
    count(*) FILTER (micros > 600000000) AS n_late, max(micros) AS max_lag_micros
FROM lags
GROUP BY ALL
"""

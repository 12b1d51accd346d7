"""Shared fragments of the DuckDB statements of each job's result.

The statements give each result in plain SQL over the tables registered
as views under their own names; tests compare the Spark jobs with them.
"""

# Finite amounts.  Tested on the number's text, because a NaN with its sign
# bit set slips through DuckDB's isnan() and numeric comparisons.
FINITE_AMOUNT = "lower(CAST(amount AS VARCHAR)) NOT LIKE '%nan%' AND lower(CAST(amount AS VARCHAR)) NOT LIKE '%inf%'"

# Finite-amount transfers turned into legs, one per party.
METRIC_LEGS_CTE = f"""
counted AS (
    SELECT * FROM transfer_history WHERE {FINITE_AMOUNT}
),
legs AS (
    SELECT send_id AS user_id, 'sent' AS direction, receive_id AS counterparty_id, event_time, amount
    FROM counted
    UNION ALL
    SELECT receive_id, 'received', send_id, event_time, amount
    FROM counted
)
"""


def sliding_window_sql(slide: int, length: int) -> str:
    """Brute force: copy every timed leg into each of its windows, then aggregate."""
    n = length // slide
    return f"""
WITH {METRIC_LEGS_CTE},
expanded AS (
    SELECT l.*, CAST(floor(epoch_us(event_time) / {slide * 1_000_000}) AS BIGINT) - r.i AS w
    FROM legs l, range(0, {n}) r(i)
    WHERE event_time IS NOT NULL
)
SELECT user_id, direction, avg(amount) AS avg_amount, count(*) AS tx_count,
       sum(amount) AS total_amount, count(DISTINCT counterparty_id) AS distinct_counterparties,
       to_timestamp(w * {slide}) AS window_start, to_timestamp(w * {slide} + {length}) AS window_end
FROM expanded
GROUP BY user_id, direction, w
"""

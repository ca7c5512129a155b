"""Reference SQL (DuckDB dialect): the visits that all events together give."""

USER_VISITS_SQL = """
WITH steps AS (SELECT user_id, ts, event_id,
                      coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTE, true) AS begins
               FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
-- Events at the same moment are peers, so all of them get the same number.
numbered AS (SELECT *, sum(begins::int) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM steps)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(DISTINCT event_id) AS events
FROM numbered GROUP BY user_id, visit"""

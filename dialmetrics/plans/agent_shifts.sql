-- Shifts of agents: activity without a pause longer than {gap_hours} hours.
WITH spans AS (
    SELECT call_center, "user" AS agent_id, event_time AS s,
           greatest(coalesce(pause_sec, 0), 0) AS pause, greatest(coalesce(talk_sec, 0), 0) AS talk,
           event_time + to_seconds(pause + talk + greatest(coalesce(wait_sec, 0), 0)
               + greatest(coalesce(dispo_sec, 0), 0) + greatest(coalesce(dead_sec, 0), 0)) AS e
    FROM (SELECT DISTINCT * FROM agent_log) WHERE "user" IS NOT NULL AND event_time IS NOT NULL
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY call_center, agent_id ORDER BY s, e) AS n,
           max(e) OVER (PARTITION BY call_center, agent_id ORDER BY s, e
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM spans
), numbered AS (
    SELECT *, sum(CASE WHEN busy_until IS NULL OR s > busy_until + to_hours({gap_hours}) THEN 1 ELSE 0 END)
              OVER (PARTITION BY call_center, agent_id ORDER BY n) AS shift
    FROM marked
)
SELECT call_center, agent_id, min(s) AS shift_start, max(e) AS shift_end, count(*)::BIGINT AS activity_rows,
       sum(pause)::BIGINT AS pause_sec, sum(talk)::BIGINT AS talk_sec
FROM numbered GROUP BY call_center, agent_id, shift

WITH work AS (
    SELECT DISTINCT call_center, "user" AS agent, event_time AS since,
           event_time + to_seconds(GREATEST(COALESCE(pause_sec, 0), 0) + GREATEST(COALESCE(wait_sec, 0), 0)
               + GREATEST(COALESCE(talk_sec, 0), 0) + GREATEST(COALESCE(dispo_sec, 0), 0)
               + GREATEST(COALESCE(dead_sec, 0), 0)) AS until
    FROM agent_log WHERE "user" IS NOT NULL AND event_time IS NOT NULL
), pieces AS (
    SELECT call_center, agent, h AS window_start, GREATEST(since, h) AS since, LEAST(until, h + INTERVAL 1 HOUR) AS until
    FROM (SELECT *, UNNEST(generate_series(date_trunc('hour', since), until - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h
          FROM work WHERE until > since)
), moments AS (
    SELECT m.call_center, m.window_start, m.since AS peak_at, COUNT(DISTINCT p.agent) AS agents
    FROM (SELECT DISTINCT call_center, window_start, since FROM pieces) m
    JOIN pieces p ON p.call_center = m.call_center AND p.window_start = m.window_start AND p.since <= m.since AND p.until > m.since
    GROUP BY ALL
)
SELECT call_center, window_start, agents::BIGINT AS peak_agents, peak_at
FROM moments
QUALIFY ROW_NUMBER() OVER (PARTITION BY call_center, window_start ORDER BY agents DESC, peak_at) = 1

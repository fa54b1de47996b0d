WITH reported AS (
    SELECT loc_num, month, days FROM known_actuals WHERE days BETWEEN 0 AND 31
), starts AS (
    SELECT DISTINCT loc_num, shutdown FROM conform_projects p
    WHERE NOT EXISTS (
        FROM conform_projects o
        WHERE o.loc_num = p.loc_num AND o.shutdown < p.shutdown AND p.shutdown <= o.reopen + 1)
), ends AS (
    SELECT DISTINCT loc_num, reopen FROM conform_projects p
    WHERE NOT EXISTS (
        FROM conform_projects o
        WHERE o.loc_num = p.loc_num AND o.shutdown <= p.reopen + 1 AND p.reopen < o.reopen)
), closures AS (
    SELECT loc_num, reopen, max(shutdown) FILTER (shutdown <= reopen) AS shutdown,
           date_trunc('month', min(shutdown) FILTER (shutdown > reopen)) AS next_month
    FROM ends JOIN starts USING (loc_num)
    GROUP BY loc_num, reopen
), due AS (
    SELECT c.*, r.month,
           (SELECT min(month) FROM reported later
            WHERE later.loc_num = c.loc_num AND later.month >= r.month AND later.days > 0
           ) AS resumed
    FROM closures c
    JOIN reported r ON r.loc_num = c.loc_num AND r.month = date_trunc('month', c.reopen + 7)
    WHERE next_month IS NULL OR r.month < next_month
), overruns AS (
    SELECT date_diff('month', shutdown, reopen)::INT AS planned_months,
           (SELECT count(*) FROM reported shut
            WHERE shut.loc_num = due.loc_num AND shut.month >= due.month
              AND shut.month < least(resumed, next_month::DATE, DATE 'infinity')) AS overrun
    FROM due
)
SELECT planned_months, count(*) AS projects, count(*) FILTER (overrun > 0) AS overrun_projects,
       sum(overrun)::BIGINT AS overrun_months, max(overrun)::INT AS longest_overrun
FROM overruns
GROUP BY ALL

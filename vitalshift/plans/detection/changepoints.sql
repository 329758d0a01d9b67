WITH RECURSIVE pairs AS (
    SELECT subject_id, signal_name, a.position AS i, b.position AS j, (a.value - b.value) ** 2 AS distance
    FROM signal_series a
    JOIN signal_series b USING (subject_id, signal_name)
    WHERE a.position <= b.position
), bandwidths AS (
    SELECT subject_id, signal_name, max(j) AS n, coalesce(nullif(median(distance) FILTER (i < j), 0), 1) AS h
    FROM pairs
    GROUP BY ALL
), strips AS (
    SELECT subject_id, signal_name, i, j,
           sum(if(i = j, 1, 2 * exp(-distance / h))) OVER (PARTITION BY subject_id, signal_name, j ORDER BY i DESC) AS strip
    FROM pairs
    JOIN bandwidths USING (subject_id, signal_name)
), segments AS (
    SELECT *, j - i + 1 AS m, m - sum(strip) OVER (PARTITION BY subject_id, signal_name, i ORDER BY j) / m AS cost
    FROM strips
), endings AS MATERIALIZED (
    SELECT subject_id, signal_name, j, list(if(m >= 14, cost + if(i > 1, 10, 0), 1e18) ORDER BY i) AS costs
    FROM segments
    GROUP BY ALL
), search AS (
    -- After j values: the least total and the best cuts of every prefix, from the empty one on.
    SELECT subject_id, signal_name, n, 0::bigint AS j, [0::double] AS best, [[]::bigint[]] AS cuts FROM bandwidths
    UNION ALL
    SELECT subject_id, signal_name, n, j, best || [lowest], cuts || [cuts[start] || [start - 1]]
    FROM (
        SELECT s.* EXCLUDE (j), e.j, list_transform(costs, lambda cost, i: cost + best[i]) AS totals,
               list_min(totals) AS lowest
        FROM search s
        JOIN endings e ON (e.subject_id, e.signal_name, e.j) = (s.subject_id, s.signal_name, s.j + 1)
    ), LATERAL (SELECT list_position(list_transform(totals, lambda total: total <= lowest + 1e-9), true) AS start)
), chosen AS (
    SELECT subject_id, signal_name, unnest(cuts[-1]) AS position FROM search WHERE j = n
)
SELECT subject_id, signal_name, activity_date AS cp_date,
       row_number() OVER (PARTITION BY subject_id, signal_name ORDER BY position) AS ordinal, position
FROM chosen
JOIN signal_series USING (subject_id, signal_name, position)

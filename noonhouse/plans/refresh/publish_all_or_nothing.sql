-- What a reader gets after each of five attempts to publish.
WITH headers AS (
    SELECT count(*) FILTER (received_at < '2016-01-01 12:00') AS early, count(*) AS whole
    FROM order_headers
), lines AS (
    SELECT count(DISTINCT line_id) FILTER (received_at < '2016-01-01 12:00') AS early,
        count(DISTINCT line_id) AS whole, count(DISTINCT line_id) = count(*) AS clean
    FROM order_lines
), attempts AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS attempt, unnest([false, false, clean, true, clean]) AS all_in,
        unnest(['published', 'aborted', if(clean, 'published', 'refused'), 'published',
            'rolled_back']) AS outcome
    FROM lines
)
SELECT attempt, outcome,
    (SELECT if(all_in, whole, early) FROM headers) AS visible_headers,
    (SELECT if(all_in, whole, early) FROM lines) AS visible_lines
FROM attempts

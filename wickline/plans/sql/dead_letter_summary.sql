WITH letters AS (
    SELECT DISTINCT letter_id,
           CASE WHEN regexp_full_match(
                    failed_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
                THEN date_trunc('hour', try_cast(left(failed_at, 19) AS TIMESTAMP)) END AS hour_start,
           coalesce(nullif(lower(trim(split_part(error_text, ':', 1), ' ')), ''), 'unknown')
               AS error_class
    FROM dead_letters
)
SELECT hour_start, error_class, count(*) AS letter_count,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share_of_hour,
       min(letter_id) AS example_letter_id
FROM letters
GROUP BY hour_start, error_class

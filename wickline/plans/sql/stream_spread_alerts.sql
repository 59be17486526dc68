-- uses: logged_ticks
WITH quotes AS (
    SELECT *, 20000 * (best_ask - best_bid) / (best_ask + best_bid) AS bps FROM logged_ticks
), stretches AS (
    -- A stretch runs up to and including the next recovered quote.
    SELECT *, row_number() OVER w AS number,
           count(if(bps < 25, 1, NULL)) OVER w - (bps < 25)::INT AS stretch
    FROM quotes
    WINDOW w AS (PARTITION BY product_id ORDER BY tick_no)
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY stretch) AS episode_no,
       epoch_ms(min(event_ms) FILTER (bps >= 50)) AS started_at, epoch_ms(max(event_ms)) AS ended_at,
       max(bps) AS peak_bps, max(number) - min(number) FILTER (bps >= 50) AS tick_count
FROM stretches
WHERE event_ms < closed_ms
GROUP BY product_id, stretch
HAVING max(bps) >= 50 AND min(bps) < 25

-- Every review with a finite rating and a plausible time.
SELECT *,
       CASE WHEN isfinite(rating) THEN rating END AS stars,
       CASE WHEN "timestamp" >= 0 AND "timestamp" < 4102444800000
            THEN epoch_ms("timestamp") END AS written_at,
       make_timestamp(epoch_us(received_at)) AS arrived_at
FROM reviews

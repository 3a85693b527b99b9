-- uses: export_spells
SELECT *, product(coalesce(1 - n_ended / nullif(n_reached - n_censored, 0), 1))
          OVER (PARTITION BY product ORDER BY duration) AS survival
FROM (
    SELECT product, CAST(duration AS INTEGER) AS duration, count(*) AS n_reached,
           count(*) FILTER (length = duration AND NOT censored) AS n_ended,
           count(*) FILTER (length = duration AND censored) AS n_censored
    FROM export_spells JOIN range(1, 21) AS durations(duration) ON duration <= length
    GROUP BY ALL
)

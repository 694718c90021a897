SELECT date, de_avg_price_eur_mwh, fr_avg_price_eur_mwh, de_price_30d_avg, fr_price_30d_avg,
       date IN (
           SELECT date
           FROM $dated_points
           WHERE ingestion_date >= DATE '2026-12-01' AND filter_id IN (254, 4169)
             AND value IS NOT NULL
       ) AS touched
FROM $daily_prices

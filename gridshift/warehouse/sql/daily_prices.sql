WITH sides AS (
    SELECT date, phaseout_period, de.avg_price AS de, fr.avg_price AS fr,
           de.negative_points AS de_negative_days, fr.negative_points AS fr_negative_days,
           avg(de.avg_price) OVER recent AS de_trend, avg(fr.avg_price) OVER recent AS fr_trend
    FROM (SELECT * FROM $daily_price_stats WHERE country = 'Germany') AS de
    FULL JOIN (SELECT * FROM $daily_price_stats WHERE country = 'France') AS fr
        USING (date, phaseout_period)
    WINDOW recent AS (ORDER BY date ROWS 29 PRECEDING)
)
SELECT date, year(date)::INTEGER AS year, month(date)::INTEGER AS month, phaseout_period,
       round(de + sign(de) * 1e-9, 2) AS de_avg_price_eur_mwh,
       round(fr + sign(fr) * 1e-9, 2) AS fr_avg_price_eur_mwh,
       round(de - fr + sign(de - fr) * 1e-9, 2) AS de_fr_price_spread,
       de_negative_days, fr_negative_days,
       round(de_trend + sign(de_trend) * 1e-9, 2) AS de_price_30d_avg,
       round(fr_trend + sign(fr_trend) * 1e-9, 2) AS fr_price_30d_avg
FROM sides

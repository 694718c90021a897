-- The market days on which every renewable series reported that has both earlier and later values.
WITH renewables AS (
    SELECT * FROM $daily_values AS daily
    SEMI JOIN (FROM series_catalog WHERE category = 'generation_renewable') USING (filter_id)
), gaps AS (
    SELECT filter_id, region, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM renewables
    GROUP BY filter_id, region
    EXCEPT
    SELECT filter_id, region, date FROM renewables
)
SELECT * FROM $market_days AS days ANTI JOIN gaps USING (region, date)

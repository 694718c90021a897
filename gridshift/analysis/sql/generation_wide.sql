SELECT *
FROM (
    SELECT region, date, 'value_' || filter_id AS name, value
    FROM $daily_values
    WHERE filter_id IN (254, 410, 4169)
       OR filter_id BETWEEN 1223 AND 1228 OR filter_id BETWEEN 4066 AND 4071
)
PIVOT (max(value) FOR name IN (
    'value_254', 'value_410', 'value_1223', 'value_1224', 'value_1225', 'value_1226', 'value_1227',
    'value_1228', 'value_4066', 'value_4067', 'value_4068', 'value_4069', 'value_4070',
    'value_4071', 'value_4169'
))

-- uses: bars
SELECT symbol, open_time,
    sin(2 * pi() * (hour(utc) + minute(utc) / 60) / 24) AS hour_sin,
    cos(2 * pi() * (hour(utc) + minute(utc) / 60) / 24) AS hour_cos,
    (isodow(utc) - 1)::INT AS day_of_week
FROM (SELECT *, timezone('UTC', open_time) AS utc FROM bars)

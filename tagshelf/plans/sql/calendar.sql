SELECT server_day, DATE '2000-01-01' + server_day AS date, dayname(date) AS weekday,
       date_trunc('week', date)::DATE AS week_start
FROM (SELECT unnest(generate_series(min(day), max(day)))::INT AS server_day FROM tracking)

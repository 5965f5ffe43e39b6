SELECT *, finished_at::DATE AS run_day, date_trunc('week', finished_at)::DATE AS week_start
FROM (${events})
WHERE finished_at IS NOT NULL

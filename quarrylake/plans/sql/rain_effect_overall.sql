-- uses: daily_production_metrics
-- Whole-history mean daily production on rainy and dry days, and their gap.
WITH k AS (
  SELECT * FROM daily_production_metrics
  WHERE total_production_daily IS NOT NULL AND precipitation_sum IS NOT NULL
), a AS (
  SELECT count(*) FILTER (WHERE precipitation_sum >= 0.1) AS rainy_days,
         count(*) FILTER (WHERE precipitation_sum < 0.1) AS dry_days,
         avg(total_production_daily) FILTER (WHERE precipitation_sum >= 0.1) AS rainy_mean,
         avg(total_production_daily) FILTER (WHERE precipitation_sum < 0.1) AS dry_mean
  FROM k
)
SELECT rainy_days, dry_days, rainy_mean, dry_mean, dry_mean - rainy_mean AS dry_minus_rainy FROM a

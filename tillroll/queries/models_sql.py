"""DuckDB reference SQL for the only query in `tillroll.queries.models` with an exact expected result."""

from tillroll.queries.sales_sql import HISTORICAL_CATEGORY_TREND

CATEGORY_SALES_FORECAST = f"""
WITH trend AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_id) AS week FROM ({HISTORICAL_CATEGORY_TREND})
), weeks AS (
    SELECT category, unnest(generate_series(1, (SELECT max(week) FROM trend))) AS week
    FROM (SELECT DISTINCT category FROM trend)
)
SELECT weeks.category, count(sales) AS batches_with_sales,
    CASE WHEN count(*) > 1 THEN regr_slope(coalesce(sales, 0), weeks.week) ELSE 0 END AS slope,
    avg(coalesce(sales, 0)) - slope * avg(weeks.week) AS intercept,
    greatest(intercept + slope * (count(*) + 1), 0) AS forecast_sales
FROM weeks LEFT JOIN trend ON trend.week = weeks.week AND trend.category IS NOT DISTINCT FROM weeks.category
GROUP BY weeks.category
"""

"""DuckDB reference SQL for the only model in ``models`` with a closed-form solution."""

from tickloom.plans.shared_sql import RETURNS_CTES

PRICE_FORECAST = f"""
WITH {RETURNS_CTES},
fits AS (
    SELECT y.id, count(*) AS sample_count, regr_intercept(y.ret, x.ret) AS a, regr_slope(y.ret, x.ret) AS b
    FROM returns AS y JOIN returns AS x ON x.id = y.id AND x.minute_start = y.minute_start - INTERVAL 1 MINUTE
    GROUP BY y.id HAVING sample_count >= 20 AND min(x.ret) < max(x.ret)
)
SELECT id, sample_count, if(abs(a) < 1e-12, 0, a) AS intercept, if(abs(b) < 1e-12, 0, b) AS slope,
    minute_start + INTERVAL 1 MINUTE AS forecast_minute, close * exp(a + b * ret) AS forecast_close
FROM fits JOIN returns USING (id) QUALIFY row_number() OVER (PARTITION BY id ORDER BY minute_start DESC) = 1
"""

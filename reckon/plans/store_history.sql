WITH months AS (
  SELECT store_code, period, max(store_name) AS store_name, max(city) AS city, max(company) AS company, sum(coalesce(net, 0)) AS net
  FROM pos_detail WHERE store_code IS NOT NULL AND period IS NOT NULL GROUP BY ALL
), known AS (
  SELECT store_code, period, net, last_value(store_name IGNORE NULLS) OVER w AS store_name,
    last_value(city IGNORE NULLS) OVER w AS city, last_value(company IGNORE NULLS) OVER w AS company
  FROM months WINDOW w AS (PARTITION BY store_code ORDER BY period ROWS UNBOUNDED PRECEDING)
), marked AS (
  SELECT *, row_number() OVER w = 1 OR store_name IS DISTINCT FROM lag(store_name) OVER w
    OR city IS DISTINCT FROM lag(city) OVER w OR company IS DISTINCT FROM lag(company) OVER w AS starts
  FROM known WINDOW w AS (PARTITION BY store_code ORDER BY period)
), numbered AS (
  SELECT *, (count(*) FILTER (WHERE starts) OVER (PARTITION BY store_code ORDER BY period))::INTEGER AS version FROM marked
)
SELECT store_code, version, any_value(store_name) AS store_name, any_value(city) AS city, any_value(company) AS company,
  min(period) AS first_period, max(period) AS last_period, version = max(version) OVER (PARTITION BY store_code) AS is_current,
  count(*) AS months, sum(net) AS net
FROM numbered GROUP BY store_code, version

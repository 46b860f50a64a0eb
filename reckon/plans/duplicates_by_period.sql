WITH g AS (SELECT period, count(*) AS c, any_value(net) AS net FROM pos_detail GROUP BY period, date_raw, store_name, store_code, city, company, channel, product_code, category, product_name, system_name, spec, qty, gross, net, discount),
p AS (
  SELECT period, sum(c)::BIGINT AS month_rows, sum(c - 1)::BIGINT AS excess_rows, sum((c - 1) * coalesce(net, 0)) AS excess_net
  FROM g WHERE period IS NOT NULL GROUP BY period
), r AS (SELECT *, row_number() OVER (ORDER BY excess_rows DESC, period) AS rank FROM p WHERE excess_rows > 0)
SELECT period, rank::INTEGER AS rank, excess_rows, month_rows, excess_rows / month_rows AS share, excess_net FROM r WHERE rank <= 12

SELECT DISTINCT period, date_raw, store_name, store_code, city, company, channel, product_code, category, product_name, system_name, spec, qty, gross, net, discount FROM pos_detail

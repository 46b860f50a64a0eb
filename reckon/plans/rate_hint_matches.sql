WITH ratios AS (SELECT collected_tax / remit_amount AS ratio FROM tickets WHERE collected_tax > 260 AND remit_amount IS NOT NULL AND remit_amount <> 0), h AS (SELECT currency, rate::DOUBLE AS rate FROM (VALUES ('JPY', 19.0), ('KRW', 170.0), ('IDR', 2050.0), ('VND', 3250.0), ('LBP', 11500.0), ('CNY', 1.15), ('USD', 0.13), ('EUR', 0.11), ('TWD', 4.1), ('MYR', 0.55), ('NPR', 16.0), ('INR', 11.0)) v(currency, rate))
SELECT currency, rate, (SELECT count(*) FROM ratios WHERE abs(ratio - h.rate) / h.rate < 0.15)::BIGINT AS matches FROM h

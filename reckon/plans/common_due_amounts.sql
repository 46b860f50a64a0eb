SELECT remit_amount, count(*)::BIGINT AS rows FROM tickets WHERE collected_tax > 260
GROUP BY remit_amount ORDER BY rows DESC, remit_amount ASC NULLS LAST LIMIT 5

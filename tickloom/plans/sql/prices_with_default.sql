SELECT symbol, coalesce(last_price, base_price)::DOUBLE AS price, stored.symbol IS NULL AS is_default,
       listed.symbol IS NOT NULL AS is_listed, make_timestamp(epoch_us(updated_at)) AS updated_at
FROM price_state stored FULL JOIN listed_symbols listed USING (symbol)

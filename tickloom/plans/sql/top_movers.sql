WITH changes AS (
    SELECT *, rounded((close_units - open_units) * 100; open_units; 4) AS session_return
    FROM priced_days JOIN listed_symbols USING (symbol)
)
SELECT trade_date, if(session_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY trade_date, session_return > 0
                           ORDER BY abs(session_return) DESC, symbol))::INT AS place,
       symbol, company_name, open_units / 10000 AS open_price, close_units / 10000 AS close_price,
       session_return
FROM changes
WHERE session_return <> 0
QUALIFY place <= 5

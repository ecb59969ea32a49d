SELECT symbol, company_name, sector, exchange, currency FROM listed_symbols

WITH RECURSIVE scores AS (
    SELECT symbol_a AS symbol, symbol_b AS partner, round(correlation, 6) AS score FROM pair_correlations
    UNION ALL SELECT symbol_b, symbol_a, round(correlation, 6) FROM pair_correlations
), links AS (
    SELECT symbol, first(partner ORDER BY score DESC, partner) AS partner
    FROM scores WHERE score > 0 GROUP BY symbol
), edges AS (
    SELECT symbol, partner FROM links UNION SELECT partner, symbol FROM links
), reach AS (
    SELECT symbol, symbol AS member FROM links
    UNION SELECT reach.symbol, edges.partner FROM reach JOIN edges ON edges.symbol = reach.member
)
SELECT symbol, partner, min(member) AS group_id, count(*) AS group_size
FROM links JOIN reach USING (symbol)
GROUP BY symbol, partner

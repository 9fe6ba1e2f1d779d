-- heavy_hitter_accounts: reference result in DuckDB SQL over the landed tables.
WITH c AS (SELECT account_code, count(*) AS n FROM gl_entries GROUP BY account_code)
SELECT account_code, CAST(n AS BIGINT) AS approx_lines FROM c WHERE n >= 0.01 * (SELECT count(*) FROM gl_entries)

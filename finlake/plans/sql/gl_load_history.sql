-- gl_load_history: reference result in DuckDB SQL over the landed tables.
SELECT batch_id AS load_id, max(landed_at) AS loaded_at, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT account_code) AS BIGINT) AS accounts
FROM gl_entries GROUP BY batch_id ORDER BY batch_id DESC LIMIT 10

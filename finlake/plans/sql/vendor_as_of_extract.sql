-- vendor_as_of_extract: reference result in DuckDB SQL over the landed tables.
SELECT * FROM vendor_master WHERE batch_id = (SELECT max(batch_id) FROM vendor_master WHERE batch_id <= 50)

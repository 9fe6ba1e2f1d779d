-- copy_vendor_master: reference result in DuckDB SQL over the landed tables.
SELECT * FROM vendor_master

-- The eleven declared data tests with failure counts.
WITH nn AS ($null_counts_of_derived_tables),
rep AS ($repeated_values_of_derived_tables)
SELECT table_name, column_name, 'not_null' AS test, failures FROM nn
UNION ALL
SELECT u.table_name, u.column_name, 'unique',
       CAST((SELECT count(*) FROM rep WHERE rep.table_name = u.table_name) AS BIGINT)
FROM (VALUES ('augmented_data', 'local_timestamp'), ('training', 'date'), ('zone', 'date')) AS u(table_name, column_name)

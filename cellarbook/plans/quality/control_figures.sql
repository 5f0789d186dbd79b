-- The control figures, once per snapshot.
SELECT DISTINCT * FROM expected_values

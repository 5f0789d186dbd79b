"""Revenue reports: dashboard tables and one workbook per shop and month."""

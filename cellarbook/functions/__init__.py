"""Column expressions for money, missing values, dates, and parsing numbers and CSV records."""

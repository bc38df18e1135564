"""Column expressions: the AQI scale and categories, calendar helpers, serving windows."""

"""Sources: message topics (batch and stream), CSV files and HTTP fetches."""

"""Read tables and CSV files, and publish results so that readers never see partial output."""

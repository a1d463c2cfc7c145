"""Batch jobs that populate and maintain the bronze, silver and gold layers."""

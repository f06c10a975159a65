"""Batch jobs that write data: extract, warehouse load, the monthly run and store maintenance."""

"""The star schema: dimension and fact tables, denormalized views and key audits."""

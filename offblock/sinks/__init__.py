"""Writers for datasets, reports and tables that are updated in place."""

"""Writers for year-partitioned datasets, reports, incrementally loaded staging tables and keyed tables."""

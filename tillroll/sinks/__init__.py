"""Writers: date-partitioned reports, fixed-width text, compaction."""

"""Writers: the single-file headed CSV report."""

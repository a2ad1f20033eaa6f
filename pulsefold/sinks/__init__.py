"""Writers for full table loads, incremental batch updates and ordered CSV exports."""

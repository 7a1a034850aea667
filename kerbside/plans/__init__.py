"""Multi-step jobs that keep tables up to date: the warehouse build, incremental merges and the daily pipeline."""

"""An exact Jaccard self-join on word shingles, based on the pigeonhole principle. ``join`` is the entry point."""

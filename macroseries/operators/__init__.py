"""DataFrame-to-DataFrame building blocks: series, marts, store, checks and profiles."""

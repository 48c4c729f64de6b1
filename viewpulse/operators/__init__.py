"""DataFrame building blocks: joins, per-group ordering, newest-per-key, tags, cleaning, metrics, windows, messages."""

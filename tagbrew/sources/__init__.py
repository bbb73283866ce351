"""Readers and writers: warehouse tables, the search log, user documents and the
versioned table store that profiles and documents are published to."""

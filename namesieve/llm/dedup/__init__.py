"""Text deduplication: near-duplicate documents and passages repeated across documents."""

"""Web crawl processing: WARC archives and main-text extraction."""

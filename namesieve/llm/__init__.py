"""Operators that turn crawled pages into training data for language models.

=============  =====================================================================
``web``        WARC archives and main text extraction from HTML pages
``quality``    a trained classifier and a rule ledger with versioned policies
``dedup``      near-duplicate documents and passages repeated across documents
``phrases``    collocation extraction from sorted streams of phrase counts
``tokens``     tokenization with published vocabularies
``layout``     infilling examples, training sequences, and shuffled shards
``search``     nearest neighbour search over embeddings
=============  =====================================================================

Operators take their input column names as arguments. Those that add columns overwrite any existing
column of the same name and preserve all others. The rest of the library doesn't depend on this
package.
"""

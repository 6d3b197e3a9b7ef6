"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames:

* ``byte_bpe``: byte-level BPE encoding and decoding
* ``warc``: a WARC data source, written and read in parallel
* ``licenses``: licence wording found by template automata
* ``exact_dedup``: exact duplicates by content hash and byte comparison
* ``simhash``: near duplicates by SimHash fingerprints
* ``packing``: token sequences of fixed length from documents of any length
* ``pii``: personal data by patterns and by learned contexts
* ``language``: language identification by a recurrent network over bytes
* ``sampling``: document fingerprints by consistent weighted sampling
* ``toxicity``: toxicity by class-conditional language models
* ``whitening``: main directions of embeddings by Lanczos bidiagonalisation
* ``merkle``: one digest for a data set, with a proof for each row
* ``url_filter``: allow and block lists for web addresses

``queries`` applies them to the tables ``documents``, ``pages`` and ``embeddings``.
"""

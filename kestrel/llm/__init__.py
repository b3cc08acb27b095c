"""Preparing text corpora for language-model training, at cluster scale.

Each module holds one operator and, below it, the job that applies it to the
tables of a data folder:

* ``near_dedup``      - near-duplicate documents (SuperMinHash, banding, union-find)
* ``chat_format``     - dialogues rendered from every participant's perspective
* ``source_mix``      - mixing sources to target weights (Pareto order sampling)
* ``html_text``       - visible text of web pages, laid out as a reader sees it
* ``token_files``     - token ids in packed binary files
* ``language_id``     - language of a text (bidirectional recurrent network)
* ``piece_coding``    - SentencePiece encoding and decoding
* ``fingerprints``    - comparable fingerprints of document versions
* ``vector_dedup``    - near-duplicate embeddings (proximity graph search)
* ``line_dedup``      - repeated and nearly repeated lines
* ``periodic_runs``   - stretches of a text that repeat themselves
* ``benchmark_overlap`` - passages of benchmark texts in documents (word index of each shard)
* ``conversation_trie`` - conversations with shared openings as a tree (Euler tour)

``word_hashing`` and ``words`` are shared helpers.
"""

"""Preparation of language-model training text from crawled documents, as Spark jobs.

Every operator takes a DataFrame of documents (or pages) and returns one; none
needs the whole corpus on the driver or in one task.  Operators read only the
columns they name, so further columns of any name do no harm.

* ``licenses``         whole texts that are a known licence
* ``quality_model``    document quality with site and section priors
* ``token_files``      token ids in byte-plane files
* ``line_dedup``       repeated runs of lines
* ``url_rules``        URL filtering by lists and mined token rules
* ``text_rules``       word statistics and boilerplate lines
* ``near_duplicates``  groups of almost equal documents
* ``passage_dedup``    long word passages repeated across documents
* ``byte_bpe``         byte-level BPE encoding and decoding
* ``decontamination``  passages of evaluation benchmarks
* ``collocations``     the strongest phrases of each language
* ``conversation_repair``  turns of conversations put in order
* ``vector_search``    nearest vectors by inner product
* ``queries``          the operators applied to the stored tables
"""

"""Operators that prepare text for language-model training.

Each module holds one operator as functions of DataFrames, plus one job of
``(spark, source_dir)`` that applies it to a whole table:

* ``secrets``     - credentials in text, by patterns and sliding-window entropy
* ``substrings``  - passages that repeat across documents, by content-defined chunks
* ``quality``     - document quality rules with compression bands
* ``toxicity``    - classifier chain over toxicity categories
* ``token_trees`` - token counts that follow edits without re-encoding whole texts
* ``set_join``    - exact near-duplicate join on word shingles
* ``contamination`` - benchmark items found inside documents
* ``packing``     - documents packed into fixed-length token sequences
* ``lm_scoring``  - cross-entropy difference between two n-gram models
* ``main_text``   - the article text of web pages
* ``phrases``     - phrases whose words belong together, counted over the whole corpus
* ``clusters``    - exact k-means over embeddings
* ``edit_fingerprints`` - short fingerprints that show how much a text was edited

``words``, ``components`` and ``tables`` are shared helpers.
"""

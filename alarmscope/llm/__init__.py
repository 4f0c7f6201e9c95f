"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface (column names and
parameters are arguments) and the job that applies it to the tables of a
folder: ``near_duplicates``, ``languages``, ``quality``, ``pseudonyms``,
``links``, ``sequence_model``, ``byte_pairs``, ``contamination``, ``collocations``,
``line_dedup``, ``fuzzy_fingerprints``, ``infilling`` and ``shingle_overlap``.
``words``, ``packed``, ``chains``, ``components`` and
``tables`` are shared helpers.
"""

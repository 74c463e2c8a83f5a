"""Preparing text corpora for training language models, on Spark.

Each module holds one operation on a table of documents or vectors:

- ``secrets``: find credentials with exact patterns and a trained sequence tagger.
- ``decontaminate``: find and remove passages of evaluation sets.
- ``neighbours``: near-duplicate vectors through a refined neighbour graph.
- ``personal``: find personal data, also when it is written in disguise.
- ``packing``: pack token sequences into fixed-length training sequences.
- ``sketches``: near-duplicate documents through mergeable set sketches.
- ``ranking``: score document quality from preference pairs.
- ``tokenfiles``: write token ids into succinct, searchable files and read them back.
- ``sharding``: place documents in a tree of regions, racks and shards.
- ``substrings``: remove long passages that occur more than once.
- ``spellings``: group words one letter apart and find the common form of each.
- ``phrases``: find phrases whose words belong together, from counts kept in automata.
- ``mixing``: mix sources of text in given proportions.

``queries`` has one ready-to-run function of ``(spark, source_dir)`` for each of them.
"""

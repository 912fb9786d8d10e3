"""Training-data operators: search, sharding, tokenizing, scoring, scanning, joining, archiving, packing.

Each module holds one operator with a general interface; ``queries`` applies them to whole
tables, and ``corpus_pipeline.py`` at the repository top chains four of them.
"""

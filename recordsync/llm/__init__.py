"""Corpus operators for preparing training data: extraction, counting,
de-duplication, decontamination, scoring, joining, packing and token files.

Each module holds one operator with a general interface over any table and,
at its end, the job that applies it to the corpus tables in a folder."""

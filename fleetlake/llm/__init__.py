"""Preparing text corpora for language-model training.

Operators on a table of documents ``(doc_id, text, lang, source, n_chars)``:
packing into training windows, near-duplicate grouping, balanced shards, URL rules,
document fingerprints, benchmark decontamination, licence scans, quality, language and toxicity
scores, and token counts.  Two more take a table of embeddings: hard-negative mining and
whitening.  Each module holds one operator; ``queries`` applies them
to whole tables.
"""
